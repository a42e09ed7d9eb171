"""Breakdowns of the event cohorts by arrest, domestic flag, district, beat and offence code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.plans.inputs import CURRENT_FACTS_SQL, facts



def _cohort():
    """'event' within one day of a full moon, 'non_event' otherwise."""
    return F.when(F.col("near_event"), "event").otherwise("non_event")


def arrest_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest rate per category within one day of a full moon and at other times."""
    df = facts(spark, data_dir, "arrest").where("has_category")
    return (df.groupBy(_cohort().alias("cohort"), "category")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("arrest"), 1)).alias("n_arrest"))
            .withColumn("arrest_rate", F.col("n_arrest") / F.col("n")))


def domestic_share_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incidents flagged domestic, near full moons and at other times.

    Both cohorts always get a row; the rate is null for an empty cohort.
    """
    df = facts(spark, data_dir, "domestic").where("has_category")
    near, dom = F.col("near_event"), F.col("domestic")
    totals = df.agg(
        F.count(F.when(near, 1)).alias("n_e"),
        F.count(F.when(near & dom, 1)).alias("d_e"),
        F.count(F.when(~near, 1)).alias("n_n"),
        F.count(F.when(~near & dom, 1)).alias("d_n"))
    rows = totals.select(F.inline(F.array(
        F.struct(F.lit("event").alias("cohort"), F.col("n_e").alias("n"),
                 F.col("d_e").alias("n_domestic")),
        F.struct(F.lit("non_event").alias("cohort"), F.col("n_n").alias("n"),
                 F.col("d_n").alias("n_domestic")))))
    return rows.withColumn("domestic_rate",
                           F.try_divide(F.col("n_domestic").cast("double"), F.col("n")))


def district_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district and cohort, with the cohort's share of the district."""
    df = facts(spark, data_dir, "district").where("has_category")
    counts = (df.groupBy("district", _cohort().alias("cohort"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.withColumn(
        "pct", F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy("district")))


def top_beats_event_days(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` police beats with the most incidents on full-moon days.

    Counting is a partial aggregation; the ranking keeps only ``top`` rows
    per task before merging, so no full sort happens.
    """
    df = facts(spark, data_dir, "beat").where("on_event_day")
    counts = df.groupBy("beat").agg(F.count(F.lit(1)).alias("n"))
    best = counts.orderBy(F.col("n").desc(), F.col("beat").asc()).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("beat").asc()))
        .cast("int").alias("rank"), "beat", "n")


def iucr_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per offence code near full moons and at other times, any category."""
    df = facts(spark, data_dir, "iucr")
    return (df.groupBy("iucr")
            .agg(F.count(F.when(F.col("near_event"), 1)).alias("n_event"),
                 F.count(F.when(~F.col("near_event"), 1)).alias("n_non_event"))
            .withColumn("event_pct", F.col("n_event") * 100.0
                        / (F.col("n_event") + F.col("n_non_event"))))


# SQL statements of the results of the breakdowns.
ARREST_RATE_BY_COHORT_SQL = CURRENT_FACTS_SQL + """
SELECT CASE WHEN near_event THEN 'event' ELSE 'non_event' END AS cohort, category,
  count(*) AS n, count(*) FILTER (WHERE arrest) AS n_arrest,
  count(*) FILTER (WHERE arrest) * 1.0 / count(*) AS arrest_rate
FROM facts WHERE has_category GROUP BY ALL"""
DOMESTIC_SHARE_BY_COHORT_SQL = CURRENT_FACTS_SQL + """,
cohorts AS (SELECT * FROM (VALUES ('event', true), ('non_event', false)) AS t(cohort, near))
SELECT c.cohort, count(f.incident_id) AS n,
  count(f.incident_id) FILTER (WHERE f.domestic) AS n_domestic,
  CASE WHEN count(f.incident_id) > 0
    THEN count(f.incident_id) FILTER (WHERE f.domestic) * 1.0 / count(f.incident_id) END
    AS domestic_rate
FROM cohorts c LEFT JOIN facts f ON f.near_event = c.near AND f.has_category
GROUP BY c.cohort"""
DISTRICT_EVENT_COUNTS_SQL = CURRENT_FACTS_SQL + """,
counts AS (
  SELECT district, CASE WHEN near_event THEN 'event' ELSE 'non_event' END AS cohort,
    count(*) AS n
  FROM facts WHERE has_category GROUP BY ALL
)
SELECT district, cohort, n, n * 100.0 / sum(n) OVER (PARTITION BY district) AS pct FROM counts"""
TOP_BEATS_EVENT_DAYS_SQL = CURRENT_FACTS_SQL + """,
counts AS (SELECT beat, count(*) AS n FROM facts WHERE on_event_day GROUP BY beat),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, beat) AS INTEGER) AS rank, beat, n
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10"""
IUCR_EVENT_COUNTS_SQL = CURRENT_FACTS_SQL + """
SELECT iucr, count(*) FILTER (WHERE near_event) AS n_event,
  count(*) FILTER (WHERE NOT near_event) AS n_non_event,
  count(*) FILTER (WHERE near_event) * 100.0 / count(*) AS event_pct
FROM facts GROUP BY iucr"""
