"""Weekday interval jobs: mean daily counts, deviations and 95% intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.operators.cohorts import cohort_condition, location_condition
from lunacohort.operators.intervals import abnormal_flags, weekday_intervals
from lunacohort.operators.shares import with_day_counts
from lunacohort.plans.inputs import CURRENT_FACTS_SQL, facts


def cohort_intervals(spark: SparkSession, data_dir: str, cohort: str,
                     location_class: str = "any", compat: bool = False) -> DataFrame:
    """Weekday intervals of one exact-day cohort and location class."""
    df = facts(spark, data_dir, locations=location_class != "any")
    df = df.where(cohort_condition(cohort, "day") & location_condition(location_class))
    return weekday_intervals(df, compat=compat)


def interval_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals over full-moon days."""
    return cohort_intervals(spark, data_dir, "event")


def interval_event_indoor(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_intervals(spark, data_dir, "event", "indoor")


def interval_event_outdoor(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_intervals(spark, data_dir, "event", "outdoor")


def interval_non_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals over dated days without a full moon: the baseline."""
    return cohort_intervals(spark, data_dir, "non_event")


def interval_non_event_indoor(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_intervals(spark, data_dir, "non_event", "indoor")


def interval_non_event_outdoor(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_intervals(spark, data_dir, "non_event", "outdoor")


def interval_non_event_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline intervals with the older arithmetic, for comparison with old reports."""
    return cohort_intervals(spark, data_dir, "non_event", compat=True)


def interval_event_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-moon-day intervals with the older arithmetic, to pair with the compat baseline."""
    return cohort_intervals(spark, data_dir, "event", compat=True)


def abnormal_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-moon means outside the baseline interval, and disjoint intervals.

    Both sides come from one pass over the incidents: the cohort flag is
    one more grouping key of the daily aggregation.
    """
    df = facts(spark, data_dir).where(F.col("incident_date").isNotNull())
    return abnormal_flags(weekday_intervals(df, by=("on_event_day",)))


def event_rate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: mean daily count on full-moon days against other days."""
    df = facts(spark, data_dir).where(
        F.col("has_category") & F.col("incident_date").isNotNull())
    daily = with_day_counts(
        df.groupBy("incident_date", "on_event_day", "category")
        .agg(F.count(F.lit(1)).alias("x")), ["on_event_day"])
    out = daily.groupBy("category").agg(
        F.sum(F.when(F.col("on_event_day"), F.col("x")).otherwise(0)).alias("n_event"),
        F.sum(F.when(~F.col("on_event_day"), F.col("x")).otherwise(0)).alias("n_non_event"),
        F.max(F.when(F.col("on_event_day"), F.col("n_days"))).alias("_event_days"),
        F.max(F.when(~F.col("on_event_day"), F.col("n_days"))).alias("_non_event_days"))
    # Day counts belong to the cohort, not the category: spread them to every row.
    whole = Window.partitionBy()
    out = (out.withColumn("event_days", F.coalesce(F.max("_event_days").over(whole), F.lit(0)))
           .withColumn("non_event_days",
                       F.coalesce(F.max("_non_event_days").over(whole), F.lit(0)))
           .drop("_event_days", "_non_event_days"))
    event_mean = F.try_divide(F.col("n_event").cast("double"), F.col("event_days"))
    non_event_mean = F.try_divide(F.col("n_non_event").cast("double"), F.col("non_event_days"))
    return (out.withColumn("event_mean", event_mean)
            .withColumn("non_event_mean", non_event_mean)
            .withColumn("ratio", F.when(F.col("non_event_mean") != 0,
                                        F.col("event_mean") / F.col("non_event_mean")))
            .select("category", "event_days", "non_event_days", "n_event", "n_non_event",
                    "event_mean", "non_event_mean", "ratio"))


def _interval_sql(condition: str) -> str:
    """Brute-force intervals over a zero-filled date-by-category grid."""
    return CURRENT_FACTS_SQL + f""",
cohort AS (
  SELECT * FROM facts WHERE has_category AND incident_date IS NOT NULL AND ({condition})
),
dates AS (SELECT DISTINCT weekday, incident_date FROM cohort),
pairs AS (SELECT DISTINCT weekday, category FROM cohort),
daily AS (SELECT incident_date, category, count(*) AS x FROM cohort GROUP BY ALL),
grid AS (
  SELECT p.weekday, p.category, d.incident_date, coalesce(y.x, 0) AS x
  FROM pairs p JOIN dates d ON p.weekday = d.weekday
  LEFT JOIN daily y ON y.incident_date = d.incident_date AND y.category = p.category
)
SELECT weekday, count(*) AS n_days, category, CAST(sum(x) AS BIGINT) AS total,
  avg(x) AS mean, stddev_pop(x) AS stddev, 1.96 * stddev_pop(x) / sqrt(count(*)) AS half_width
FROM grid GROUP BY weekday, category"""


# SQL statements of the results of the interval jobs.
INTERVAL_EVENT_SQL = _interval_sql("on_event_day")
INTERVAL_EVENT_INDOOR_SQL = _interval_sql("on_event_day AND is_indoor")
INTERVAL_EVENT_OUTDOOR_SQL = _interval_sql("on_event_day AND is_outdoor")
INTERVAL_NON_EVENT_SQL = _interval_sql("NOT on_event_day")
INTERVAL_NON_EVENT_INDOOR_SQL = _interval_sql("NOT on_event_day AND is_indoor")
INTERVAL_NON_EVENT_OUTDOOR_SQL = _interval_sql("NOT on_event_day AND is_outdoor")


def _compat_sql(condition: str) -> str:
    return CURRENT_FACTS_SQL + f""",
cohort AS (
  SELECT * FROM facts WHERE has_category AND incident_date IS NOT NULL AND {condition}
),
days AS (SELECT weekday, count(DISTINCT incident_date) AS n FROM cohort GROUP BY weekday),
daily AS (SELECT weekday, incident_date, category, count(*) AS x FROM cohort GROUP BY ALL),
firsts AS (
  SELECT weekday, category, sum(x) - arg_min(x, incident_date) + 1 AS total
  FROM daily GROUP BY weekday, category
),
means AS (
  SELECT f.weekday, f.category, d.n, f.total, CAST(f.total AS DOUBLE) / d.n AS mean
  FROM firsts f JOIN days d ON f.weekday = d.weekday
)
SELECT m.weekday, m.n AS n_days, m.category, CAST(m.total AS BIGINT) AS total, m.mean,
  sqrt(sum((y.x - m.mean) * (y.x - m.mean)) / m.n) AS stddev,
  1.96 * sqrt(sum((y.x - m.mean) * (y.x - m.mean)) / m.n) / sqrt(m.n) AS half_width
FROM means m JOIN daily y ON y.weekday = m.weekday AND y.category = m.category
GROUP BY m.weekday, m.n, m.category, m.total, m.mean"""


INTERVAL_NON_EVENT_COMPAT_SQL = _compat_sql("NOT on_event_day")
INTERVAL_EVENT_COMPAT_SQL = _compat_sql("on_event_day")
ABNORMAL_EVENT_FLAGS_SQL = CURRENT_FACTS_SQL + """,
cohort AS (SELECT * FROM facts WHERE has_category AND incident_date IS NOT NULL),
dates AS (SELECT DISTINCT on_event_day, weekday, incident_date FROM cohort),
pairs AS (SELECT DISTINCT on_event_day, weekday, category FROM cohort),
daily AS (SELECT incident_date, category, count(*) AS x FROM cohort GROUP BY ALL),
grid AS (
  SELECT p.on_event_day, p.weekday, p.category, coalesce(y.x, 0) AS x
  FROM pairs p JOIN dates d ON p.weekday = d.weekday AND p.on_event_day = d.on_event_day
  LEFT JOIN daily y ON y.incident_date = d.incident_date AND y.category = p.category
),
stats AS (
  SELECT on_event_day, weekday, category, avg(x) AS mean,
    1.96 * stddev_pop(x) / sqrt(count(*)) AS hw
  FROM grid GROUP BY ALL
),
e AS (SELECT * FROM stats WHERE on_event_day),
b AS (SELECT * FROM stats WHERE NOT on_event_day)
SELECT coalesce(e.weekday, b.weekday) AS weekday, coalesce(e.category, b.category) AS category,
  e.mean AS event_mean, b.mean AS baseline_mean, b.mean - b.hw AS low, b.mean + b.hw AS high,
  e.mean < b.mean - b.hw OR e.mean > b.mean + b.hw AS abnormal,
  e.mean + e.hw < b.mean - b.hw OR e.mean - e.hw > b.mean + b.hw AS intervals_disjoint
FROM e FULL OUTER JOIN b ON e.weekday = b.weekday AND e.category = b.category"""
EVENT_RATE_RATIO_SQL = CURRENT_FACTS_SQL + """,
cohort AS (SELECT * FROM facts WHERE has_category AND incident_date IS NOT NULL),
days AS (
  SELECT count(DISTINCT CASE WHEN on_event_day THEN incident_date END) AS event_days,
    count(DISTINCT CASE WHEN NOT on_event_day THEN incident_date END) AS non_event_days
  FROM cohort
),
counts AS (
  SELECT category, CAST(sum(CASE WHEN on_event_day THEN 1 ELSE 0 END) AS BIGINT) AS n_event,
    CAST(sum(CASE WHEN NOT on_event_day THEN 1 ELSE 0 END) AS BIGINT) AS n_non_event
  FROM cohort GROUP BY category
),
means AS (
  SELECT c.*, d.*,
    CASE WHEN d.event_days > 0 THEN CAST(c.n_event AS DOUBLE) / d.event_days END AS event_mean,
    CASE WHEN d.non_event_days > 0 THEN CAST(c.n_non_event AS DOUBLE) / d.non_event_days END
      AS non_event_mean
  FROM counts c, days d
)
SELECT category, event_days, non_event_days, n_event, n_non_event, event_mean, non_event_mean,
  CASE WHEN non_event_mean <> 0 THEN event_mean / non_event_mean END AS ratio
FROM means"""
