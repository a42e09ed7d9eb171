"""Profiling jobs: current table, revisions, vocabularies, data quality and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.plans.inputs import CURRENT_FACTS_SQL, current_incidents, facts
from lunacohort.sources.tables import read_table

# Word separators: space, tab, newline, carriage return, form feed, vertical tab.
WORD_SEPARATORS = r"[ \t\n\r\f\x0B]+"
# Plausible position of the city: latitude and longitude ranges, inclusive.
LATITUDE_RANGE = (41.6, 42.1)
LONGITUDE_RANGE = (-88.0, -87.5)


def latest_incident_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per incident: the version with the latest update."""
    return current_incidents(spark, data_dir)


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents published in more than one version, with what changed.

    Exact repeats count as one version. The first and last versions are
    compared on category, place and arrest flag, nulls equal only to nulls.
    """
    # Copies collapse in the first aggregation before its shuffle, so even an
    # incident repeated across a large share of the rows costs one row per task.
    reports = read_table(spark, data_dir, "crime_reports")
    versions = reports.groupBy("incident_id", "updated_on").agg(
        F.first("primary_type").alias("primary_type"),
        F.first("location_description").alias("location_description"),
        F.first("arrest").alias("arrest"))
    per_incident = versions.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("updated_on").alias("first_updated_on"),
        F.max("updated_on").alias("last_updated_on"),
        *[agg(c, "updated_on").alias(f"{prefix}_{c}")
          for c in ("primary_type", "location_description", "arrest")
          for prefix, agg in (("first", F.min_by), ("last", F.max_by))])

    def changed(c):
        return ~F.col(f"first_{c}").eqNullSafe(F.col(f"last_{c}"))

    return (per_incident.where(F.col("n_versions") >= 2)
            .select("incident_id", "n_versions", "first_updated_on", "last_updated_on",
                    changed("primary_type").alias("category_changed"),
                    changed("location_description").alias("location_changed"),
                    changed("arrest").alias("arrest_changed")))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories of current incidents, exactly as written, in order."""
    return (facts(spark, data_dir, events=False).where("has_category")
            .select("category").distinct().orderBy("category"))


def location_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct place labels of current incidents with their incident counts."""
    cur = current_incidents(spark, data_dir)
    return (cur.where(F.length("location_description") > 0)
            .groupBy("location_description").agg(F.count(F.lit(1)).alias("n")))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whitespace-separated word in the documents' text.

    Counting combines map-side first, so a very frequent word costs one
    partial count per task, not one shuffled row per occurrence.
    """
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    words = docs.select(F.explode(F.split("text", WORD_SEPARATORS)).alias("word"))
    return (words.where(F.length("word") > 0)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def case_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case numbers linked to two or more incident ids, over all versions."""
    pairs = (read_table(spark, data_dir, "crime_reports")
             .select("case_number", "incident_id").distinct())
    return (pairs.groupBy("case_number").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.min("incident_id").alias("min_incident_id"),
        F.max("incident_id").alias("max_incident_id"))
        .where(F.col("n_incidents") >= 2))


def late_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence year: days from incident to latest update, and updates over a year late."""
    df = facts(spark, data_dir, "updated_on", events=False).where(
        F.col("incident_date").isNotNull())
    lag = F.datediff(F.to_date("updated_on"), F.col("incident_date"))
    return (df.withColumn("lag_days", lag)
            .groupBy(F.year("incident_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("lag_days") > 365, 1)).alias("n_late"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.avg("lag_days").alias("mean_lag_days")))


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents with missing, implausible or usable coordinates."""
    cur = current_incidents(spark, data_dir)
    lat, lon = F.col("latitude"), F.col("longitude")
    status = (F.when(lat.isNull() | lon.isNull(), "missing")
              .when(~lat.between(*LATITUDE_RANGE) | ~lon.between(*LONGITUDE_RANGE), "outside")
              .otherwise("ok"))
    counts = cur.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pct", F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy()))


# SQL statements of the results of the profiling jobs.
LATEST_INCIDENT_VERSION_SQL = """
SELECT * FROM crime_reports
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1"""
REVISION_AUDIT_SQL = """
WITH versions AS (SELECT DISTINCT * FROM crime_reports),
per AS (
  SELECT incident_id, count(*) AS n_versions, min(updated_on) AS first_updated_on,
    max(updated_on) AS last_updated_on,
    arg_min_null(primary_type, updated_on) AS f_t, arg_max_null(primary_type, updated_on) AS l_t,
    arg_min_null(location_description, updated_on) AS f_l,
    arg_max_null(location_description, updated_on) AS l_l,
    arg_min_null(arrest, updated_on) AS f_a, arg_max_null(arrest, updated_on) AS l_a
  FROM versions GROUP BY incident_id
)
SELECT incident_id, n_versions, first_updated_on, last_updated_on,
  f_t IS DISTINCT FROM l_t AS category_changed, f_l IS DISTINCT FROM l_l AS location_changed,
  f_a IS DISTINCT FROM l_a AS arrest_changed
FROM per WHERE n_versions >= 2"""
CATEGORY_VOCABULARY_SQL = CURRENT_FACTS_SQL + """
SELECT DISTINCT category FROM facts WHERE has_category"""
LOCATION_VOCABULARY_SQL = CURRENT_FACTS_SQL + """
SELECT location_description, count(*) AS n FROM facts
WHERE length(location_description) > 0 GROUP BY location_description"""
WORD_COUNT_SQL = r"""
WITH words AS (
  SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+')) AS word
  FROM documents WHERE text IS NOT NULL
)
SELECT word, count(*) AS n FROM words WHERE length(word) > 0 GROUP BY word"""
CASE_NUMBER_CONFLICTS_SQL = """
SELECT case_number, count(DISTINCT incident_id) AS n_incidents,
  min(incident_id) AS min_incident_id, max(incident_id) AS max_incident_id
FROM crime_reports GROUP BY case_number HAVING count(DISTINCT incident_id) >= 2"""
LATE_REPORT_LAG_SQL = CURRENT_FACTS_SQL + """,
lags AS (
  SELECT year(incident_date) AS y, CAST(updated_on AS DATE) - incident_date AS lag
  FROM facts WHERE incident_date IS NOT NULL
)
SELECT CAST(y AS INTEGER) AS year, count(*) AS n, count(*) FILTER (WHERE lag > 365) AS n_late,
  CAST(max(lag) AS INTEGER) AS max_lag_days, avg(lag) AS mean_lag_days
FROM lags GROUP BY y"""
COORDINATE_QUALITY_SQL = """
WITH cur AS (
  SELECT * FROM crime_reports
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
s AS (
  SELECT CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
    WHEN NOT (latitude BETWEEN 41.6 AND 42.1) OR NOT (longitude BETWEEN -88.0 AND -87.5)
      THEN 'outside' ELSE 'ok' END AS status
  FROM cur
)
SELECT status, count(*) AS n, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM s GROUP BY status"""
