"""Weekday jobs: weekday names, day counts and weekday category shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.operators.cohorts import cohort_condition
from lunacohort.operators.shares import weekday_share
from lunacohort.plans.inputs import CURRENT_FACTS_SQL, facts


def _weekday_share(spark: SparkSession, data_dir: str, cohort: str) -> DataFrame:
    df = facts(spark, data_dir, events=cohort != "all")
    if cohort != "all":
        df = df.where(cohort_condition(cohort, "day"))
    return weekday_share(df)


def weekday_share_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday: observed days and each category's count and share."""
    return _weekday_share(spark, data_dir, "all")


def weekday_share_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday shares of incidents dated exactly on a full moon."""
    return _weekday_share(spark, data_dir, "event")


def weekday_share_non_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday shares of dated incidents on days without a full moon."""
    return _weekday_share(spark, data_dir, "non_event")


def weekday_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of dated current incidents per weekday and category."""
    df = facts(spark, data_dir, events=False)
    return (df.where(F.col("has_category") & F.col("incident_date").isNotNull())
            .groupBy("weekday", "category").agg(F.count(F.lit(1)).alias("n")))


def observed_days_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dates per weekday with at least one current incident of any category."""
    df = facts(spark, data_dir, events=False)
    return (df.where(F.col("incident_date").isNotNull())
            .groupBy("weekday").agg(F.count_distinct("incident_date").alias("n_days")))


def incident_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current incident with its parsed date and weekday name."""
    return facts(spark, data_dir, events=False).select("incident_id", "incident_date", "weekday")


def incidents_on_weekday(spark: SparkSession, data_dir: str, weekday: str = "Friday") -> DataFrame:
    """Current incidents whose date falls on ``weekday`` (an English day name)."""
    df = facts(spark, data_dir, events=False)
    return (df.where(F.col("weekday") == weekday)
            .select("incident_id", "incident_date", "category"))


def _weekday_share_sql(condition: str) -> str:
    return CURRENT_FACTS_SQL + f""",
cohort AS (SELECT * FROM facts WHERE incident_date IS NOT NULL AND ({condition})),
days AS (SELECT weekday, count(DISTINCT incident_date) AS n_days FROM cohort GROUP BY weekday),
counts AS (
  SELECT weekday, category, count(*) AS n FROM cohort WHERE has_category
  GROUP BY weekday, category
)
SELECT c.weekday, d.n_days, c.category, c.n,
  CAST(c.n AS DOUBLE) * 100 / sum(c.n) OVER (PARTITION BY c.weekday) AS pct,
  CAST(row_number() OVER (PARTITION BY c.weekday ORDER BY c.n, c.category) AS INTEGER)
    AS position
FROM counts c JOIN days d ON c.weekday = d.weekday"""


# SQL statements of the results of the weekday jobs.
WEEKDAY_SHARE_ALL_SQL = _weekday_share_sql("true")
WEEKDAY_SHARE_EVENT_SQL = _weekday_share_sql("on_event_day")
WEEKDAY_SHARE_NON_EVENT_SQL = _weekday_share_sql("NOT on_event_day")
WEEKDAY_CATEGORY_COUNTS_SQL = CURRENT_FACTS_SQL + """
SELECT weekday, category, count(*) AS n FROM facts
WHERE has_category AND incident_date IS NOT NULL GROUP BY weekday, category"""
OBSERVED_DAYS_BY_WEEKDAY_SQL = CURRENT_FACTS_SQL + """
SELECT weekday, count(DISTINCT incident_date) AS n_days FROM facts
WHERE incident_date IS NOT NULL GROUP BY weekday"""
INCIDENT_WEEKDAYS_SQL = CURRENT_FACTS_SQL + """
SELECT incident_id, incident_date, weekday FROM facts"""
INCIDENTS_ON_WEEKDAY_SQL = CURRENT_FACTS_SQL + """
SELECT incident_id, incident_date, category FROM facts WHERE weekday = 'Friday'"""
