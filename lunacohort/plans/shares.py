"""Category share jobs: counts and percentages per category in a cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lunacohort.operators.cohorts import cohort_condition, location_condition
from lunacohort.operators.shares import category_share
from lunacohort.plans.inputs import CURRENT_FACTS_SQL, facts


def cohort_share(spark: SparkSession, data_dir: str, cohort: str = "all",
                 location_class: str = "any", window: str = "pm1") -> DataFrame:
    """Category shares of current incidents in one cohort and location class."""
    needs_events = cohort != "all"
    needs_locations = location_class != "any"
    df = facts(spark, data_dir, events=needs_events, locations=needs_locations)
    if needs_events:
        df = df.where(cohort_condition(cohort, window))
    if needs_locations:
        df = df.where(location_condition(location_class))
    return category_share(df)


def share_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares over all current incidents; dates play no part."""
    return cohort_share(spark, data_dir)


def share_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of incidents within one day of a full moon."""
    return cohort_share(spark, data_dir, "event")


def share_non_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of incidents outside the one-day window, undated ones included."""
    return cohort_share(spark, data_dir, "non_event")


def share_event_indoor(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_share(spark, data_dir, "event", "indoor")


def share_non_event_indoor(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_share(spark, data_dir, "non_event", "indoor")


def share_event_outdoor(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_share(spark, data_dir, "event", "outdoor")


def share_non_event_outdoor(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_share(spark, data_dir, "non_event", "outdoor")


def share_event_exact_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of incidents dated exactly on a full moon."""
    return cohort_share(spark, data_dir, "event", window="day")


def share_event_wide_window(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Shares of incidents within ``days`` days of a full moon."""
    df = facts(spark, data_dir, before=days, after=days)
    return category_share(df.where("near_event"))


def _share_sql(condition: str) -> str:
    return CURRENT_FACTS_SQL + f""",
counts AS (
  SELECT category, count(*) AS n FROM facts WHERE has_category AND ({condition})
  GROUP BY category
)
SELECT category, n, CAST(n AS DOUBLE) * 100 / sum(n) OVER () AS pct,
  CAST(row_number() OVER (ORDER BY n, category) AS INTEGER) AS position
FROM counts"""


# SQL statements of the results of each share job, over views named after the tables.
SHARE_ALL_SQL = _share_sql("true")
SHARE_EVENT_SQL = _share_sql("near_event")
SHARE_NON_EVENT_SQL = _share_sql("NOT near_event")
SHARE_EVENT_INDOOR_SQL = _share_sql("near_event AND is_indoor")
SHARE_NON_EVENT_INDOOR_SQL = _share_sql("NOT near_event AND is_indoor")
SHARE_EVENT_OUTDOOR_SQL = _share_sql("near_event AND is_outdoor")
SHARE_NON_EVENT_OUTDOOR_SQL = _share_sql("NOT near_event AND is_outdoor")
SHARE_EVENT_EXACT_DAY_SQL = _share_sql("on_event_day")
SHARE_EVENT_WIDE_WINDOW_SQL = _share_sql(
    "incident_date IN (SELECT event_date + CAST(g.i AS INTEGER) "
    "FROM events, generate_series(-3, 3) AS g(i))")
