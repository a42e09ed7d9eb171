"""Incident subsets: current incidents on, near or away from an event, indoor or outdoor.

Each returns ``(incident_id, incident_date, category, location_description)``
with categories unfiltered. Cohort flags come from broadcast joins to small
date and label dimensions, so the incidents are read once and never shuffled
for the selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.operators.cohorts import cohort_condition
from lunacohort.plans.inputs import CURRENT_FACTS_SQL, facts

COLUMNS = ["incident_id", "incident_date", "category", "location_description"]


def incidents_on_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(spark, data_dir).where(cohort_condition("event", "day")).select(*COLUMNS)


def incidents_off_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(spark, data_dir).where(cohort_condition("non_event", "day")).select(*COLUMNS)


def incidents_near_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(spark, data_dir).where(cohort_condition("event", "pm1")).select(*COLUMNS)


def incidents_away_from_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents outside every one-day window, undated incidents included."""
    return facts(spark, data_dir).where(cohort_condition("non_event", "pm1")).select(*COLUMNS)


def indoor_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    df = facts(spark, data_dir, events=False, locations=True)
    return df.where(F.col("is_indoor")).select(*COLUMNS)


def outdoor_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    df = facts(spark, data_dir, events=False, locations=True)
    return df.where(F.col("is_outdoor")).select(*COLUMNS)


def _subset_sql(condition: str) -> str:
    return CURRENT_FACTS_SQL + f"""
SELECT incident_id, incident_date, category, location_description FROM facts WHERE {condition}"""


# SQL statements of the results of the subsets.
INCIDENTS_ON_EVENT_DAY_SQL = _subset_sql("on_event_day")
INCIDENTS_OFF_EVENT_DAY_SQL = _subset_sql("incident_date IS NOT NULL AND NOT on_event_day")
INCIDENTS_NEAR_EVENT_SQL = _subset_sql("near_event")
INCIDENTS_AWAY_FROM_EVENT_SQL = _subset_sql("NOT near_event")
INDOOR_INCIDENTS_SQL = _subset_sql("is_indoor")
OUTDOOR_INCIDENTS_SQL = _subset_sql("is_outdoor")
