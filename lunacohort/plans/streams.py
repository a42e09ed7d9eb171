"""Streaming jobs run over the delivered tables as file streams.

Each job streams the table's files with an available-now trigger into a new
folder under the session's shared working folder (``spark.checkpoint.dir``)
and returns the final table it maintains. Rerunning a stream with the same
folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lunacohort.operators.events import window_dates
from lunacohort.plans.calendar import full_moon_dates
from lunacohort.plans.inputs import CURRENT_FACTS_SQL
from lunacohort.plans.intervals import interval_non_event
from lunacohort.session import fresh_path
from lunacohort.streaming import alerts, current_table, ingest_files
from lunacohort.streaming.common import stream_table


def stream_ingest_incident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted incident rows of every delivered line file, ingested as a stream."""
    root = fresh_path(spark, "stream-ingest")
    ingest_files.run_ingest(stream_table(spark, data_dir, "crime_report_lines"), root)
    return ingest_files.accepted_rows(spark, root)


def stream_latest_incident_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-incident table kept by the report-version stream."""
    root = fresh_path(spark, "stream-current")
    current_table.run_current_table(stream_table(spark, data_dir, "crime_reports"), root)
    return current_table.current_table(spark, root)


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category counts of current incidents kept by the report-version stream."""
    root = fresh_path(spark, "stream-categories")
    current_table.run_current_table(stream_table(spark, data_dir, "crime_reports"), root)
    return current_table.category_counts(spark, root)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-category counts of current incidents kept by the report-version stream."""
    root = fresh_path(spark, "stream-daily")
    current_table.run_current_table(stream_table(spark, data_dir, "crime_reports"), root)
    return current_table.daily_counts(spark, root)


def stream_event_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-moon window days whose category count exceeds the weekday baseline.

    The baseline is the non-event interval of the stored history; the stream
    replays the report versions and raises alerts as counts grow.
    """
    root = fresh_path(spark, "stream-alerts")
    alerts.prepare(spark, root, window_dates(full_moon_dates(spark, data_dir)),
                   interval_non_event(spark, data_dir))
    alerts.run_alerts(stream_table(spark, data_dir, "crime_reports"), root)
    return alerts.latest_alerts(spark, root)


# SQL statements of the results of the count kept by the category stream.
STREAM_CATEGORY_COUNTS_SQL = CURRENT_FACTS_SQL + """
SELECT category, count(*) AS n FROM facts WHERE has_category GROUP BY category"""
