"""Every published version of each incident, with the time in which it was current."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.sources.tables import CRIME_REPORT_COLUMNS, read_table


def version_history(reports: DataFrame) -> DataFrame:
    """Versions of each incident, numbered by ``updated_on``; copies count once.

    A version holds from ``updated_on`` until the next one's, which is its ``valid_to``; the last one
    has none and ``is_current``.
    """
    versions = Window.partitionBy("incident_id").orderBy("updated_on")
    return (reports.select(*CRIME_REPORT_COLUMNS).dropDuplicates(["incident_id", "updated_on"])
            .withColumn("version_no", F.row_number().over(versions))
            .withColumn("valid_to", F.lead("updated_on").over(versions))
            .withColumn("is_current", F.col("valid_to").isNull()))


def incidents_as_of(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The incident table as it stood at ``moment`` (without a zone): one version of each incident published by then."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col("updated_on") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*CRIME_REPORT_COLUMNS)


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all incident reports, from which a report can be made again as of any past moment."""
    return version_history(read_table(spark, data_dir, "crime_reports"))


# SQL statement of the history.
INCIDENT_HISTORY_SQL = """
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version_no, lead(updated_on) OVER w AS valid_to,
  lead(updated_on) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT ON (incident_id, updated_on) * FROM crime_reports)
WINDOW w AS (PARTITION BY incident_id ORDER BY updated_on)"""
