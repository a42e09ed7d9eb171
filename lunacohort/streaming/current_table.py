"""The current-incident table and its counts, kept up to date as report versions stream in.

Spark's streaming state holds the newest version of each incident, so the work of a batch follows the
size of the batch. Each batch appends the versions that became current to one log and the changes in
counts to another: +1 for the new version's category and date, -1 for those of the version that it
replaces. Versions arriving out of order never replace a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.functions import has_text, lenient_date
from lunacohort.operators.current import latest_version
from lunacohort.sources.sinks import write_once
from lunacohort.sources.tables import CRIME_REPORT_COLUMNS, CRIME_REPORTS_SCHEMA
from lunacohort.streaming.common import batch_path, run_available


def keep_newest(reports: DataFrame) -> DataFrame:
    """One row per incident of the stream: its ``newest`` version, and when which version ``came``.

    ``came`` has an entry for each version and batch that brought it, with what the counts need.
    All rows of a batch carry the batch's own time, also when it is repeated after a stop.
    """
    version = F.struct("updated_on", *(c for c in CRIME_REPORT_COLUMNS if c != "updated_on"))
    counted = F.struct("updated_on", F.col("primary_type").alias("category"), lenient_date("date_text").alias("incident_date"), "batch_time")
    return (reports.withColumn("batch_time", F.current_timestamp()).groupBy("incident_id")
            .agg(F.max(version).alias("newest"), F.collect_set(counted).alias("came")))


class CurrentTableBatches:
    """``foreachBatch`` handler for updates of ``keep_newest`` that writes both logs under ``root``."""

    def __init__(self, root: str):
        self.versions = f"{root}/versions"
        self.deltas = f"{root}/deltas"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        now = F.array_max(F.transform("came", lambda v: v["batch_time"]))
        changed = (batch.withColumn("now", now).withColumn("new", F.array_max("came"))
                   .withColumn("old", F.array_max(F.filter("came", lambda v: v["batch_time"] < F.col("now"))))
                   .where(F.col("old").isNull() | (F.col("new.updated_on") > F.col("old.updated_on"))).persist())
        try:
            write_once(changed.select(*(F.col(f"newest.{c}") for c in CRIME_REPORT_COLUMNS)), batch_path(self.versions, batch_id))
            steps = F.array(F.struct(F.col("new").alias("version"), F.lit(1).alias("delta")),
                            F.struct(F.col("old").alias("version"), F.lit(-1).alias("delta")))
            write_once(changed.select(F.inline(steps)).where("version is not null")
                       .groupBy("version.category", "version.incident_date").agg(F.sum("delta").alias("delta"))
                       .where("delta != 0"), batch_path(self.deltas, batch_id))
        finally:
            changed.unpersist()


def run_current_table(source: DataFrame, root: str, handler: CurrentTableBatches | None = None):
    """Take in all report versions that ``source`` has now; a rerun goes on from where the last one stopped."""
    writer = keep_newest(source).writeStream.outputMode("update").foreachBatch(handler or CurrentTableBatches(root))
    return run_available(writer, f"{root}/checkpoint")


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every incident seen by the stream."""
    return latest_version(spark.read.schema(CRIME_REPORTS_SCHEMA).parquet(f"{root}/versions").select(*CRIME_REPORT_COLUMNS))


def count_changes(spark: SparkSession, root: str) -> DataFrame:
    """The log of changes in counts: few rows, as a batch has one for each category and date at most."""
    return (spark.read.schema("category string, incident_date date, delta bigint, batch_id bigint").parquet(f"{root}/deltas")
            .where(has_text("category")))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents per category."""
    return (count_changes(spark, root).groupBy("category").agg(F.sum("delta").cast("bigint").alias("n"))
            .where(F.col("n") > 0))


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current dated incidents per date and category."""
    return (count_changes(spark, root).where(F.col("incident_date").isNotNull())
            .groupBy("incident_date", "category")
            .agg(F.sum("delta").cast("bigint").alias("n"))
            .where(F.col("n") > 0))
