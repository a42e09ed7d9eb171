"""Alerts while report versions stream in: full-moon window counts above the baseline.

The baseline is the non-event weekday interval of each category (mean plus
half-width of the daily count), computed once from the stored history and
written next to the stream's logs together with the full-moon window dates.
After each micro-batch has updated the count deltas, the dates and
categories it touched inside a window are re-counted and compared with the
baseline of their weekday; counts above it are written as alerts of that
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.functions import weekday_name
from lunacohort.sources.sinks import write_once
from lunacohort.streaming.common import batch_path
from lunacohort.streaming.current_table import CurrentTableBatches, count_changes, run_current_table


class AlertBatches(CurrentTableBatches):
    """Keeps the current table and count deltas, then writes the batch's alerts."""

    def __init__(self, root: str):
        super().__init__(root)
        self.root = root
        self.alerts = f"{root}/alerts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark = batch.sparkSession
        changes = count_changes(spark, self.root).where(F.col("batch_id") <= batch_id)
        touched = changes.where(F.col("batch_id") == batch_id).select("incident_date", "category").distinct()
        windows = spark.read.parquet(f"{self.root}/window_dates")
        baseline = spark.read.parquet(f"{self.root}/baseline")
        keys = touched.join(windows, touched["incident_date"] == windows["window_date"],
                            "left_semi")
        counts = (changes.join(keys, ["incident_date", "category"], "left_semi")
                  .groupBy("incident_date", "category").agg(F.sum("delta").alias("n")))
        write_once(counts.withColumn("weekday", weekday_name("incident_date"))
                   .join(baseline, ["weekday", "category"])
                   .where(F.col("n") > F.col("baseline_high"))
                   .select("incident_date", "weekday", "category", F.col("n").cast("bigint"),
                           "baseline_high"), batch_path(self.alerts, batch_id))


def prepare(spark: SparkSession, root: str, window_dates: DataFrame, baseline: DataFrame) -> None:
    """Write the window dates and baseline the alert batches compare against."""
    write_once(window_dates, f"{root}/window_dates")
    write_once(baseline.select("weekday", "category",
                               (F.col("mean") + F.col("half_width")).alias("baseline_high")),
               f"{root}/baseline")


def run_alerts(source: DataFrame, root: str):
    return run_current_table(source, root, AlertBatches(root))


def latest_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each alerted date and category with its count at the last batch that raised it."""
    alerts = spark.read.parquet(f"{root}/alerts")
    last = alerts.groupBy("incident_date", "category").agg(F.max("batch_id").alias("batch_id"))
    return (alerts.join(last, ["incident_date", "category", "batch_id"])
            .select("incident_date", "weekday", "category", "n", "baseline_high", "batch_id"))
