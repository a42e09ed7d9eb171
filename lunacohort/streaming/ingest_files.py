"""Continuous ingest of delivered incident CSV lines.

Each micro-batch of landed line files is validated with the same CSV
reading as the batch ingest; accepted rows and quarantined rejects are
written per batch, so a restart from the checkpoint neither loses nor
doubles a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.sources.incident_lines import parse_csv_lines
from lunacohort.sources.sinks import write_once
from lunacohort.streaming.common import batch_path, run_available


class IngestBatches:
    """``foreachBatch`` handler writing ``accepted`` and ``rejected`` under ``root``."""

    def __init__(self, root: str):
        self.accepted = f"{root}/accepted"
        self.rejected = f"{root}/rejected"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_csv_lines(batch).persist()
        try:
            write_once(parsed.where(F.col("reason").isNull()).drop("line", "reason"),
                       batch_path(self.accepted, batch_id))
            write_once(parsed.where(F.col("reason").isNotNull())
                       .select("file_name", "line_no", "line", "reason"),
                       batch_path(self.rejected, batch_id))
        finally:
            parsed.unpersist()


def run_ingest(source: DataFrame, root: str):
    """Ingest the lines that ``source`` has now; a rerun goes on from where the last one stopped."""
    return run_available(source.writeStream.foreachBatch(IngestBatches(root)), f"{root}/checkpoint")


def accepted_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/accepted").drop("batch_id")


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/rejected").drop("batch_id")
