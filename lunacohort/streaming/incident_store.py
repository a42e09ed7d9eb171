"""A stored incident table that takes in delivered CSV files, each of them once.

Spark's file stream remembers which files were taken in. Each batch sets its rejected lines aside and
merges the accepted ones into the table by incident id. The merge gives the same table however often
and in whatever order lines come, so a stop at any point is made good by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.plans.ingest import merge_versions, versions_of
from lunacohort.sources.delivered_files import LINE_OPTIONS, located, number_lines
from lunacohort.sources.incident_lines import parse_csv_lines
from lunacohort.sources.sinks import restore, write_once, write_table
from lunacohort.streaming.common import batch_path, run_available


def take_in_lines(lines: DataFrame, store: str, batch: int, first: DataFrame | None = None) -> None:
    """Merge numbered lines into the table under ``store``. ``first`` is the incident table to start from, if there is none yet."""
    spark = lines.sparkSession
    parsed = parse_csv_lines(lines).persist()
    try:
        write_once(parsed.where("reason is not null").select("file_name", "line_no", "line", "reason"),
                   batch_path(f"{store}/rejected", batch))
        versions = versions_of(parsed.where("reason is null"), delivered=True)
        if restore(spark, f"{store}/incidents"):
            versions = versions.unionByName(spark.read.parquet(f"{store}/incidents"))
        elif first is not None:
            versions = versions.unionByName(versions_of(first, delivered=False))
        write_table(merge_versions(versions), f"{store}/incidents")
    finally:
        parsed.unpersist()


def take_in_files(spark: SparkSession, folder: str, store: str, first: DataFrame | None = None,
                  max_files_per_batch: int | None = None) -> None:
    """Take in the files of ``folder`` that this store has not seen, whatever they are called."""
    reader = spark.readStream.options(**LINE_OPTIONS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = located(reader.format("text").load(folder))
    run_available(stream.writeStream.foreachBatch(lambda lines, batch: take_in_lines(number_lines(lines), store, batch, first)),
                  f"{store}/checkpoint")


def stored_incidents(spark: SparkSession, store: str) -> DataFrame:
    """The current row of every incident."""
    restore(spark, f"{store}/incidents")
    return spark.read.parquet(f"{store}/incidents").drop("from_delivery", "file_name", "line_no")


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """Lines that were set aside, each with its reason."""
    return spark.read.parquet(f"{store}/rejected").select("file_name", "line_no", "line", F.col("reason"))
