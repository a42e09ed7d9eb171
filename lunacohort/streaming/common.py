"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lunacohort.sources.tables import SCHEMAS, table_path


def stream_folder(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of all Parquet files at ``path``, whatever they are called, and of those that come later.

    ``schema`` names the delivered table that the files are like; ``max_files_per_trigger`` bounds the
    files of a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[schema])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A delivered table as a stream: the files of its folder or, as Spark streams folders only, the one file of that name."""
    path = table_path(data_dir, name)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory():
        return stream_folder(spark, path, name)
    return spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", jpath.getName()).parquet(data_dir)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def run_available(stream_writer, checkpoint: str):
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
