"""Delivered CSV files on storage, read as numbered lines.

Each file becomes ``(file_name, line_no, line)`` rows, the shape the CSV ingest and the comma-split
ingest take. Spark splits large files between tasks, so a task knows a line's place in its own byte
range only. The lines of each range are counted first; the sum of the ranges before it numbers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Lines end at "\n" alone; a carriage return before it stays part of the line, as the validation expects.
LINE_OPTIONS = {"lineSep": "\n"}


def located(text: DataFrame) -> DataFrame:
    """Lines of a text source with their file and the byte range they come from."""
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text.select(name.alias("file_name"), F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.file_block_start").alias("range"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number ``located`` lines from 1 in each file."""
    lines = lines.withColumn("id", F.monotonically_increasing_id())
    ranges = lines.groupBy("file", "range").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select("file", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(shifts, ["file", "range"]).select(
        "file_name", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), "line")


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines of all files in the folder ``path``, whatever they are called.

    As everywhere in Spark, a leading ``_`` or ``.`` marks a file that is still being written. A final
    newline does not start another line.
    """
    return number_lines(located(spark.read.options(**LINE_OPTIONS).text(path)))
