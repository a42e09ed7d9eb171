"""Writers for reports and result tables.

A result has one fixed place. A run writes beside it, under ``_staging``, and only a complete result
takes that place; what was there before moves to ``_replaced`` beside it, so nothing is deleted and a
failed run changes nothing. Streaming batches are written once: a replayed batch finds its output and
leaves it alone.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _child(parent, *names: str):
    for name in names:
        parent = parent.suffix(f"/{name}")
    return parent


def restore(spark: SparkSession, path: str) -> bool:
    """Put the last result back if a run was stopped between taking it away and placing the new one.

    Returns whether there is a result at ``path``.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return True
    old = _child(target.getParent(), "_replaced", target.getName())
    runs = sorted(s.getPath().getName() for s in fs.listStatus(old)) if fs.exists(old) else []
    return bool(runs) and fs.rename(_child(old, runs[-1]), target)


def publish(spark: SparkSession, write: Callable[[str], None], path: str) -> str:
    """Let ``write`` make a new result in a folder of its own, then put it at ``path``; returns ``path``.

    Only a complete earlier result (one with Spark's ``_SUCCESS`` file) is replaced, so a wrong path
    can't move other data away.
    """
    fs, target = _fs(spark, path)
    name, parent = target.getName(), target.getParent()
    if restore(spark, path) and not fs.exists(_child(target, "_SUCCESS")):
        raise FileExistsError(f"{path} holds something other than a result")
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    staging = _child(parent, "_staging", f"{name}-{uuid.uuid4().hex}")
    write(staging.toString())
    if fs.exists(target):
        old = _child(parent, "_replaced", name)
        fs.mkdirs(old)
        if not fs.rename(target, _child(old, stamp)):
            raise OSError(f"could not move the last result away from {path}")
    if not fs.rename(staging, target):
        restore(spark, path)
        raise OSError(f"could not move {staging.toString()} to {path}")
    return path


def write_report(lines: DataFrame, path: str) -> str:
    """Publish ``(line_no, line)`` rows as a folder with one ordered UTF-8 text file.

    Reports are small, so they are gathered into one partition and sorted there.
    """
    ordered = lines.repartition(1).sortWithinPartitions("line_no").select("line")
    return publish(lines.sparkSession, ordered.write.text, path)


def write_reports(lines: DataFrame, path: str, name: str = "report") -> str:
    """Publish many reports at once: for each value of ``name`` an ordered UTF-8 text file ``<value>.txt``."""
    spark = lines.sparkSession
    ordered = lines.repartition(name).sortWithinPartitions(name, "line_no").select(name, "line")

    def write(folder: str) -> None:
        ordered.write.partitionBy(name).text(folder)
        fs, jfolder = _fs(spark, folder)
        for status in fs.listStatus(jfolder):
            if status.isDirectory():
                report = status.getPath()
                part, = (s.getPath() for s in fs.listStatus(report))
                if not fs.rename(part, _child(jfolder, report.getName().split("=", 1)[1] + ".txt")):
                    raise OSError(f"could not name {part.toString()}")
                fs.delete(report, False)

    return publish(spark, write, path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Publish a result table as Parquet."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    return publish(df.sparkSession, writer.parquet, path)


def write_once(df: DataFrame, final_path: str) -> bool:
    """Write ``df`` as Parquet at ``final_path`` unless an earlier attempt already did.

    The data goes to a staging folder beside the target (its name starts
    with ``_``, so readers skip it) and is renamed into place, so the target
    is either absent or complete. Returns whether this call wrote it.
    """
    spark = df.sparkSession
    fs, target = _fs(spark, final_path)
    if fs.exists(target):
        return False
    parent = target.getParent()
    staging = f"{parent.toString()}/_staging/{uuid.uuid4().hex}"
    df.write.parquet(staging)
    fs.mkdirs(parent)
    _, jstaging = _fs(spark, staging)
    if fs.rename(jstaging, target):
        return True
    if fs.exists(target):
        fs.delete(jstaging, True)
        return False
    raise OSError(f"could not move {staging} to {final_path}")
