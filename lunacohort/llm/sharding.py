"""Deals documents to shards of nearly equal size and keeps equal texts together.

The largest groups of equal texts are scheduled one by one, longest first, each to the shard with the
least load. All other groups are small against a shard; they are bundled by hash first, so that the
schedule has a bounded number of entries however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bundles of small groups, at least and for each shard. A group larger than a bundle is scheduled by itself.
LEAST_UNITS, SHARD_UNITS = 4096, 512
#: Rows of a shard that are numbered together, about.
RUN_ROWS = 100_000


def schedule(sizes: dict, shards: int) -> dict:
    """Shard of each entry: longest first, to the least loaded; ties go by key and shard number."""
    loads = [(0, shard) for shard in range(shards)]
    out = {}
    for key, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, out[key] = loads[0]
        heapq.heapreplace(loads, (load + size, out[key]))
    return out


def assign_shards(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """Add `shard`, from 0: rows that agree in `group`, a long, stay together, and shards get nearly equal sums of `size`.

    A group that is larger than a shard's share makes its shard larger. Every row of an empty table,
    or of one whose sizes are all 0, would go to shard 0. Null groups count as one group, and repeated
    rows as often as they come. A column `shard` that the rows had before is replaced.
    """
    spark, rows = rows.sparkSession, rows.drop("shard")
    bundles = max(LEAST_UNITS, SHARD_UNITS * shards)
    key = F.coalesce(F.col(group), F.lit(0))
    total = rows.agg(F.sum(size)).first()[0] or 0
    groups = rows.groupBy(key.alias("key")).agg(F.sum(size).alias("size"))
    alone = F.col("size") * bundles > total
    units = (groups.groupBy(alone.alias("alone"), F.when(alone, F.col("key")).otherwise(F.pmod("key", F.lit(bundles))).alias("unit"))
             .agg(F.sum("size").alias("size")).collect())  # fewer than 2 * bundles rows
    found = schedule({(u["alone"], u["unit"]): u["size"] for u in units}, shards)
    schema = "unit long, shard int"
    large, small = (F.broadcast(spark.createDataFrame([(k, s) for (a, k), s in found.items() if a is kind], schema)) for kind in (True, False))
    out = rows.withColumns({"_key": key, "_bundle": F.pmod(key, F.lit(bundles))})
    out = out.join(large.toDF("_key", "_own"), "_key", "left").join(small.toDF("_bundle", "_shared"), "_bundle", "left")
    return out.select(*rows.columns, F.coalesce("_own", "_shared", F.lit(0)).alias("shard"))


def number_rows(rows: DataFrame, part: str, order: str) -> DataFrame:
    """Add `slot`, numbers from 0 without gaps within each `part`, without sorting a part in one task.

    Rows are numbered within runs of about `RUN_ROWS`, by a hash of `order`; counts of the runs place them.
    """
    runs = 64 + rows.count() // RUN_ROWS
    rows = rows.withColumn("_run", F.pmod(F.xxhash64(order), F.lit(runs)))
    before = Window.partitionBy(part).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part, "_run").count().select(part, "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(part, "_run").orderBy(order)) - 1
    return rows.withColumn("_within", within).join(starts, [part, "_run"]).withColumn("slot", F.col("_start") + F.col("_within")).drop("_run", "_within", "_start")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Which shard and slot each document goes to, so that shards read equally long and copies of a text stay in one."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    out = number_rows(assign_shards(docs, "text_key", "size", shards), "shard", "doc_id")
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
