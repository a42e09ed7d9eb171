"""Connected components of links, as joins and aggregates that Spark spreads over all tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunacohort.session import work_dir


def _toward_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's larger neighbours (or, not `upward`, its smaller ones and itself) to its least neighbour."""
    if upward:
        sides = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    found = sides.join(least, "a")
    moved = found.filter(F.col("b") > F.col("a")) if upward else found
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upward:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the least node of its component, for every node of `links` (longs `a` and `b`) but the roots.

    Alternately hangs larger and smaller neighbours under the least one, until all are stars. Each
    round is written to the shared checkpoint folder, so that lost executors cost one round at most.
    """
    work_dir(links.sparkSession)
    # Every round reads its links several times, so they are worked out once, before the first.
    edges, before = links.select("a", "b").filter("a != b").distinct().checkpoint(), None
    while True:
        edges = _toward_least(_toward_least(edges, True), False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
