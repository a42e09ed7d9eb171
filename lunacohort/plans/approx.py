"""Approximate profiling for wide tables: distinct counts, quantiles, frequent labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.operators.intervals import daily_counts
from lunacohort.plans.inputs import current_incidents, facts

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1 / accuracy of the sample.
QUANTILE_ACCURACY = 10_000


def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct street blocks per category, one small sketch per group."""
    df = facts(spark, data_dir, "block", events=False).where(
        F.col("has_category") & F.col("block").isNotNull())
    return (df.groupBy("category")
            .agg(F.approx_count_distinct("block", DISTINCT_RSD).alias("n_blocks")))


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of each category's daily counts."""
    daily = daily_counts(facts(spark, data_dir, events=False))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (daily.groupBy("category").agg(q.alias("q"))
            .select("category", *[F.get("q", i).cast("bigint").alias(name)
                                  for i, name in enumerate(("p50", "p90", "p99"))]))


def approx_top_locations(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most frequent place labels among current incidents.

    Place labels are few, so exact counts are cheap: partial counts per task,
    one shuffle of at most one row per label and task, then a top-``top``
    selection without a full sort. Exact counts meet any error allowance.
    """
    cur = current_incidents(spark, data_dir).where(F.length("location_description") > 0)
    counts = cur.groupBy("location_description").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("location_description")).limit(top)
