"""Category shares, overall and within each weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_share(incidents: DataFrame, *by: str) -> DataFrame:
    """``(category, n, pct, position)`` over incidents with a category, for each value of ``by``.

    ``pct`` is the category's percentage of all counted incidents and
    ``position`` ranks by ascending count, ties by category. The windows run
    on the aggregated counts, one row per category.
    """
    counts = (incidents.where("has_category")
              .groupBy(*by, "category").agg(F.count(F.lit(1)).alias("n")))
    group = Window.partitionBy(*by)
    return (counts
            .withColumn("pct", F.col("n") * 100.0 / F.sum("n").over(group))
            .withColumn("position", F.row_number().over(
                group.orderBy(F.col("n").asc(), F.col("category").asc())).cast("int"))
            .select(*by, "category", "n", "pct", "position"))


def weekday_share(incidents: DataFrame) -> DataFrame:
    """``(weekday, n_days, category, n, pct, position)`` over dated incidents.

    ``n_days`` counts the distinct dates of the weekday among the incidents,
    blank categories included; ``n`` and ``pct`` count incidents with a
    category, as a share of the weekday's total. Incidents are first reduced
    to one row per date and category (partial counts before the shuffle),
    so all later steps run on that small table.
    """
    daily = (incidents.where(F.col("incident_date").isNotNull())
             .groupBy("incident_date", "weekday",
                      F.when(F.col("has_category"), F.col("category")).alias("category"))
             .agg(F.count(F.lit(1)).alias("x")))
    return weekday_share_from_daily(daily)


def weekday_share_from_daily(daily: DataFrame, *by: str) -> DataFrame:
    """``weekday_share`` for each value of ``by``, from counts ``x`` per date and category (null: without one)."""
    counts = (with_day_counts(daily, [*by, "weekday"])
              .where(F.col("category").isNotNull())
              .groupBy(*by, "weekday", "n_days", "category").agg(F.sum("x").alias("n")))
    by_day = Window.partitionBy(*by, "weekday")
    return (counts
            .withColumn("pct", F.col("n") * 100.0 / F.sum("n").over(by_day))
            .withColumn("position", F.row_number().over(
                by_day.orderBy(F.col("n").asc(), F.col("category").asc())).cast("int"))
            .select(*by, "weekday", "n_days", "category", "n", "pct", "position"))


def with_day_counts(daily: DataFrame, by: list[str]) -> DataFrame:
    """Add ``n_days``: the number of distinct ``incident_date`` values in each ``by`` group.

    It runs as two windows over one partitioning of the daily table (at
    most one row per date and category), so the day count and the counts
    it divides come from the same scan and shuffle.
    """
    ranked = daily.withColumn("_date_rank", F.dense_rank().over(
        Window.partitionBy(*by).orderBy("incident_date")))
    return (ranked.withColumn("n_days", F.max("_date_rank").over(Window.partitionBy(*by))
                              .cast("bigint"))
            .drop("_date_rank"))
