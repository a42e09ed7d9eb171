"""Where in the city incidents cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.plans.inputs import facts

CELL_FEET = 1000


def hot_spots(cells: DataFrame, *counts: str) -> DataFrame:
    """``cells`` (``cell_x``, ``cell_y`` and ``counts``) with a score ``z_…`` for each count ``n_…``.

    The score tells how far the sum over a cell and its neighbours lies from what so many cells have
    on average, in deviations of such sums. Neighbours without a row don't count. Each cell hands its
    counts to the cells around it, so no pairs are compared. There are as many rows as the city has
    cells, however many incidents they hold.
    """
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    handed = cells.select("*", F.explode(around).alias("to"))
    own = (F.col("to.i") == 0) & (F.col("to.j") == 0)
    sums = handed.groupBy((F.col("cell_x") + F.col("to.i")).alias("cell_x"), (F.col("cell_y") + F.col("to.j")).alias("cell_y")).agg(
        F.count(F.lit(1)).alias("w"), *(F.sum(c).alias(f"sum_{c}") for c in counts), *(F.max(F.when(own, F.col(c))).alias(c) for c in counts))
    all_cells, n = Window.partitionBy(), F.count(F.lit(1)).over(Window.partitionBy())

    def score(c: str) -> F.Column:
        spread = F.stddev_pop(c).over(all_cells) * F.sqrt(F.try_divide(n * F.col("w") - F.col("w") * F.col("w"), n - 1))
        return F.when(spread > 0, F.try_divide(F.col(f"sum_{c}") - F.avg(c).over(all_cells) * F.col("w"), spread))

    return sums.where(F.col(counts[0]).isNotNull()).select("cell_x", "cell_y", *counts, *(score(c).alias(c.replace("n_", "z_", 1)) for c in counts))


def hot_spots_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot spots of incidents within a day of a full moon and at other times, to see whether they move."""
    x, y = F.col("x_coordinate"), F.col("y_coordinate")
    placed = facts(spark, data_dir, "x_coordinate", "y_coordinate").where(
        F.col("has_category") & x.isNotNull() & y.isNotNull() & ((x != 0) | (y != 0)))
    cells = placed.groupBy(F.floor(x / CELL_FEET).alias("cell_x"), F.floor(y / CELL_FEET).alias("cell_y")).agg(
        F.count_if("near_event").alias("n_event"), F.count_if(~F.col("near_event")).alias("n_non_event"))
    return hot_spots(cells, "n_event", "n_non_event")
