"""Series of near repeats: incidents of one category that follow each other closely in place and time.

The city is cut into cells so small that all incidents in four cells around a corner are close enough
in place. In a cell, incidents in date order form runs, which end where more than ``DAYS`` pass without
one; runs around a corner are linked where their dates meet. That connects most of what belongs
together with a few links a run, however dense the incidents. Distances are needed only between
incidents that are not connected yet. Runs that are linked, directly or through others, are one series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.functions import has_text, lenient_date
from lunacohort.operators.components import components
from lunacohort.plans.inputs import current_incidents
from lunacohort.session import fresh_path

FEET, DAYS = 1000, 7
# Dates are joined in stretches of this many days, so most incidents lie in one or two.
STRETCH = 4 * DAYS


def _nearby_cells(x: str, y: str, feet: int, side: int) -> Column:
    """A point's own cell and those behind it, in rows and then columns, that hold a place within ``feet`` of it."""
    def gap(value: str, step: int) -> Column:
        low = F.floor(F.col(value) / side) * side
        return F.greatest(F.lit(0), low + step * side - F.col(value)) if step > 0 else (
            F.greatest(F.lit(0), F.col(value) - (low + (step + 1) * side - 1)) if step else F.lit(0))

    reach = -(-feet // side)
    cells = [(i, j) for i in range(reach + 1) for j in range(-reach, reach + 1) if (i, j) >= (0, 0)]
    return F.filter(F.array(*[F.when(gap(x, i) * gap(x, i) + gap(y, j) * gap(y, j) <= feet * feet,
                                     F.struct((F.floor(F.col(x) / side) + i).alias("column"), (F.floor(F.col(y) / side) + j).alias("row")))
                              for i, j in cells]), lambda c: c.isNotNull())


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def repeat_series(incidents: DataFrame, feet: int = FEET, days: int = DAYS) -> DataFrame:
    """Series among ``incidents``: ``(incident_id, category, incident_date, x, y)``, one row each, without nulls.

    Two incidents of a category are linked when at most ``days`` and ``feet`` apart. A series is
    named after its smallest incident id.
    """
    side = feet / 8 ** 0.5  # the diagonal of four cells is within reach
    cell = ["row", "column", "category"]
    places = incidents.groupBy("category", "x", "y", F.unix_date("incident_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("incident_id").alias("first"))
    by_date = Window.partitionBy(*cell).orderBy("day")
    starts = F.coalesce(F.col("day") - F.lag("day").over(by_date) > days, F.lit(True))
    points = _stored(places.withColumn("column", F.floor(F.col("x") / side)).withColumn("row", F.floor(F.col("y") / side))
                     .withColumn("start", F.when(starts, F.col("day")))
                     .withColumn("start", F.last("start", ignorenulls=True).over(by_date))
                     .withColumn("run", F.min("first").over(Window.partitionBy(*cell, "start"))).drop("first", "start"), "incident-places")

    corners = F.explode(F.array(*[F.struct((F.col("row") + i).alias("row"), (F.col("column") + j).alias("column")) for i in (0, 1) for j in (0, 1)]))
    around = (points.groupBy(*cell, "run").agg(F.min("day").alias("first"), F.max("day").alias("last"))
              .select("category", "run", "first", "last", corners.alias("corner")).select("*", "corner.*"))
    earlier = Window.partitionBy(*cell).orderBy("first", "run").rowsBetween(Window.unboundedPreceding, -1)
    met = around.withColumn("before", F.max(F.struct("last", "run")).over(earlier)).where(F.col("first") - F.col("before.last") <= days)
    roots = components(met.select(F.col("run").alias("a"), F.col("before.run").alias("b")))
    known = _stored(points.drop("row", "column").join(roots.withColumnRenamed("node", "run"), "run", "left")
                    .withColumn("root", F.coalesce("root", "run")).drop("run"), "connected-places")

    wide = 2 * feet
    here = known.select("category", "x", "y", "day", "root", F.floor(F.col("x") / wide).alias("column"), F.floor(F.col("y") / wide).alias("row"),
                        F.floor(F.col("day") / STRETCH).alias("stretch"))
    there = known.select(
        "category", F.col("x").alias("x2"), F.col("y").alias("y2"), F.col("day").alias("day2"), F.col("root").alias("root2"),
        F.explode(_nearby_cells("x", "y", feet, wide)).alias("cell"))
    there = there.select("*", "cell.column", "cell.row", F.explode(F.sequence(
        F.floor((F.col("day2") - days) / STRETCH), F.floor((F.col("day2") + days) / STRETCH))).alias("stretch")).drop("cell")
    close = (F.abs(F.col("day") - F.col("day2")) <= days) & (
        (F.col("x") - F.col("x2")) * (F.col("x") - F.col("x2")) + (F.col("y") - F.col("y2")) * (F.col("y") - F.col("y2")) <= feet * feet)
    links = here.join(there, ["stretch", *cell]).where((F.col("root") != F.col("root2")) & close).select(
        F.greatest("root", "root2").alias("a"), F.least("root", "root2").alias("b"))

    whole = known.groupBy("root", "category").agg(F.sum("n").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"))
    whole = whole.join(components(links).select(F.col("node").alias("root"), F.col("root").alias("series_id")), "root", "left")
    return (whole.groupBy(F.coalesce("series_id", "root").alias("series_id"), "category")
            .agg(F.sum("n").alias("n"), F.date_from_unix_date(F.min("first")).alias("first_date"), F.date_from_unix_date(F.max("last")).alias("last_date"))
            .where("n > 1"))


def near_repeat_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of current incidents, each within a week and a thousand feet of another of its category."""
    incidents = current_incidents(spark, data_dir).select(
        "incident_id", F.col("primary_type").alias("category"), lenient_date("date_text").alias("incident_date"),
        F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"))
    return repeat_series(incidents.where(has_text("category") & F.col("incident_date").isNotNull()
                                         & F.col("x").isNotNull() & F.col("y").isNotNull() & ((F.col("x") != 0) | (F.col("y") != 0))))
