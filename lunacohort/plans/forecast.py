"""Daily incidents per category a year ahead, to see whether knowing the full moons helps.

The last 364 dates are held back. A category's forecast is its daily mean of the year before, carried
on by the yearly trend and spread over the days by month, weekday and first of the month. These
patterns are shared by all categories, as most have too few incidents for their own. The second
forecast also multiplies by how a category's count differed on full moons in the past.
Incidents are reduced to counts per date and category once; all else works on those few rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.plans.inputs import facts, full_moons
from lunacohort.session import fresh_path

#: A whole number of weeks, so that weekdays keep their share.
HORIZON = 364
#: Imagined incidents that pull a ratio of two counts towards 1.
TREND_PRIOR, MOON_PRIOR = 200, 50
_FORECAST = "incident_date date, category string, n bigint, forecast_plain double, forecast_moon double"


def _pattern(days: DataFrame, name: str) -> DataFrame:
    """How the days of one kind compare with the year around them."""
    return days.groupBy(name).agg((F.sum("total") / F.sum("usual")).alias(f"{name}_factor"))


def forecast_daily_counts(daily: DataFrame, last: datetime.date, events: DataFrame) -> DataFrame:
    """Forecasts for the ``HORIZON`` dates up to ``last`` from earlier rows of ``daily`` (``incident_date``, ``category``, ``n``).

    ``events`` (``event_date``) influences ``forecast_moon`` only. Every category of the earlier rows
    gets a forecast for every date; a date without incidents has ``n`` 0.
    """
    spark = daily.sparkSession
    start = last - datetime.timedelta(HORIZON - 1)
    past = daily.where(F.col("incident_date") < F.lit(start))
    first = past.agg(F.min("incident_date")).first()[0]
    if first is None:
        return spark.createDataFrame([], _FORECAST)
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("incident_date"))
    moons = events.select(F.col("event_date").alias("incident_date"), F.lit(True).alias("moon")).distinct()
    dates = (dates.withColumn("month", F.month("incident_date")).withColumn("weekday", F.dayofweek("incident_date"))
             .withColumn("opening", F.dayofmonth("incident_date") == 1))

    around = Window.orderBy(F.unix_date("incident_date")).rangeBetween(-HORIZON // 2, HORIZON // 2)  # one row a date
    days = (dates.where(F.col("incident_date") < F.lit(start))
            .join(past.groupBy("incident_date").agg(F.sum("n").alias("total")), "incident_date", "left")
            .fillna(0, ["total"]).withColumn("usual", F.avg("total").over(around)))
    shaped = dates
    for name in ("month", "weekday", "opening"):
        shaped = shaped.join(_pattern(days, name), name, "left")
    shape = F.lit(1.0)
    for name in ("month", "weekday", "opening"):
        shape = shape * F.coalesce(f"{name}_factor", F.lit(1.0))
    shaped = shaped.select("incident_date", shape.alias("shape"))

    def year(back: int) -> F.Column:
        return F.date_diff(F.lit(start), "incident_date").between(1 + back * HORIZON, (back + 1) * HORIZON)

    def count_in(back: int) -> F.Column:
        return F.coalesce(F.sum(F.when(year(back), F.col("n"))), F.lit(0))

    newer, older, everything = past.agg(count_in(0), count_in(1), F.sum("n")).first()
    trend = (newer + TREND_PRIOR) / (older + TREND_PRIOR)
    moon_days = days.join(shaped, "incident_date").join(moons, "incident_date")
    usual_on_moons = moon_days.agg(F.sum(F.col("usual") * F.col("shape"))).first()[0] or 0.0

    known = min(HORIZON, (start - first).days)
    levels = past.join(moons, "incident_date", "left").groupBy("category").agg(
        (count_in(0) / known * trend).alias("level"),
        ((F.coalesce(F.sum(F.when(F.col("moon"), F.col("n"))), F.lit(0)) + MOON_PRIOR)
         / (F.sum("n") * (usual_on_moons / everything) + MOON_PRIOR)).alias("moon_factor"))
    ahead = levels.select("*", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("incident_date"))
    plain = F.col("level") * F.col("shape")
    return (ahead.join(shaped, "incident_date").join(moons, "incident_date", "left")
            .join(daily, ["incident_date", "category"], "left")
            .select("incident_date", "category", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), plain.alias("forecast_plain"),
                    (plain * F.when(F.col("moon"), F.col("moon_factor")).otherwise(1.0)).alias("forecast_moon")))


def daily_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the last 364 dates per category beside both forecasts made from earlier incidents."""
    path = fresh_path(spark, "daily-counts")
    category = F.when(F.col("has_category"), F.col("category")).alias("category")
    (facts(spark, data_dir, events=False).where("incident_date is not null")
     .groupBy("incident_date", category).agg(F.count(F.lit(1)).alias("n")).write.parquet(path))
    daily = spark.read.schema("incident_date date, category string, n bigint").parquet(path)
    last = daily.agg(F.max("incident_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], _FORECAST)
    return forecast_daily_counts(daily.where("category is not null"), last, full_moons(spark, data_dir))


def daily_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, incidents of the held-back year and the squared error a day of both forecasts."""
    def error(forecast: str) -> F.Column:
        return F.avg((F.col(forecast) - F.col("n")) * (F.col(forecast) - F.col("n")))

    return daily_count_forecast(spark, data_dir).groupBy("category").agg(
        F.sum("n").alias("n"), error("forecast_plain").alias("error_plain"), error("forecast_moon").alias("error_moon"))
