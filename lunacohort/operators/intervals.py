"""Weekday interval statistics of daily incident counts.

For one cohort, weekday and category, ``x`` is the count on a date, ``S``
the sum of ``x``, ``Q`` the sum of ``x**2`` and ``k`` the number of dates with
``x > 0``. ``N`` is the number of dates of the weekday with at least one
incident of any category in the cohort; dates without the category count as
``x = 0``. Everything is computed from sparse daily counts, without a dense
date-by-category grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunacohort.operators.shares import with_day_counts

Z_95 = 1.96


def daily_counts(incidents: DataFrame, *by: str) -> DataFrame:
    """``(*by, incident_date, weekday, category, x)`` for dated incidents with a category."""
    return (incidents.where(F.col("has_category") & F.col("incident_date").isNotNull())
            .groupBy(*by, "incident_date", "weekday", "category")
            .agg(F.count(F.lit(1)).alias("x")))


def weekday_intervals(incidents: DataFrame, compat: bool = False, z: float = Z_95,
                      by: tuple[str, ...] = ()) -> DataFrame:
    """``(*by, weekday, n_days, category, total, mean, stddev, half_width)``.

    Default: ``total = S``, ``mean = S / N`` and the population deviation
    over all ``N`` dates, zeros included. With ``compat`` the older
    arithmetic is reproduced: the earliest date with the category adds one
    instead of its count, and the squared deviations sum only over dates
    with the category while still dividing by ``N``. ``by`` splits the
    incidents into several cohorts computed in the same pass.
    """
    return intervals_from_daily(daily_counts(incidents, *by), compat, z, by)


def intervals_from_daily(daily: DataFrame, compat: bool = False, z: float = Z_95,
                         by: tuple[str, ...] = ()) -> DataFrame:
    """Weekday intervals from daily counts ``(*by, incident_date, weekday, category, x)``."""
    daily = with_day_counts(daily, [*by, "weekday"])
    joined = daily.groupBy(*by, "weekday", "n_days", "category").agg(
        F.sum("x").alias("s"),
        F.sum(F.col("x").cast("decimal(38,0)") * F.col("x")).alias("q"),
        F.count(F.lit(1)).alias("k"),
        F.min_by("x", "incident_date").alias("x_first"))
    n = F.col("n_days").cast("double")
    if compat:
        total = F.col("s") - F.col("x_first") + 1
        mean = total / n
        variance = (F.col("q").cast("double") - 2 * mean * F.col("s")
                    + F.col("k") * mean * mean) / n
    else:
        total = F.col("s")
        mean = total / n
        big_n = F.col("n_days").cast("decimal(38,0)")
        numerator = big_n * F.col("q") - F.col("s").cast("decimal(38,0)") * F.col("s")
        variance = numerator.cast("double") / (n * n)
    stddev = F.sqrt(F.greatest(variance, F.lit(0.0)))
    return (joined
            .withColumn("total", total.cast("bigint"))
            .withColumn("mean", mean)
            .withColumn("stddev", stddev)
            .withColumn("half_width", z * F.col("stddev") / F.sqrt(n))
            .select(*by, "weekday", "n_days", "category", "total", "mean", "stddev",
                    "half_width"))


def abnormal_flags(stats: DataFrame, flag: str = "on_event_day") -> DataFrame:
    """Compare event-day means with the baseline 95% interval.

    ``stats`` holds weekday intervals split by the boolean column ``flag``
    (true for the event cohort, false for the baseline). One row per weekday
    and category on either side. ``abnormal`` is true when the event mean
    lies outside ``[low, high]`` of the baseline; ``intervals_disjoint``
    when the two intervals share no point. Missing sides give nulls. The
    flag is a screen, not a significance test. Both sides are pivoted in
    one aggregation instead of a join of two separately computed tables.
    """
    event, base = F.col(flag), ~F.col(flag)
    hw = F.col("half_width")
    sides = stats.groupBy("weekday", "category").agg(
        F.max(F.when(event, F.col("mean"))).alias("event_mean"),
        F.max(F.when(event, hw)).alias("e_hw"),
        F.max(F.when(base, F.col("mean"))).alias("baseline_mean"),
        F.max(F.when(base, hw)).alias("b_hw"))
    low = F.col("baseline_mean") - F.col("b_hw")
    high = F.col("baseline_mean") + F.col("b_hw")
    e_low = F.col("event_mean") - F.col("e_hw")
    e_high = F.col("event_mean") + F.col("e_hw")
    abnormal = (F.col("event_mean") < low) | (F.col("event_mean") > high)
    disjoint = (e_high < low) | (e_low > high)
    return sides.select("weekday", "category", "event_mean", "baseline_mean",
                        low.alias("low"), high.alias("high"),
                        abnormal.alias("abnormal"), disjoint.alias("intervals_disjoint"))
