"""Report jobs: the share, weekday share and interval reports as ordered text lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.operators.reports import (
    interval_csv,
    interval_report,
    share_report,
    weekday_share_report,
)
from lunacohort.plans import intervals, matrix, shares, weekdays
from lunacohort.session import fresh_path

# Titles and subtitles of the reports, as the older reports print them.
SHARE_TITLES = {
    "share_all": "Crime Statistics",
    "share_event": "Full Moon Crime Statistics",
    "share_non_event": "Not Full Moon Crime Statistics",
    "share_event_indoor": "Indoor Full Moon Crime Statistics",
    "share_non_event_indoor": "Indoor Not Full Moon Crime Statistics",
    "share_event_outdoor": "Outdoor Full Moon Crime Statistics",
    "share_non_event_outdoor": "Outdoor Not Full Moon Crime Statistics",
}
WEEKDAY_TITLES = {
    "weekday_share_all": ("Day of Week Crime Statistics",
                          "Crime Percentage By Type on Corresponding Day of Week"),
    "weekday_share_event": ("Day of Week Crime With Full Moon Statistics",
                            "Crime Percentage By Type Only on Full Moons on Corresponding Day of Week"),
    "weekday_share_non_event": (
        "Day of Week Crime With Non-Full Moon Statistics",
        "Crime Percentage By Type Only on Non-Full Moons on Corresponding Day of Week"),
}
INTERVAL_SUBTITLE = "Incidents a day, with the range that the mean of such days should lie in"
INTERVAL_TITLES = {
    "interval_event": "Day of Week Crime .95 Confidence Interval Full Moon",
    "interval_event_indoor": "Day of Week Crime .95 Confidence Interval Full Moon Inside",
    "interval_event_outdoor": "Day of Week Crime .95 Confidence Interval Full Moon Outside",
    "interval_non_event": "Day of Week Crime .95 Confidence Interval Not Full Moon",
    "interval_non_event_indoor": "Day of Week Crime .95 Confidence Interval Not Full Moon Inside",
    "interval_non_event_outdoor": "Day of Week Crime .95 Confidence Interval Not Full Moon Outside",
}


def share_report_for(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The text report of one category share job."""
    return share_report(getattr(shares, job)(spark, data_dir), SHARE_TITLES[job])


def weekday_share_report_for(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return _weekday_share_report(getattr(weekdays, job)(spark, data_dir), job)


def _weekday_share_report(rows: DataFrame, job: str) -> DataFrame:
    title, subtitle = WEEKDAY_TITLES[job]
    return weekday_share_report(rows, title, subtitle, ("", "") if job == "weekday_share_all" else ())


def interval_report_for(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return interval_report(getattr(intervals, job)(spark, data_dir), INTERVAL_TITLES[job], INTERVAL_SUBTITLE)


def share_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-window category share report with its CSV section."""
    return share_report_for(spark, data_dir, "share_event")


def weekday_share_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-days weekday share report: blocks Sunday to Saturday, then CSV."""
    return weekday_share_report_for(spark, data_dir, "weekday_share_all")


def interval_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-moon weekday interval report, then its CSV section."""
    return interval_report_for(spark, data_dir, "interval_event")


def results_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-moon weekday interval results as CSV lines with a header."""
    return interval_csv(intervals.interval_event(spark, data_dir))


def _listed(spark: SparkSession, titles: dict[str, str], prefix: str) -> DataFrame:
    """Reports with their title and the cohort and location class that their names say."""
    rows = []
    for name, title in titles.items():
        cohort = name.removeprefix(prefix)
        place = next((c for c in ("indoor", "outdoor") if cohort.endswith(f"_{c}")), "any")
        rows.append(F.struct(F.lit(name).alias("report"), F.lit(title).alias("title"),
                             F.lit(cohort.removesuffix(f"_{place}")).alias("cohort"), F.lit(place).alias("location_class")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def interval_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six weekday interval reports from one pass over the incidents, keyed by cohort and location class."""
    return interval_report(matrix.interval_matrix(spark, data_dir), F.col("title"), INTERVAL_SUBTITLE,
                           by=("cohort", "location_class"), reports=_listed(spark, INTERVAL_TITLES, "interval_"))


def all_study_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all sixteen reports, keyed by ``report``: seven category shares, three weekday shares, six weekday intervals.

    Incidents are read once, for counts per date, category and flags. Those are stored, and every
    report is made from them.
    """
    path = fresh_path(spark, "study-counts")
    matrix.daily_flag_counts(spark, data_dir).write.parquet(path)
    counts = spark.read.parquet(path)
    places = ("cohort", "location_class")
    shared = matrix.shares_from_matrix(matrix.matrix_from_counts(counts.where("category is not null"))).where("window = 'pm1'")
    listed = {"share_": _listed(spark, SHARE_TITLES, "share_"), "interval_": _listed(spark, INTERVAL_TITLES, "interval_")}
    parts = [
        share_report(shared, F.col("title"), by=places, reports=listed["share_"]).join(listed["share_"], list(places)),
        interval_report(matrix.intervals_from_counts(counts), F.col("title"), INTERVAL_SUBTITLE, by=places, reports=listed["interval_"])
        .join(listed["interval_"], list(places))]
    weekday_shares = matrix.weekday_shares_from_counts(counts)
    for name in WEEKDAY_TITLES:
        own = weekday_shares.where(F.col("cohort") == name.removeprefix("weekday_share_"))
        parts.append(_weekday_share_report(own, name).withColumn("report", F.lit(name)))
    found = [p.select("report", "line_no", "line") for p in parts]
    return reduce(DataFrame.unionByName, found)
