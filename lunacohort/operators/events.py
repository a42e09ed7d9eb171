"""Event calendar: event dates, phase labels and event windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunacohort.functions import phase_name, read_int, strict_date
from lunacohort.functions.phases import FULL_MOON


def phase_rows(calendar: DataFrame) -> DataFrame:
    """Calendar rows typed as ``(event_date, phase_id)``; bad fields are null."""
    return calendar.select(
        strict_date("date_text").alias("event_date"),
        read_int("phase_id").alias("phase_id"),
    )


def event_dates(calendar: DataFrame, phase_id: int = FULL_MOON, distinct: bool = True) -> DataFrame:
    """Distinct dates of calendar rows whose id is ``phase_id``.

    The id decides, not the delivered phase name; rows with a non-integer id
    or an unreadable date give nothing, and repeated rows give one date.
    """
    rows = (phase_rows(calendar)
            .where((F.col("phase_id") == phase_id) & F.col("event_date").isNotNull())
            .select("event_date"))
    return rows.distinct() if distinct else rows


def phase_labels(calendar: DataFrame) -> DataFrame:
    """Distinct ``(event_date, phase_id, phase_name)`` for ids 1-4 with a date."""
    return (phase_rows(calendar)
            .where(F.col("phase_id").between(1, 4) & F.col("event_date").isNotNull())
            .distinct()
            .withColumn("phase_name", phase_name("phase_id")))


def window_dates(events: DataFrame, before: int = 1, after: int = 1) -> DataFrame:
    """Distinct dates ``d`` with some event ``e`` where ``e - before <= d <= e + after``."""
    return (events.select(F.explode(F.sequence(
        F.date_sub("event_date", before), F.date_add("event_date", after))).alias("window_date"))
        .distinct())


def date_flags(events: DataFrame, before: int = 1, after: int = 1) -> DataFrame:
    """One row per date in any event window: ``(flag_date, on_event_day, in_window)``.

    ``on_event_day`` marks an event date itself. The table is keyed by date,
    so joining it to incidents never repeats an incident; ``events`` may
    hold repeated dates.
    """
    days = events.select(
        "event_date",
        F.explode(F.sequence(F.date_sub("event_date", before),
                             F.date_add("event_date", after))).alias("flag_date"))
    return (days.groupBy("flag_date")
            .agg(F.max(F.col("flag_date") == F.col("event_date")).alias("on_event_day"))
            .withColumn("in_window", F.lit(True)))
