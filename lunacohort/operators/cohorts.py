"""Incident facts and cohorts.

An incident's facts are its parsed date, weekday and category plus flags for
the event windows and location classes it falls in. Flags come from joins to
small dimensions keyed by date or label, so no incident is ever repeated, and
one pass over the incidents can feed every cohort at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lunacohort.functions import has_text, lenient_date, weekday_name
from lunacohort.operators.events import date_flags, event_dates
from lunacohort.operators.locations import location_flags

COHORTS = ("all", "event", "non_event")
LOCATION_CLASSES = ("any", "indoor", "outdoor")
# Event windows: 'day' is the exact event date, 'pm1' one day either side.
WINDOWS = ("day", "pm1")


def incident_facts(reports: DataFrame, *extra: str) -> DataFrame:
    """Parsed date, weekday and category of each report row, plus ``extra`` columns.

    ``category`` is the primary type as written; ``has_category`` is false
    for null or blank types, which the category analyses leave out. The
    facts depend on the row alone, so they can be derived before the
    latest version is picked: the parse then runs once per row in the scan
    stage and later filters see a plain column.
    """
    keep = [c for c in extra if c not in ("incident_id", "updated_on", "location_description")]
    parsed = reports.select(
        "incident_id",
        "updated_on",
        lenient_date("date_text").alias("incident_date"),
        F.col("primary_type").alias("category"),
        has_text("primary_type").alias("has_category"),
        "location_description",
        *keep,
    )
    return parsed.select(
        "incident_id", "updated_on", "incident_date",
        weekday_name("incident_date").alias("weekday"),
        "category", "has_category", "location_description", *keep)


def with_date_flags(facts: DataFrame, events: DataFrame, before: int = 1, after: int = 1,
                    day_col: str = "on_event_day", window_col: str = "near_event") -> DataFrame:
    """Add ``day_col`` (date is one of ``events``) and ``window_col`` (within the window).

    Both are false for undated incidents. The dates are few, which Spark sees from the calendar's
    size, so it sends them to the incidents and not the other way round.
    """
    flags = (date_flags(events, before, after)
             .withColumnRenamed("on_event_day", "_on_day")
             .withColumnRenamed("in_window", "_in_window"))
    joined = facts.join(flags, facts["incident_date"] == flags["flag_date"], "left")
    return (joined
            .withColumn(day_col, F.coalesce(F.col("_on_day"), F.lit(False)))
            .withColumn(window_col, F.coalesce(F.col("_in_window"), F.lit(False)))
            .drop("flag_date", "_on_day", "_in_window"))


def with_event_flags(facts: DataFrame, calendar: DataFrame, before: int = 1, after: int = 1,
                     day_col: str = "on_event_day", window_col: str = "near_event") -> DataFrame:
    """``with_date_flags`` for the full moons of a phase calendar."""
    return with_date_flags(facts, event_dates(calendar, distinct=False), before, after, day_col, window_col)


def with_location_flags(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``is_indoor`` and ``is_outdoor``: exact, case-sensitive label match."""
    flags = location_flags(classes)
    joined = facts.join(flags, facts["location_description"] == flags["location"], "left")
    return joined.select(
        *[facts[c] for c in facts.columns],
        F.coalesce(flags["is_indoor"], F.lit(False)).alias("is_indoor"),
        F.coalesce(flags["is_outdoor"], F.lit(False)).alias("is_outdoor"))


def cohort_condition(cohort: str, window: str = "pm1") -> Column:
    """Predicate for an event cohort under a window.

    ``pm1``: event within one day of an event date, non-event otherwise,
    undated incidents included. ``day``: event on an event date, non-event
    on any other known date.
    """
    if cohort == "all":
        return F.lit(True)
    if window == "pm1":
        flag = F.col("near_event")
        return flag if cohort == "event" else ~flag
    if window == "day":
        flag = F.col("on_event_day")
        return flag if cohort == "event" else (F.col("incident_date").isNotNull() & ~flag)
    raise ValueError(f"unknown window {window!r}")


def location_condition(location_class: str) -> Column:
    """Predicate for a location class: any, indoor or outdoor."""
    if location_class == "any":
        return F.lit(True)
    if location_class == "indoor":
        return F.col("is_indoor")
    if location_class == "outdoor":
        return F.col("is_outdoor")
    raise ValueError(f"unknown location class {location_class!r}")
