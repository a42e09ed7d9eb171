"""Calendar and dimension jobs: event dates, phase labels, windows, location classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.functions import PHASE_NAMES, phase_name, read_int, strict_date
from lunacohort.operators.events import event_dates, phase_labels as label_phases, window_dates
from lunacohort.operators.locations import location_class_dimension as class_dimension
from lunacohort.sources.tables import read_table


def full_moon_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct full-moon dates: the event list every cohort is built from."""
    return event_dates(read_table(spark, data_dir, "moon_phases"))


def phase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar date with its phase id and the phase's standard name."""
    return label_phases(read_table(spark, data_dir, "moon_phases"))


def event_window_dates(spark: SparkSession, data_dir: str, before: int = 1,
                       after: int = 1) -> DataFrame:
    """Full-moon dates widened by ``before`` and ``after`` days, as one distinct set."""
    return window_dates(full_moon_dates(spark, data_dir), before, after)


def location_class_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct label and class pairs, CSV quoting undone."""
    return class_dimension(read_table(spark, data_dir, "location_classes"))


def calendar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows with an unreadable id or date, a mismatched name, or copies."""
    cal = read_table(spark, data_dir, "moon_phases")
    copies = cal.groupBy(*cal.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    pid = read_int("phase_id")
    bad_id = ~F.coalesce(pid.between(1, 4), F.lit(False))
    bad_date = strict_date("date_text").isNull()
    mismatch = ~bad_id & (F.col("phase") != phase_name(pid))
    out = copies.select(
        "date_text", "phase", "phase_id", "n_copies",
        bad_id.alias("bad_id"), bad_date.alias("bad_date"),
        mismatch.alias("name_mismatch"), (F.col("n_copies") > 1).alias("repeated"))
    return out.where("bad_id OR bad_date OR name_mismatch OR repeated")


# SQL statements of the results of the calendar jobs.
_PHASE_ROWS_SQL = """
WITH phase_rows AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END AS event_date,
    CASE WHEN regexp_full_match(phase_id, '[+-]?[0-9]+') THEN TRY_CAST(phase_id AS INTEGER) END
      AS pid
  FROM moon_phases
)"""
FULL_MOON_DATES_SQL = _PHASE_ROWS_SQL + """
SELECT DISTINCT event_date FROM phase_rows WHERE pid = 3 AND event_date IS NOT NULL"""
PHASE_LABELS_SQL = _PHASE_ROWS_SQL + f"""
SELECT DISTINCT event_date, pid AS phase_id,
  CASE pid WHEN 1 THEN '{PHASE_NAMES[1]}' WHEN 2 THEN '{PHASE_NAMES[2]}'
    WHEN 3 THEN '{PHASE_NAMES[3]}' WHEN 4 THEN '{PHASE_NAMES[4]}' END AS phase_name
FROM phase_rows WHERE pid BETWEEN 1 AND 4 AND event_date IS NOT NULL"""
EVENT_WINDOW_DATES_SQL = _PHASE_ROWS_SQL + """
SELECT DISTINCT event_date + CAST(g.i AS INTEGER) AS window_date
FROM phase_rows, generate_series(-1, 1) AS g(i)
WHERE pid = 3 AND event_date IS NOT NULL"""
LOCATION_CLASS_DIMENSION_SQL = """
SELECT DISTINCT
  CASE WHEN length(location_description) >= 2 AND location_description LIKE '"%"'
    THEN replace(substr(location_description, 2, length(location_description) - 2), '""', '"')
    ELSE location_description END AS location,
  location_class
FROM location_classes"""
CALENDAR_ANOMALIES_SQL = _PHASE_ROWS_SQL + f""",
copies AS (
  SELECT date_text, time_text, phase, phase_id, datetime_text, epoch_seconds, friendly_date,
    any_value(event_date) AS event_date, any_value(pid) AS pid, count(*) AS n_copies
  FROM phase_rows GROUP BY ALL
),
flagged AS (
  SELECT date_text, phase, phase_id, n_copies,
    coalesce(NOT (pid BETWEEN 1 AND 4), true) AS bad_id,
    event_date IS NULL AS bad_date,
    coalesce(pid BETWEEN 1 AND 4, false) AND phase <> CASE pid
      WHEN 1 THEN '{PHASE_NAMES[1]}' WHEN 2 THEN '{PHASE_NAMES[2]}'
      WHEN 3 THEN '{PHASE_NAMES[3]}' WHEN 4 THEN '{PHASE_NAMES[4]}' END AS name_mismatch,
    n_copies > 1 AS repeated
  FROM copies
)
SELECT * FROM flagged WHERE bad_id OR bad_date OR name_mismatch OR repeated"""
