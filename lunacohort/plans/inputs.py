"""Inputs every analysis starts from.

By default the current incidents are derived from ``crime_reports`` on
every job (one shuffle on the incident id). A team running many analyses
can instead write the current facts once with ``current_facts_table`` and
point the session setting ``spark.lunacohort.currentFacts`` at that
folder, and ``spark.lunacohort.currentFactsOf`` at the data folder it was
made from: jobs over that data folder then read it directly and skip the
deduplication shuffle. Jobs over any other folder are not affected, and
stored facts that are older than the reports are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lunacohort.operators.cohorts import incident_facts, with_event_flags, with_location_flags
from lunacohort.operators.current import latest_version
from lunacohort.operators.events import event_dates
from lunacohort.sources.tables import read_table, table_path


def current_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every incident in ``crime_reports``."""
    return latest_version(read_table(spark, data_dir, "crime_reports"))


def full_moons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct full-moon dates of the ``moon_phases`` calendar."""
    return event_dates(read_table(spark, data_dir, "moon_phases"))


CURRENT_FACTS_SETTING = "spark.lunacohort.currentFacts"
CURRENT_FACTS_SOURCE = "spark.lunacohort.currentFactsOf"
# Incident columns kept in the written current facts, beyond the parsed ones.
FACT_EXTRAS = ("date_text", "arrest", "domestic", "district", "beat", "iucr", "block", "x_coordinate", "y_coordinate")


def current_facts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed current incidents with every column the analyses use, to be written once.

    Write it with ``jobs.run`` and name the written folder in
    ``spark.lunacohort.currentFacts``.
    """
    return latest_version(incident_facts(read_table(spark, data_dir, "crime_reports"),
                                         *FACT_EXTRAS))


def _last_change(spark: SparkSession, path: str) -> int:
    """When a file, or the newest file of a folder, was last modified."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(jpath)
    return max([status.getModificationTime(), *(s.getModificationTime() for s in (fs.listStatus(jpath) if status.isDirectory() else []))])


def _stored_facts(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame | None:
    folder = spark.conf.get(CURRENT_FACTS_SETTING, None)
    source = spark.conf.get(CURRENT_FACTS_SOURCE, None)
    if not folder or not source or source.rstrip("/") != data_dir.rstrip("/"):
        return None
    if _last_change(spark, table_path(data_dir, "crime_reports")) > _last_change(spark, folder):
        return None
    missing = [c for c in extra if c not in FACT_EXTRAS + ("updated_on", "incident_id")]
    if missing:
        raise ValueError(f"stored current facts lack {missing}")
    stored = spark.read.parquet(folder)
    base = ["incident_id", "updated_on", "incident_date", "weekday", "category",
            "has_category", "location_description"]
    return stored.select(*base, *[c for c in extra if c not in base])


def facts(spark: SparkSession, data_dir: str, *extra: str, events: bool = True,
          locations: bool = False, before: int = 1, after: int = 1) -> DataFrame:
    """Current incidents with parsed date, weekday, category and cohort flags."""
    df = _stored_facts(spark, data_dir, *extra)
    if df is None:
        df = latest_version(incident_facts(read_table(spark, data_dir, "crime_reports"), *extra))
    if events:
        df = with_event_flags(df, read_table(spark, data_dir, "moon_phases"), before, after)
    if locations:
        df = with_location_flags(df, read_table(spark, data_dir, "location_classes"))
    return df


# SQL statement (DuckDB dialect) of the facts above, used to check the jobs:
# views named after the delivered tables must be registered. It ends inside a
# WITH clause, so a query appends ", name AS (...)" parts and a final SELECT.
CURRENT_FACTS_SQL = r"""
WITH current_reports AS (
  SELECT * FROM crime_reports
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
date_parts AS (
  SELECT *,
    TRY_CAST(regexp_extract(date_text, '(\d{2})/(\d{2})/(\d{4})', 1) AS INTEGER) AS m_,
    TRY_CAST(regexp_extract(date_text, '(\d{2})/(\d{2})/(\d{4})', 2) AS INTEGER) AS d_,
    TRY_CAST(regexp_extract(date_text, '(\d{2})/(\d{2})/(\d{4})', 3) AS INTEGER) AS y_
  FROM current_reports
),
dated AS (
  SELECT *,
    CASE WHEN m_ BETWEEN 1 AND 12 AND d_ BETWEEN 1 AND 31
      THEN least(make_date(y_, m_, 1) + (d_ - 1), last_day(make_date(y_, m_, 1))) END
      AS incident_date
  FROM date_parts
),
events AS (
  SELECT DISTINCT CAST(strptime(date_text, '%m/%d/%Y') AS DATE) AS event_date
  FROM moon_phases
  WHERE regexp_full_match(phase_id, '[+-]?[0-9]+') AND TRY_CAST(phase_id AS BIGINT) = 3
    AND regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND try_strptime(date_text, '%m/%d/%Y') IS NOT NULL
),
near_dates AS (
  SELECT DISTINCT event_date + CAST(g.i AS INTEGER) AS d
  FROM events, generate_series(-1, 1) AS g(i)
),
classes AS (
  SELECT DISTINCT
    CASE WHEN length(location_description) >= 2 AND location_description LIKE '"%"'
      THEN replace(substr(location_description, 2, length(location_description) - 2), '""', '"')
      ELSE location_description END AS location,
    location_class
  FROM location_classes
),
facts AS (
  SELECT incident_id, incident_date, dayname(incident_date) AS weekday,
    primary_type AS category,
    coalesce(regexp_matches(primary_type, '[^\x00-\x20]'), false) AS has_category,
    location_description, date_text, arrest, domestic, district, beat, iucr, block, updated_on,
    incident_date IS NOT NULL AND incident_date IN (SELECT event_date FROM events) AS on_event_day,
    incident_date IS NOT NULL AND incident_date IN (SELECT d FROM near_dates) AS near_event,
    location_description IN (SELECT location FROM classes WHERE location_class = 'INDOOR')
      IS TRUE AS is_indoor,
    location_description IN (SELECT location FROM classes WHERE location_class = 'OUTDOOR')
      IS TRUE AS is_outdoor
  FROM dated
)"""
