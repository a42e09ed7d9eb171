"""From delivered CSV files to published category shares.

    python -m lunacohort.refresh --files /data/delivered --calendar /data/calendar \
        --store /data/incidents --out /data/results/shares

Every run takes in the incident files that came since the last one, updates the stored incident
table, and replaces the published shares of incidents near full moons and at other times.
``--incidents`` names an incident table to start from. A run that stops changes no result; the next
one goes on from where it stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.functions.phases import FULL_MOON
from lunacohort.operators.cohorts import incident_facts, with_date_flags
from lunacohort.operators.shares import category_share
from lunacohort.session import build_session, fresh_path
from lunacohort.sources.delivered_files import read_delivered_lines
from lunacohort.sources.incident_lines import split_calendar_lines
from lunacohort.sources.sinks import write_table
from lunacohort.sources.tables import read_table
from lunacohort.streaming.incident_store import stored_incidents, take_in_files, take_in_lines


def cohort_shares(incidents: DataFrame, calendar_lines: DataFrame) -> DataFrame:
    """Category shares within one day of a full moon and at other times, from one pass over current incidents."""
    events = (split_calendar_lines(calendar_lines)
              .where((F.col("phase_id") == FULL_MOON) & F.col("event_date").isNotNull()).select("event_date"))
    flagged = with_date_flags(incident_facts(incidents), events)
    return category_share(flagged.withColumn("cohort", F.when(F.col("near_event"), "event").otherwise("non_event")), "cohort")


def refresh_shares(spark: SparkSession, files: str, calendar: str, store: str, out: str,
                   first: DataFrame | None = None) -> str:
    """Take in new files, then publish the shares at ``out``; returns ``out``."""
    take_in_files(spark, files, store, first)
    return write_table(cohort_shares(stored_incidents(spark, store), read_delivered_lines(spark, calendar)), out)


def refresh_shares_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shares published after merging all delivered lines into a new store that starts from ``crime_reports``."""
    store = fresh_path(spark, "incident-store")
    take_in_lines(read_table(spark, data_dir, "crime_report_lines"), store, 0, read_table(spark, data_dir, "crime_reports"))
    shares = cohort_shares(stored_incidents(spark, store), read_table(spark, data_dir, "moon_phase_lines"))
    return spark.read.parquet(write_table(shares, f"{store}/shares"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--files", required=True, help="folder of delivered incident CSV files")
    parser.add_argument("--calendar", required=True, help="folder of lunar-phase CSV files")
    parser.add_argument("--store", required=True, help="folder of the incident table and its progress")
    parser.add_argument("--out", required=True, help="folder that the shares are put at")
    parser.add_argument("--incidents", help="Parquet table of incident reports to start from")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("lunacohort-refresh", master=args.master)
    first = spark.read.parquet(args.incidents) if args.incidents else None
    refresh_shares(spark, args.files, args.calendar, args.store, args.out, first)


if __name__ == "__main__":
    main()
