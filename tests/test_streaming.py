"""Streaming jobs: results equal the batch jobs, across restarts and replayed batches."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from lunacohort.plans import profiling, series
from lunacohort.sources.tables import read_table, table_path
from lunacohort.streaming import current_table
from lunacohort.streaming.common import stream_folder, stream_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(source: str, name: str, folder: str, parts: int, reverse: bool = False) -> list[str]:
    """Cut one table into ``parts`` files of consecutive rows, optionally newest first."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    slices = [table.slice(i * step, step) for i in range(parts)]
    if reverse:
        slices = slices[::-1]
    paths = []
    for i, part in enumerate(slices):
        path = os.path.join(folder, f"{name}_{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("reverse", [False, True])
def test_current_table_survives_restart(spark, odd, reverse):
    landing = tempfile.mkdtemp(prefix="run-landing-")
    root = tempfile.mkdtemp(prefix="run-stream-")
    staged = tempfile.mkdtemp(prefix="run-staged-")
    paths = land(table_path(odd, "crime_reports"), "crime_reports", staged, 4, reverse)
    for p in paths[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    current_table.run_current_table(stream_folder(spark, landing, "crime_reports", 1), root)
    for p in paths[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    current_table.run_current_table(stream_folder(spark, landing, "crime_reports", 1), root)
    assert rows(current_table.current_table(spark, root)) == rows(
        profiling.latest_incident_version(spark, odd))
    assert rows(current_table.daily_counts(spark, root)) == rows(
        series.daily_category_counts(spark, odd))
    from pyspark.sql import functions as F
    from lunacohort.plans.inputs import facts
    expected = (facts(spark, odd, events=False).where("has_category")
                .groupBy("category").agg(F.count(F.lit(1)).alias("n")))
    assert rows(current_table.category_counts(spark, root)) == rows(expected)


def test_stop_inside_a_batch_changes_nothing(spark, odd, monkeypatch):
    """A batch that stops behind its first write is repeated and gives the same table and counts."""
    landing, root = tempfile.mkdtemp(prefix="run-landing-"), tempfile.mkdtemp(prefix="run-stream-")
    land(table_path(odd, "crime_reports"), "part", landing, 3)
    source = stream_folder(spark, landing, "crime_reports", 1)
    write, written = current_table.write_once, []

    def stop_once(df, path):
        written.append(path)
        if len(written) == 4:  # the counts of the second batch
            raise RuntimeError("made to stop")
        return write(df, path)

    monkeypatch.setattr(current_table, "write_once", stop_once)
    with pytest.raises(Exception, match="made to stop"):
        current_table.run_current_table(source, root)
    current_table.run_current_table(source, root)
    assert rows(current_table.current_table(spark, root)) == rows(profiling.latest_incident_version(spark, odd))
    assert rows(current_table.daily_counts(spark, root)) == rows(series.daily_category_counts(spark, odd))


def test_alerts_exceed_baseline_inside_windows(spark, sf0001):
    from lunacohort.plans import calendar, intervals, streams
    alerts = streams.stream_event_window_alerts(spark, sf0001).toPandas()
    windows = {r[0] for r in calendar.event_window_dates(spark, sf0001).collect()}
    base = {(r["weekday"], r["category"]): r["mean"] + r["half_width"]
            for r in intervals.interval_non_event(spark, sf0001).collect()}
    daily = {(r["incident_date"], r["category"]): r["n"]
             for r in series.daily_category_counts(spark, sf0001).collect()}
    assert len(alerts) > 0
    for r in alerts.itertuples():
        assert r.incident_date in windows
        assert r.n > r.baseline_high
        assert r.baseline_high == base[(r.weekday, r.category)]
        assert r.n == daily[(r.incident_date, r.category)]
    expected = {k for k, n in daily.items() if k[0] in windows
                and (k[0].strftime("%A"), k[1]) in base and n > base[(k[0].strftime("%A"), k[1])]}
    assert set(zip(alerts.incident_date, alerts.category)) == expected


def test_every_file_of_a_table_and_no_other(spark, odd):
    """Files of any name are read, and a neighbour with a similar name is not."""
    source = tempfile.mkdtemp(prefix="run-table-")
    for name, parts in (("crime_reports.parquet", 3), ("crime_reports_2019_backup.parquet", 1)):
        os.mkdir(os.path.join(source, name))
        land(table_path(odd, "crime_reports"), "x", os.path.join(source, name), parts)
    root = tempfile.mkdtemp(prefix="run-stream-")
    current_table.run_current_table(stream_table(spark, source, "crime_reports"), root)
    assert len(spark.read.parquet(f"{root}/versions").select("batch_id").distinct().collect()) == 1
    assert rows(current_table.current_table(spark, root)) == rows(profiling.latest_incident_version(spark, odd))
