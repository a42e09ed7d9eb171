"""Writing jobs: reports and tables replace the last run; merges are idempotent."""

from __future__ import annotations

import os
import tempfile

import pytest

from lunacohort.jobs import JOBS, run
from lunacohort.sources.sinks import publish, restore, write_table
from lunacohort.sources.tables import read_table


def test_report_written_as_one_ordered_file(spark, sf0001, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "share_event")
    run(spark, "share_event", odd, out, report=True)
    assert run(spark, "share_event", sf0001, out, report=True) == out
    part, = [p for p in os.listdir(out) if p.startswith("part-")]
    with open(os.path.join(out, part), encoding="utf-8") as fh:
        text = fh.read().splitlines()
    expected = [r.line for r in JOBS["share_report_text"](spark, sf0001).orderBy("line_no").collect()]
    assert text == expected


def test_table_replaces_the_last_one(spark, sf0001, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "current")
    run(spark, "latest_incident_version", odd, out)
    run(spark, "latest_incident_version", sf0001, out)
    assert spark.read.parquet(out).count() == JOBS["latest_incident_version"](spark, sf0001).count()


def test_failed_and_stopped_runs_keep_the_last_result(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    out = os.path.join(folder, "result")
    write_table(spark.range(3), out)

    def fail(path):
        spark.range(5).write.parquet(path)
        raise RuntimeError("made to fail")

    with pytest.raises(RuntimeError):
        publish(spark, fail, out)
    assert spark.read.parquet(out).count() == 3
    write_table(spark.range(4), out)
    # As if a run had stopped between taking the last result away and placing its own.
    os.makedirs(os.path.join(folder, "_replaced", "result"), exist_ok=True)
    os.rename(out, os.path.join(folder, "_replaced", "result", "99990101T000000000000"))
    assert restore(spark, out) and spark.read.parquet(out).count() == 4
    os.mkdir(os.path.join(folder, "other"))
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), os.path.join(folder, "other"))
    assert not restore(spark, os.path.join(folder, "never"))


def test_interval_matrix_equals_single_presets(spark, odd):
    from lunacohort.plans import intervals, matrix
    whole = matrix.interval_matrix(spark, odd)
    for cohort in ("event", "non_event"):
        for cls in ("any", "indoor", "outdoor"):
            part = whole.where((whole.cohort == cohort) & (whole.location_class == cls)).drop(
                "cohort", "location_class")
            single = intervals.cohort_intervals(spark, odd, cohort, cls)
            a = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                       for r in part.collect())
            b = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                       for r in single.collect())
            assert a == b, (cohort, cls)


def test_shuffled_join_fallback_gives_same_result(spark, odd):
    from lunacohort.plans import shares
    expected = sorted(map(tuple, shares.share_event_indoor(spark, odd).collect()))
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = shares.share_event_indoor(spark, odd)
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().sparkPlan().toString()
        assert sorted(map(tuple, df.collect())) == expected
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_share_matrix_equals_single_presets(spark, odd):
    from lunacohort.plans import matrix, shares
    whole = matrix.share_matrix(spark, odd)
    cases = {("pm1", "all", "any"): shares.share_all, ("pm1", "event", "any"): shares.share_event,
             ("pm1", "non_event", "indoor"): shares.share_non_event_indoor,
             ("pm1", "event", "outdoor"): shares.share_event_outdoor,
             ("day", "event", "any"): shares.share_event_exact_day}
    for (window, cohort, cls), job in cases.items():
        part = whole.where((whole.window == window) & (whole.cohort == cohort)
                           & (whole.location_class == cls)).select(
            "category", "n", "pct", "position")
        a = sorted((c, n, round(p, 9), pos) for c, n, p, pos in part.collect())
        b = sorted((c, n, round(p, 9), pos) for c, n, p, pos in job(spark, odd).collect())
        assert a == b, (window, cohort, cls)
