"""Rendered reports against lines built in Python from the SQL results."""

from __future__ import annotations

import decimal
import os
import tempfile

import pytest

from conftest import data_root, run_sql
from lunacohort.functions import WEEKDAYS
from lunacohort.jobs import run
from lunacohort.operators.reports import interval_report
from lunacohort.plans import intervals, reports, shares, weekdays


def two(x: float) -> str:
    return str(decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"),
                                                 rounding=decimal.ROUND_HALF_UP))


def lines(df) -> list[str]:
    rows = df.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    return [r.line for r in rows]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_share_report_text(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    rows = run_sql(data_dir, shares.SHARE_EVENT_SQL).sort_values("position")
    title = "Full Moon Crime Statistics"
    expected = [title, "=" * len(title), f"Total # crimes: {int(rows.n.sum())}",
                "Crime Percentage By Type", "-" * len("Crime Percentage By Type")]
    expected += [f"{r.category} ({r.n}): {two(r.pct)}" for r in rows.itertuples()]
    expected += ["", "", "Type,Number,% of Total"]
    expected += [f"{r.category},{r.n},{two(r.pct)}" for r in rows.itertuples()]
    assert lines(reports.share_report_text(spark, data_dir)) == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_results_csv_export(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    rows = run_sql(data_dir, intervals.INTERVAL_EVENT_SQL)
    rows["wd"] = rows.weekday.map(WEEKDAYS.index)
    rows = rows.sort_values(["wd", "category"])
    expected = ["Day Of Week,Type,Number,Ave,StdDev,ConfIntv"] + [
        f"{r.weekday},{r.category},{r.total},{two(r.mean)},{two(r.stddev)},{two(r.half_width)}"
        for r in rows.itertuples()]
    assert lines(reports.results_csv_export(spark, data_dir)) == expected


RULE = "=" * 12


@pytest.mark.parametrize("job", ["weekday_share_all", "weekday_share_event"])
def test_weekday_share_report(spark, sf0001, job):
    rows = run_sql(sf0001, getattr(weekdays, f"{job.upper()}_SQL"))
    title, subtitle = reports.WEEKDAY_TITLES[job]
    expected, csv = [title, "=" * len(title), subtitle, "-" * len(subtitle)], []
    for day in WEEKDAYS:
        own = rows[rows.weekday == day].sort_values("position")
        expected += ["", ""] * (job == "weekday_share_all")
        expected += [RULE, day, f"Total Number of {day}s: {own.n_days.max() if len(own) else 0}", RULE]
        expected += [f"{r.category} ({r.n}): {two(r.pct)}" for r in own.itertuples()]
        csv += [f"{day},{r.category},{r.n},{two(r.pct)}" for r in own.itertuples()]
    expected += ["", "", "Day Of Week,Type,Number,% of Total", *csv]
    assert lines(reports.weekday_share_report_for(spark, sf0001, job)) == expected


def test_interval_reports(spark, sf0001):
    found = reports.interval_matrix_report(spark, sf0001).cache()
    assert found.select("cohort", "location_class").distinct().count() == 6
    for job, title in reports.INTERVAL_TITLES.items():
        rows = run_sql(sf0001, getattr(intervals, f"{job.upper()}_SQL"))
        expected, csv = [title, "=" * len(title), reports.INTERVAL_SUBTITLE, "-" * len(reports.INTERVAL_SUBTITLE)], []
        for day in WEEKDAYS:
            own = rows[rows.weekday == day].sort_values("category")
            expected += [RULE, f"{day} (Occurrences {own.n_days.max() if len(own) else 0})", RULE]
            for r in own.itertuples():
                mean, dev, half = two(r.mean), two(r.stddev), two(r.half_width)
                expected.append(f"{r.category} Occurrences {r.total}, Average {mean} ± {dev}, .95 Confidence Interval {mean} ± {half}")
                csv.append(f"{day},{r.category},{r.total},{mean},{dev},{half}")
            expected += ["", ""]
        expected += ["", "", "Day Of Week,Type,Number,Ave,StdDev,ConfIntv", *csv]
        cohort = "non_event" if "non_event" in job else "event"
        place = job.rpartition("_")[2] if job.endswith("door") else "any"
        assert lines(found.where(f"cohort = '{cohort}' and location_class = '{place}'")) == expected
    assert lines(reports.interval_report_text(spark, sf0001)) == lines(found.where("cohort = 'event' and location_class = 'any'"))


def test_report_without_rows(spark, sf0001):
    empty = intervals.interval_event(spark, sf0001).where("false")
    assert len(lines(interval_report(empty, "T", "S"))) == 4 + 7 * 5 + 3


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(6.125,), (0.005,), (2.675,)], "x double")
    from lunacohort.functions import two_decimals
    got = [r[0] for r in df.select(two_decimals("x")).collect()]
    assert got == ["6.13", "0.01", "2.68"]


def test_all_study_reports_written_as_files(spark, odd):
    """Every report has its own file, equal to the report made alone, and two runs leave one set."""
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "reports")
    for _ in range(2):
        run(spark, "all_study_reports", odd, out)
    names = [*reports.SHARE_TITLES, *reports.WEEKDAY_TITLES, *reports.INTERVAL_TITLES]
    assert len(names) == 16
    assert sorted(f for f in os.listdir(out) if not f.startswith((".", "_"))) == sorted(f"{n}.txt" for n in names)
    single = {**dict.fromkeys(reports.SHARE_TITLES, reports.share_report_for),
              **dict.fromkeys(reports.WEEKDAY_TITLES, reports.weekday_share_report_for),
              **dict.fromkeys(reports.INTERVAL_TITLES, reports.interval_report_for)}
    for name in names:
        with open(os.path.join(out, f"{name}.txt"), encoding="utf-8") as fh:
            text = fh.read().split("\n")[:-1]
        assert text == [r["line"] for r in single[name](spark, odd, name).orderBy("line_no").collect()], name


def test_interval_reports_written_as_files(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "intervals")
    run(spark, "interval_matrix_report", sf0001, out)
    assert len([f for f in os.listdir(out) if f.endswith(".txt")]) == 6
    with open(os.path.join(out, "event_any.txt"), encoding="utf-8") as fh:
        assert fh.read().split("\n")[:-1] == [r["line"] for r in reports.interval_report_text(spark, sf0001).orderBy("line_no").collect()]
