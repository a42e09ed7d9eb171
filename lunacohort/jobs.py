"""Command-line runner: compute a named job and write its result.

    python -m lunacohort.jobs share_event --data /path/to/tables --out /path/to/results

Tables are written as Parquet folders and reports as one text file, at ``--out``. A run replaces the
last result once its own is complete. ``--report`` writes the text report of a share, weekday share
or interval job instead of its table; ``all_study_reports`` writes all sixteen, each as ``<job>.txt``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.plans import (
    approx,
    breakdowns,
    calendar,
    forecast,
    history,
    ingest,
    intervals,
    matrix,
    near_repeat,
    places,
    profiling,
    reports,
    series,
    shares,
    stats,
    subsets,
    weekdays,
)
from lunacohort.plans import inputs
from lunacohort.session import build_session
from lunacohort.sources.sinks import write_report, write_reports, write_table

Job = Callable[[SparkSession, str], DataFrame]


def _public_jobs(*modules) -> dict[str, Job]:
    jobs = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (code is None or name.startswith("_")
                    or getattr(fn, "__module__", "") != module.__name__):
                continue
            required = code.co_argcount - len(fn.__defaults__ or ())
            if (code.co_varnames[:2] == ("spark", "data_dir") and required == 2
                    and name not in ("facts", "full_moons", "current_incidents")):
                jobs[name] = fn
    return jobs


JOBS: dict[str, Job] = _public_jobs(approx, breakdowns, calendar, forecast, history, ingest, inputs, intervals,
                                    matrix, near_repeat, places, profiling, reports, series, shares, stats, subsets,
                                    weekdays)
TEXT_JOBS = {"share_report_text", "weekday_share_report_text", "interval_report_text",
             "results_csv_export"}


def run(spark: SparkSession, job: str, data_dir: str, out: str, report: bool = False) -> str:
    """Compute ``job`` over the tables in ``data_dir`` and publish the result at ``out``; returns ``out``."""
    if report and job in reports.SHARE_TITLES:
        return write_report(reports.share_report_for(spark, data_dir, job), out)
    if report and job in reports.WEEKDAY_TITLES:
        return write_report(reports.weekday_share_report_for(spark, data_dir, job), out)
    if report and job in reports.INTERVAL_TITLES:
        return write_report(reports.interval_report_for(spark, data_dir, job), out)
    if job == "all_study_reports":
        return write_reports(JOBS[job](spark, data_dir), out)
    if job == "interval_matrix_report":
        lines = JOBS[job](spark, data_dir)
        return write_reports(lines.withColumn("report", F.concat_ws("_", "cohort", "location_class")), out)
    if job in TEXT_JOBS:
        return write_report(JOBS[job](spark, data_dir), out)
    return write_table(JOBS[job](spark, data_dir), out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder with <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder that the result is put at")
    parser.add_argument("--report", action="store_true", help="write the text report")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"lunacohort-{args.job}", master=args.master)
    run(spark, args.job, args.data, args.out, args.report)


if __name__ == "__main__":
    main()
