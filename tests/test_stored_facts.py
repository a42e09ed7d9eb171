"""Jobs over stored current facts give the same results as jobs over the raw reports."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest

from lunacohort.jobs import run
from lunacohort.plans import breakdowns, intervals, matrix, series, shares, weekdays
from lunacohort.plans.inputs import CURRENT_FACTS_SETTING, CURRENT_FACTS_SOURCE

JOBS = [shares.share_event, shares.share_non_event_indoor, weekdays.weekday_share_event,
        intervals.interval_event_outdoor, matrix.cohort_matrix, series.hour_of_day_event_share,
        breakdowns.district_event_counts]


def rounded(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def stored(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "facts")
    return run(spark, "current_facts_table", odd, out)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_results_from_stored_facts(spark, odd, stored, job):
    expected = rounded(job(spark, odd))
    spark.conf.set(CURRENT_FACTS_SETTING, stored)
    spark.conf.set(CURRENT_FACTS_SOURCE, odd)
    try:
        assert rounded(job(spark, odd)) == expected
    finally:
        spark.conf.unset(CURRENT_FACTS_SETTING)
        spark.conf.unset(CURRENT_FACTS_SOURCE)


def test_other_folders_do_not_use_stored_facts(spark, odd, sf0001, stored):
    expected = rounded(shares.share_event(spark, sf0001))
    spark.conf.set(CURRENT_FACTS_SETTING, stored)
    spark.conf.set(CURRENT_FACTS_SOURCE, odd)
    try:
        assert rounded(shares.share_event(spark, sf0001)) == expected
    finally:
        spark.conf.unset(CURRENT_FACTS_SETTING)
        spark.conf.unset(CURRENT_FACTS_SOURCE)
