"""Forecasts of daily counts: accuracy on the held-back year, and what may influence them."""

from __future__ import annotations

import datetime

import pytest

from lunacohort.plans import forecast, series
from lunacohort.plans.inputs import full_moons


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_better_than_repeating_last_year(spark, scale, request):
    folder = request.getfixturevalue(scale)
    daily = {(r["incident_date"], r["category"]): r["n"] for r in series.daily_category_counts(spark, folder).collect()}
    rows = forecast.daily_count_forecast(spark, folder).collect()
    last = max(d for d, _ in daily)
    categories = {c for d, c in daily if (last - d).days >= 364}
    assert sorted((r["incident_date"], r["category"]) for r in rows) == sorted((last - datetime.timedelta(i), c) for i in range(364) for c in categories)
    repeat = 0
    error = {"forecast_plain": 0, "forecast_moon": 0}
    for r in rows:
        day, category = r["incident_date"], r["category"]
        assert r["n"] == daily.get((day, category), 0)
        repeat += (daily.get((day - datetime.timedelta(364), category), 0) - r["n"]) ** 2
        for name in error:
            assert 0 <= r[name] < float("inf")
            error[name] += (r[name] - r["n"]) ** 2
    assert max(error.values()) <= 20 + 0.6 * repeat


def test_held_back_counts_and_moons_have_no_influence(spark, sf001):
    daily = series.daily_category_counts(spark, sf001).cache()
    last = max(r[0] for r in daily.select("incident_date").collect())
    moons = full_moons(spark, sf001)

    def made(counts, events):
        return {(r[0], r[1]): r[3:] for r in forecast.forecast_daily_counts(counts, last, events).collect()}

    usual = made(daily, moons)
    assert made(daily.where(daily.incident_date <= last - datetime.timedelta(364)), moons) == usual
    other = made(daily, moons.selectExpr("event_date + 3 as event_date"))
    assert {k: v[0] for k, v in other.items()} == {k: v[0] for k, v in usual.items()} and other != usual
    assert made(daily.limit(0), moons) == {}


def test_errors_per_category(spark, sf0001):
    rows = forecast.daily_count_forecast(spark, sf0001).toPandas()
    for r in forecast.daily_forecast_errors(spark, sf0001).collect():
        own = rows[rows.category == r["category"]]
        assert r["n"] == own.n.sum() and r["error_moon"] == pytest.approx(((own.forecast_moon - own.n) ** 2).mean())
