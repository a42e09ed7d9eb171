"""Statistics jobs against closed forms, brute force and exact enumeration."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest

from conftest import data_root, run_sql
from lunacohort.functions import WEEKDAYS
from lunacohort.operators.stats import (
    chi_square_independence,
    POISSON_TERMS, chi2_upper_tail, fit_poisson_cells, permutation_counts)
from lunacohort.plans import intervals, stats
from lunacohort.plans.inputs import CURRENT_FACTS_SQL


@pytest.mark.parametrize("x,k", [(0.5, 2), (3.0, 4), (22.4, 28), (80.0, 60), (1e-3, 10)])
def test_chi2_tail_even_dof_closed_form(x, k):
    half = x / 2
    exact = math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(k // 2))
    assert chi2_upper_tail(x, k) == pytest.approx(exact, rel=1e-9, abs=1e-15)


@pytest.mark.parametrize("x", [0.1, 1.0, 3.84, 10.0])
def test_chi2_tail_one_dof(x):
    assert chi2_upper_tail(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-9)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_chi_square_statistic_matches_sql(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    got = stats.chi_square_event_independence(spark, data_dir).collect()[0]
    want = run_sql(data_dir, stats.CHI_SQUARE_EVENT_INDEPENDENCE_SQL).iloc[0]
    assert got["n"] == want["n"] and got["categories"] == want["categories"]
    assert got["dof"] == want["dof"]
    assert got["chi_square"] == pytest.approx(float(want["chi_square"]), rel=1e-9)
    assert got["p_value"] == pytest.approx(chi2_upper_tail(float(want["chi_square"]),
                                                           float(want["dof"])))


def test_poisson_matches_per_date_fit(spark, sf0001):
    daily = run_sql(sf0001, CURRENT_FACTS_SQL + """
        SELECT incident_date, weekday, on_event_day, count(*) AS y FROM facts
        WHERE has_category AND incident_date IS NOT NULL GROUP BY ALL""")
    x = np.column_stack([np.ones(len(daily)), daily.on_event_day.astype(float)]
                        + [(daily.weekday == d).astype(float) for d in WEEKDAYS[1:]])
    y = daily.y.to_numpy(float)
    beta = np.zeros(x.shape[1])
    beta[0] = math.log(y.mean())
    for _ in range(50):
        mu = np.exp(x @ beta)
        beta += np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (y - mu))
    got = {r["term"]: r["coefficient"] for r in stats.poisson_event_effect(spark, sf0001).collect()}
    for term, value in zip(POISSON_TERMS, beta):
        assert got[term] == pytest.approx(value, abs=1e-8)


def test_poisson_cells_without_event_days():
    cells = pd.DataFrame({"event": [False] * 7, "weekday": WEEKDAYS, "y": [5] * 7, "days": [2] * 7})
    out = fit_poisson_cells(cells).set_index("term")
    assert math.isnan(out.loc["event", "coefficient"]) or out.loc["event", "coefficient"] is None
    assert out.loc["intercept", "coefficient"] == pytest.approx(math.log(2.5))


def test_permutation_p_value_against_enumeration():
    # Made-up daily counts for six dates and two categories, two of them event dates.
    counts = {"A": [5, 1, 2, 0, 3, 4], "B": [1, 3, 2, 6, 1, 0]}
    events = [True, False, False, True, False, False]
    rows = [(d, events[d], c, v) for c, vals in counts.items() for d, v in enumerate(vals) if v]
    matrix = pd.DataFrame(rows, columns=["incident_date", "is_event", "category", "x"])
    x = np.array([counts["A"], counts["B"]], float).T
    t = x.sum(axis=1)

    def stat(sel):
        m = np.zeros(6)
        m[list(sel)] = 1
        ev = m @ x
        return ev / (m @ t) - (x.sum(0) - ev) / (t.sum() - m @ t)

    observed = stat([0, 3])
    allsets = list(itertools.combinations(range(6), 2))
    exact = np.mean([np.abs(stat(s)) >= np.abs(observed) - 1e-12 for s in allsets], axis=0)
    out = permutation_counts(matrix, 20_000, seed=7).set_index("category")
    for i, cat in enumerate(["A", "B"]):
        assert out.loc[cat, "statistic"] == pytest.approx(observed[i])
        assert out.loc[cat, "hits"] / 20_000 == pytest.approx(exact[i], abs=0.02)


def test_permutation_job_shape(spark, sf0001):
    out = stats.permutation_test_event_share(spark, sf0001, n_permutations=2000).toPandas()
    assert out.category.is_unique
    assert out.p_value.between(0, 1).all()


def test_bootstrap_brackets_the_mean(spark, sf0001):
    boot = stats.bootstrap_event_mean_interval(spark, sf0001, n_boot=500).toPandas()
    exact = intervals.interval_event(spark, sf0001).toPandas()
    merged = boot.merge(exact, on=["weekday", "category"], suffixes=("", "_x"))
    assert len(merged) == len(exact) == len(boot)
    assert (merged.n_days == merged.n_days_x).all()
    assert np.allclose(merged["mean"], merged["mean_x"])
    assert ((merged.low <= merged["mean"] + 1e-12) & (merged["mean"] <= merged.high + 1e-12)).all()


def test_chi_square_of_very_large_counts(spark):
    counts = [("a", 6_000_000_000, 5_000_000_000), ("b", 4_000_000_000, 9_000_000_000)]
    found = chi_square_independence(spark.createDataFrame(counts, "category string, n_event long, n_non_event long")).first()
    (a, b), (c, d) = (x[1:] for x in counts)
    expected = (a + b + c + d) * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    assert math.isclose(found["chi_square"], expected, rel_tol=1e-9)
