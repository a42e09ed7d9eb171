"""Approximate profiling jobs within their stated error allowances."""

from __future__ import annotations

import math
import os

import pytest

from conftest import data_root, run_sql
from lunacohort.plans import approx
from lunacohort.plans.inputs import CURRENT_FACTS_SQL


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_blocks_within_five_percent(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    exact = run_sql(data_dir, CURRENT_FACTS_SQL + """
        SELECT category, count(DISTINCT block) AS n FROM facts
        WHERE has_category AND block IS NOT NULL GROUP BY category""").set_index("category").n
    got = {r["category"]: r["n_blocks"] for r in approx.approx_distinct_blocks(spark, data_dir).collect()}
    assert set(got) == set(exact.index)
    for cat, n in exact.items():
        assert abs(got[cat] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_daily_quantiles_within_rank_allowance(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    daily = run_sql(data_dir, CURRENT_FACTS_SQL + """
        SELECT category, count(*) AS x FROM facts
        WHERE has_category AND incident_date IS NOT NULL GROUP BY category, incident_date""")
    got = {r["category"]: r for r in approx.approx_daily_count_quantiles(spark, data_dir).collect()}
    for cat, grp in daily.groupby("category"):
        sample = sorted(grp.x.tolist())
        m = len(sample)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * m)
            value = got[cat][col]
            lo = sample.index(value) + 1
            hi = m - sample[::-1].index(value)
            assert lo - 0.01 * m <= target <= hi + 0.01 * m, (cat, q)


def test_top_locations(spark, sf001):
    exact = run_sql(sf001, CURRENT_FACTS_SQL + """
        SELECT location_description, count(*) AS n FROM facts
        WHERE length(location_description) > 0 GROUP BY ALL ORDER BY n DESC""")
    got = approx.approx_top_locations(spark, sf001).toPandas()
    assert len(got) == min(10, len(exact))
    counts = dict(zip(exact.location_description, exact.n))
    total = exact.n.sum()
    for r in got.itertuples():
        assert abs(r.n - counts[r.location_description]) <= 0.001 * total
    tenth = exact.n.iloc[min(9, len(exact) - 1)]
    must = exact[exact.n > tenth + 0.002 * total].location_description
    assert set(must) <= set(got.location_description)
