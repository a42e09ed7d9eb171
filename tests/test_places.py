"""Hot spots and delivery changes against plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from lunacohort.plans import places, profiling, subsets


def scores(cells):
    n, values = len(cells), list(cells.values())
    mean = sum(values) / n
    deviation = math.sqrt(sum((v - mean) ** 2 for v in values) / n)
    out = {}
    for x, y in cells:
        near = [cells[x + i, y + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in cells]
        w = len(near)
        spread = deviation * math.sqrt((n * w - w * w) / (n - 1)) if n > 1 else 0
        out[x, y] = (sum(near) - mean * w) / spread if spread else None
    return out


def test_hot_spots(spark, sf001, odd):
    for folder in (sf001, odd):
        near = {r[0] for r in subsets.incidents_near_event(spark, folder).select("incident_id").collect()}
        event, other = Counter(), Counter()
        for r in profiling.latest_incident_version(spark, folder).collect():
            x, y = r["x_coordinate"], r["y_coordinate"]
            if None not in (x, y) and (x or y) and any(c > " " for c in r["primary_type"] or ""):
                cell = (x // 1000, y // 1000)
                event[cell] += r["incident_id"] in near
                other[cell] += r["incident_id"] not in near
        found = {(r[0], r[1]): tuple(r)[2:] for r in places.hot_spots_by_cohort(spark, folder).collect()}
        z_event, z_other = scores(event), scores(other)
        assert set(found) == set(event)
        for cell, (n_event, n_other, a, b) in found.items():
            assert (n_event, n_other) == (event[cell], other[cell])
            assert a == pytest.approx(z_event[cell], abs=1e-9) and b == pytest.approx(z_other[cell], abs=1e-9)


def test_hot_spots_of_one_or_equal_cells(spark):
    frame = spark.createDataFrame([(0, 0, 4)], "cell_x long, cell_y long, n_a long")
    assert places.hot_spots(frame, "n_a").collect()[0]["z_a"] is None
    frame = spark.createDataFrame([(0, 0, 4), (5, 5, 4)], "cell_x long, cell_y long, n_a long")
    assert {r["z_a"] for r in places.hot_spots(frame, "n_a").collect()} == {None}
