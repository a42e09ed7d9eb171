"""Near-repeat series against a comparison of all pairs."""

from __future__ import annotations

import datetime
import random

from lunacohort.functions import has_text, lenient_date
from lunacohort.operators.components import components
from lunacohort.plans import near_repeat, profiling


def all_pairs(incidents, feet=1000, days=7):
    """Series of (id, category, date, x, y) by comparing every two of a category."""
    parent = {i[0]: i[0] for i in incidents}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    by_category = {}
    for i in incidents:
        by_category.setdefault(i[1], []).append(i)
    for own in by_category.values():
        own.sort(key=lambda i: i[2])
        for n, a in enumerate(own):
            for b in own[n + 1:]:
                if (b[2] - a[2]).days > days:
                    break
                if (a[3] - b[3]) ** 2 + (a[4] - b[4]) ** 2 <= feet * feet:
                    a_root, b_root = sorted((root(a[0]), root(b[0])))
                    parent[b_root] = a_root
    series = {}
    for i in incidents:
        series.setdefault(root(i[0]), []).append(i)
    return sorted((k, s[0][1], len(s), min(i[2] for i in s), max(i[2] for i in s)) for k, s in series.items() if len(s) > 1)


def found(df):
    return sorted(map(tuple, df.select("series_id", "category", "n", "first_date", "last_date").collect()))


def test_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        current = profiling.latest_incident_version(spark, folder).where(has_text("primary_type"))
        rows = [tuple(r) for r in current.select("incident_id", "primary_type", lenient_date("date_text"), "x_coordinate", "y_coordinate").collect()]
        rows = [r for r in rows if None not in r and (r[3] or r[4])]
        assert found(near_repeat.near_repeat_series(spark, folder)) == all_pairs(rows)


def test_dense_places_limits_and_a_hot_address(spark):
    pick, day = random.Random(4), datetime.date(2010, 1, 1)
    rows = [(pick.choice("ab"), day + datetime.timedelta(pick.randrange(200)), pick.randrange(-6000, 6000), pick.randrange(6000)) for _ in range(900)]
    # Exactly at the limits, and just beyond them.
    rows += [("c", day, 0, 0), ("c", day + datetime.timedelta(7), 600, 800), ("c", day + datetime.timedelta(15), 600, 800),
             ("d", day, 0, 0), ("d", day, 1001, 0), ("d", day, -1000, 0)]
    rows += [("hot", day + datetime.timedelta(i % 300), 5, 5) for i in range(3000)]
    rows = [(i, *r) for i, r in enumerate(rows)]
    frame = spark.createDataFrame(rows, "incident_id long, category string, incident_date date, x long, y long")
    assert found(near_repeat.repeat_series(frame)) == all_pairs(rows)
    assert near_repeat.repeat_series(frame.limit(0)).count() == 0


def test_links_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    links = spark.range(100).selectExpr("id AS a", "id + 1 AS b").mapInArrow(counted, "a long, b long")
    assert components(links).count() == 100 and seen.value == 100
