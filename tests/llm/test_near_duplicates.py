"""Near-duplicate groups against all pairs."""

import random
import re

import numpy as np

from lunacohort.llm import key_exchange, near_duplicates
from lunacohort.operators.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def roots_of(links, nodes):
    root = {n: n for n in nodes}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected(docs):
    sets = {}
    for doc, text in docs:
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {d: (len(sets[d]), r) for d, r in roots_of(links, ids).items()}


def test_documents(spark, sf001):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows = near_duplicates.document_groups(spark, sf001).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(docs)


def test_chains_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MORE_PIVOTS", 2)
    pick = random.Random(4)
    docs, base = [], [str(pick.randrange(10**6)) for _ in range(120)]
    for i in range(60):  # each differs a little from the one before, and much from the first
        base = [*base]
        base[pick.randrange(120)] = f"new{i}"
        docs.append((i * 7 % 60, " ".join(base)))
    common = [str(pick.randrange(10**6)) for _ in range(40)]
    docs += [(100 + i, " ".join([*common, *(str(pick.randrange(10**6)) for _ in range(i % 25))])) for i in range(50)]
    docs += [(200, None), (201, ""), (202, " "), (203, "a b"), (204, "A\tB"), (205, "a b c"), (206, "x " * 9), (207, "X " * 99), (208, "É b"), (209, "é b")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id int, text string, id string")
    groups = near_duplicates.group_near_duplicates(frame).select("row.doc_id", "n_shingles", "component_id").collect()
    answer = expected(docs)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in groups} == answer
    left = near_duplicates.without_near_duplicates(frame.union(frame.limit(3)))
    assert left.columns == frame.columns and sorted(r["doc_id"] for r in left.collect()) == sorted(d for d, (_, r) in answer.items() if d == r)
    assert near_duplicates.without_near_duplicates(frame.limit(0)).count() == 0


def test_lists_without_possible_partners_are_not_compared(spark, monkeypatch):
    """Sets that share 30 of their 40 shingles overlap too little, which their common shingles' places tell."""
    stored, names = near_duplicates._stored, []
    monkeypatch.setattr(near_duplicates, "_stored", lambda frame, name: names.append(name) or stored(frame, name))
    common = [(6 << 51) + i for i in range(30)]
    sets = [(i, bytearray(key_exchange.pack(np.array([(2 << 51) + 10 * i + j for j in range(10)] + common, np.uint64)))) for i in range(60)]
    assert near_duplicates._connect(spark.createDataFrame(sets, "id long, shingles binary")).count() == 0
    assert "links" not in names


def test_rows_that_share_an_id(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(1, one, "y"), (1, one, "x"), (1, two, "z"), (2, one + " end", "x"), (3, two + " end", "x"), (None, one, "x"), (4, None, "x"), (4, "", "x")]
    for given in (rows, rows[::-1]):
        left = near_duplicates.without_near_duplicates(spark.createDataFrame(given, "doc_id long, text string, source string"))
        assert {tuple(r) for r in left.collect()} == {rows[i] for i in (1, 2, 5, 6, 7)} and left.count() == 5


def test_components(spark):
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(pick.randrange(200, 300), pick.randrange(200, 300)) for _ in range(60)]
    pick.shuffle(links)
    nodes = {n for pair in links for n in pair}
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: found.get(n, n) for n in nodes} == roots_of(links, nodes)
