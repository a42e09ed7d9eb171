"""Benchmark passages in documents, against a plain search."""

import hashlib
import random
import re

import pytest

from lunacohort.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= {*range(i, i + len(window))}
                    found |= {str(x) for x in owners if x is not None}
        out[doc] = (len(w), len(hit), sorted(found))
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    some = lambda n, vocabulary="abcdefg": " ".join(pick.choice(vocabulary) for _ in range(n))
    items = [(i, some(pick.randint(8, 30))) for i in range(12)]
    items += [(20, "Éa b-c"), (21, None), (22, ""), (23, "?!"), (3, items[4][1]), (24, items[4][1]), (None, "odd one out"), (25, "x x x")]
    docs = [(i, some(40) + " " + items[i % 12][1].upper().replace(" ", ", ") + " " + some(5)) for i in range(20)]
    docs += [(50, None), (51, ""), (52, "..."), (53, "éA B c"), (54, "Éa b, C"), (55, "an ODD one out"), (56, "x " * 5), (57, some(30000))]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_matches_plain_search(spark, rows, block_bytes):
    docs, items = rows
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n_words string")
    marked = decontamination.mark_contamination(frame, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    found = {r["doc_id"]: r for r in marked.drop("text").mapInArrow(decontamination._digest, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean").collect()}
    for doc, (n, hit, ids) in expected(docs, items).items():
        r = found[doc]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (n, hit, len(ids), hit > 0), doc
        assert r["items_sha256"] == hashlib.sha256(",".join(ids).encode()).hexdigest()


def test_empty_tables_and_clean_rows(spark, rows):
    docs, items = rows
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.without_contaminated(frame, none).count() == len(docs)
    assert decontamination.without_contaminated(frame.limit(0), spark.createDataFrame(items, none.schema)).count() == 0
    kept = {r["doc_id"] for r in decontamination.without_contaminated(frame, spark.createDataFrame(items, none.schema)).collect()}
    assert kept == {d for d, (_, hit, _) in expected(docs, items).items() if not hit}
