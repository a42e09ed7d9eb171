"""Periodic runs against a search of every period at every word."""

import random
import re

import numpy as np
import pyarrow as pa
from lunacohort.llm import periodic_runs, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(w):
    """Maximal runs of every period, the smallest period for each stretch."""
    found = {}
    for q in range(1, len(w) // 4 + 1):
        start = 0
        for i in range(q, len(w) + 1):
            if i == len(w) or w[i] != w[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(w, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return [x for i, x in enumerate(w) if i not in gone]


def made_up_texts(pick):
    """Random words with planted repetitions of all periods, some cut short or broken by one word."""
    texts = []
    for _ in range(400):
        letters = pick.choice(["ab", "abc", "abcdefgh", [str(i) for i in range(500)]])
        w = []
        for _ in range(pick.randrange(1, 4)):
            w += pick.choices(letters, k=pick.randrange(12))
            q = pick.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 18, 31, 32, 33, 34, 64, 65, 100])
            base = pick.choices(letters, k=q)
            part = (base * 8)[: pick.randrange(3 * q, 7 * q + 1)]
            if pick.random() < 0.2:
                part[pick.randrange(len(part))] = "odd"
            w += part
        texts.append(" ".join(w))
    return texts


def test_all_periods(spark):
    texts = made_up_texts(random.Random(3)) + [None, "", " \n", "a", "é " * 5, "é " * 6, "x " * 3000, ("x y " * 900) + "x"]
    frame = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "row int, text string, runs string")
    rows = periodic_runs.collapse_runs(frame).select("row.row", "row.runs", "n_words", "runs", "collapsed").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row[0]]
        w = WORD.findall(text or "")
        want = expected(w)
        assert row["n_words"] == len(w) and row[1] == "kept"
        assert [tuple(r) for r in row[3]] == want, (row[0], text)
        assert WORD.findall(row["collapsed"] or "") == collapsed(w, want)
        assert (row["collapsed"] is None) == (text is None)
    assert periodic_runs.collapse_runs(frame.limit(0)).count() == 0
    assert periodic_runs.collapse_runs(frame.select("text")).count() == len(texts)


def test_summary(spark):
    frame = spark.createDataFrame([(1, "a b c " * 5 + "d " * 7, "x"), (1, None, "x"), (None, "q", "x")], "doc_id long, text string, source string")
    rows = {(r["doc_id"], r["n_runs"]): tuple(r)[2:6] for r in periodic_runs.run_summaries(frame).collect()}
    assert rows == {(1, 2): (15, 7, 1, 7000), (1, 0): (None,) * 4, (None, 0): (None,) * 4}


def test_a_long_text_of_one_period():
    texts = pa.array([" ".join(map(str, list(range(5000)) * 40))])
    start, length, period = periodic_runs.find_runs(words.split_words(texts))
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0], [200_000], [5000])


def test_hashes_of_spans_longer_than_a_stretch(monkeypatch):
    data = np.random.default_rng(0).integers(97, 99, 5000).astype(np.uint8)
    start = np.array([0, 10, 700, 2900, 3000, 4999])
    end = np.array([10, 700, 2900, 2900, 4999, 5000])
    whole = words.span_hashes(data, start, end)
    monkeypatch.setattr(words, "STRETCH_BYTES", 64)
    words._powers.cache_clear()
    assert (words.span_hashes(data, start, end) == whole).all()
    monkeypatch.undo()
    words._powers.cache_clear()
