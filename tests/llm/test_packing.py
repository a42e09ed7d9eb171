"""Packed sequences hold every id once, in order, with little padding."""

import zlib
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lunacohort.llm import packing
from lunacohort.llm.token_ids import tokenizer_json


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 4)), min_size=1, max_size=12), st.sampled_from([5, 8]))
def test_cuts_have_least_cost(steps, size):
    place, price = np.append(0, np.cumsum([s for s, _ in steps])), np.array([0] + [p for _, p in steps])
    best = [0]
    for i in range(1, len(place)):
        best.append(min(best[j] + size - (place[i] - place[j]) + price[i] for j in range(i) if place[i] - place[j] <= size))
    cuts = packing.best_cuts(place, price, size)
    cost = sum(size - (b - a) + price[place.tolist().index(b)] for a, b in zip(cuts[:-1], cuts[1:-1], strict=False))
    assert cuts[0] == 0 and cuts[-1] == place[-1] and np.diff(cuts).max() <= size
    assert cost == min(best[j] for j in range(len(place) - 1) if place[-1] - place[j] <= size)


def check(spark, rows, size):
    definition = tokenizer_json("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    frame = spark.createDataFrame([(a, "x", b) for a, b in rows], "doc_id long, length string, text string")
    pieces = packing.pack(frame, definition, 1, size=size).collect()
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t in rows}
    seen = dict.fromkeys(ids, 0)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids[p["doc_id"]]
        assert p["start"] == seen[p["doc_id"]] and p["length"] > 0 and p["doc_tokens"] == len(own)
        seen[p["doc_id"]] += p["length"]
        assert p["ids_crc32"] == zlib.crc32(np.array(own[p["start"] : seen[p["doc_id"]]], "<u4").tobytes())
    assert seen == {d: len(x) for d, x in ids.items()}
    padding = 0
    for _, group in groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), key=lambda p: p["sequence_id"]):
        length = 0
        for p in group:
            assert p["offset"] == length
            length += p["length"]
        assert length <= size
        padding += size - length if length & (length - 1) else 0
    return padding / sum(map(len, ids.values()))


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "STREAM_TOKENS", 50)
    rows = [(1, None), (2, ""), (3, "One. Two! Three?"), (4, "no stop " * 3000), (5, "A b c. " * 900), (6, "x"), (7, "x")]
    for size in (1, 16, 2048):
        check(spark, rows, size)
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json("word_bpe_49k.json"), 1).count() == 0


def test_documents_need_little_padding(spark, sf001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert check(spark, rows, 2048) < 0.01
