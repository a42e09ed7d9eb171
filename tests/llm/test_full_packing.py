"""Packing of whole documents: round trips, and the fullest combination against trying all."""

import os
import random
import zlib
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from lunacohort.llm import full_packing
from lunacohort.llm.token_ids import tokenizer_json


def check(rows, docs, end_id, size):
    """Every id of `docs`, pairs of id and text, lies in one piece, and pieces fill sequences without gaps or overlaps."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for doc, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4")
        want += [(doc, i // size, i, len(ids[i : i + size]), zlib.crc32(ids[i : i + size].tobytes())) for i in range(0, len(ids), size)]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(want, key=key)
    used = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values(), default=0) <= size
    return len(used), sum(used.values())


def test_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    sequences, tokens = check(full_packing.whole_documents_packed(spark, sf001).collect(), docs, 0, 2048)
    assert sequences == -(-tokens // 2048)


def test_odd_rows_and_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(full_packing, "TASK_PIECES", 7)
    docs = [(i, "word " * (5 * i)) for i in range(12)] + [(3, None), (3, ""), (None, "a b"), (None, "a b"), (-1, "x" * 5000)]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id int, text string, piece int")
    rows = full_packing.pack_whole(frame, tokenizer_json("word_bpe_49k.json"), 5, size=16).collect()
    check(rows, docs, 5, 16)
    assert full_packing.pack_whole(frame.limit(0), tokenizer_json("word_bpe_49k.json"), 5).count() == 0


def test_fullest_combination():
    pick = random.Random(2)
    for _ in range(300):
        lengths, space = [pick.randrange(1, 30) for _ in range(pick.randrange(8))], pick.randrange(1, 60)
        count = [lengths.count(n) for n in range(61)]
        best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= space)
        chosen = full_packing.fullest(count, space)
        assert sum(chosen) == best and all(chosen.count(n) <= count[n] for n in chosen)
