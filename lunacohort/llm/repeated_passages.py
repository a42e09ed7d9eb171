"""Removes passages that an earlier document already has, word for word.

Passages are runs of `WINDOW` words. Hashing a window at every word of the table would be the whole
cost, so shorter windows are hashed first, at three of seven positions: 0, 1 and 3 modulo 7 form a
difference cover, which means that two equal passages share a hashed position at one of their first
seven words, wherever they begin. Only passages around anchors that two documents share are then
extended to their full length and compared, and the document with the smallest id keeps them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.llm import key_exchange as exchange
from lunacohort.llm.words import Words, slices, split_words, windows, without_words

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1


def _runs(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in table.to_batches():
        for rows in slices(batch, "text"):
            yield rows, split_words(rows.column("text"))


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and shortened hash of each anchor. Short hashes only make more passages compared."""
    at, key = windows(words, ANCHOR)
    place = at - np.repeat(words.first[:-1], words.counts)[at]
    chosen = np.isin(place % PERIOD, COVER)
    return at[chosen], key[chosen] >> np.uint64(16) << np.uint64(16)


def _owners(rows: pa.RecordBatch, words: Words, at: np.ndarray) -> np.ndarray:
    return rows.column("id").to_numpy()[words.text_of_word()[at]]


def _ends(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys with the least id of each, and once more with the greatest where that is another."""
    keys, ids = (np.concatenate(x) for x in zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *found, strict=True))
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)
    first, last = edge[:-1], edge[1:] - 1
    kept = np.sort(np.append(first, last[ids[last] != ids[first]]))
    return keys[kept], ids[kept]


def _send_anchors(table: pa.Table, buckets: int) -> pa.Table:
    """Each anchor of this part, twice if two of its documents have it."""
    found = []
    for rows, words in _runs(table):
        at, key = _anchors(words)
        found.append(_ends([(key, _owners(rows, words, at))]))
    return exchange.blocks(table["part"][0].as_py(), _ends(found)[0], buckets)


def _send_passages(table: pa.Table, answer: pa.Table, buckets: int) -> pa.Table:
    """Extend shared anchors: the full windows that hold one, with the first and last document of this part that has them."""
    if not table.num_rows:
        return exchange.blocks(0, np.zeros(0, np.uint64), buckets, np.zeros(0, np.int64))
    shared, found = exchange.received(answer), []
    for rows, words in _runs(table):
        at, key = _anchors(words)
        marked = np.zeros(len(words.hash) + PERIOD + 1, np.int32)
        marked[at[exchange.among(key, shared)] + 1] = 1
        total = np.cumsum(marked, dtype=np.int32)
        start, window = windows(words, WINDOW)
        near = total[start + PERIOD] > total[start]
        found.append(_ends([(window[near], _owners(rows, words, start[near]))]))
    keys, ids = _ends(found)
    return exchange.blocks(table["part"][0].as_py(), keys, buckets, ids)


def _name_first(table: pa.Table) -> pa.Table:
    """Tell each part which of its windows an earlier document has, and the id of the first that does."""
    blocks = [exchange.unpack(k) for k in table["keys"].to_pylist()]
    keys, ids = np.concatenate(blocks), exchange.notes(table)
    first = exchange.least(keys, ids)
    edge = np.cumsum([0, *map(len, blocks)])
    rows = [(part, *(exchange.pack(keys[a:b][late]), exchange.pack_notes(first[a:b][late]))) for part, a, b in zip(table["part"].to_pylist(), edge[:-1], edge[1:], strict=True) if (late := ids[a:b] > first[a:b]).any()]
    return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "keys": pa.array([r[1] for r in rows], pa.binary()), "notes": pa.array([r[2] for r in rows], pa.binary())})


def _cut(table: pa.Table, answer: pa.Table) -> pa.Table:
    """Remove the words of passages that an earlier document has."""
    names = ["row", "kept_text", "n_words", "n_removed"]
    if not table.num_rows:
        return pa.table({"row": exchange.other_columns(table), "kept_text": pa.array([], pa.string()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
    # Buckets hold ascending ranges of keys, so their answers are in order once sorted by their first key.
    parts = sorted(((exchange.unpack(k), exchange.unpack_notes(n)) for k, n in zip(answer["keys"].to_pylist(), answer["notes"].to_pylist(), strict=True)), key=lambda p: int(p[0][0]))
    known, first = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    out = []
    for rows, words in _runs(table):
        start, window = windows(words, WINDOW)
        start, window = start[found := exchange.among(window, known)], window[found]
        start = start[_owners(rows, words, start) > first[np.searchsorted(known, window)]] if len(known) else start
        change = np.zeros(len(words.hash) + 1, np.int32)
        change[start] += 1
        np.subtract.at(change, start + WINDOW, 1)
        removed = np.cumsum(change, dtype=np.int32)[:-1] > 0
        per_text = np.diff(np.append(0, np.cumsum(removed))[words.first])
        out.append(pa.table([exchange.other_columns(rows), without_words(rows.column("text"), words, removed), pa.array(words.counts, pa.int64()), pa.array(per_text, pa.int64())], names=names))
    return pa.concat_tables(out)


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The other columns of each row of `docs` as a struct `row`, with `kept_text`, `n_words` before the cut and `n_removed`.

    A word goes if any run of `WINDOW` words around it also begins in a document with a smaller id, as
    delivered. Rows that share an id never count as earlier than each other; rows without an id count
    as later than all others. White space between kept words stays as it is, and a null text null.
    Windows are compared by 64-bit hashes.
    """
    parts, buckets = exchange.parts_and_buckets(docs, text)
    dealt = exchange.deal(docs, doc_id, text, parts)
    row = dealt.schema["row"].dataType.simpleString()
    anchors = dealt.groupBy("part").applyInArrow(lambda t: _send_anchors(t, buckets), exchange.BLOCKS)
    shared = anchors.groupBy("bucket").applyInArrow(lambda t: exchange.answers(t, exchange.in_two_parts), exchange.ANSWERS)
    passages = dealt.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(lambda t, a: _send_passages(t, a, buckets), exchange.BLOCKS)
    late = passages.groupBy("bucket").applyInArrow(_name_first, f"{exchange.ANSWERS}, notes binary")
    return dealt.groupBy("part").cogroup(late.groupBy("part")).applyInArrow(_cut, f"row {row}, kept_text string, n_words long, n_removed long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut from `text`, and the same columns."""
    return cut_repeats(docs).select(*(F.col("kept_text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest() for t in batch.column("kept_text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "n_removed")), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages that earlier documents hold are removed."""
    cut = cut_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return cut.select("row.doc_id", "kept_text", "n_words", "n_removed").mapInArrow(_digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
