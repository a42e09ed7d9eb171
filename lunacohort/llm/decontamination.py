"""Finds passages of benchmark items in documents, word for word.

Each item is cut into windows of consecutive words. This is a containment join: a document matches
when it holds all words of a window, in order. As every word is required, one word of a window is a
sufficient prefix, and the rarest is the cheapest: only document words equal to some window's rarest
word are looked at. The window must then fit into the document around that word, and all its words
must be equal.

Items are read in blocks of bounded size, so that each index sent to the tasks is bounded however
large the benchmark is. Documents are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.llm.words import NOT_ALPHANUMERIC, Words, expand, slices, split_words

WINDOW_WORDS = 10
#: Item text that goes into one index.
BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class WindowIndex:
    """Distinct windows of a block of items, found by their rarest word."""

    key: np.ndarray  # sorted distinct rarest words
    first: np.ndarray  # entries of key i: first[i] to first[i + 1]
    offset: np.ndarray  # of the rarest word in the window
    length: np.ndarray
    words: np.ndarray  # word hashes, a row a window, zeros behind shorter ones
    item_first: np.ndarray  # items of window i: item_first[i] to item_first[i + 1]
    items: np.ndarray  # item ids as text


def item_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each window; an item of fewer words is one window."""
    starts, lengths = [], []
    for first, last in zip(words.first[:-1], words.first[1:], strict=True):
        if last > first:
            starts.append(np.arange(first, max(first + 1, last - size + 1)))
            lengths.append(np.full(len(starts[-1]), min(size, last - first)))
    none = [np.zeros(0, np.int64)]
    return np.concatenate(starts or none), np.concatenate(lengths or none)


def window_index(item_ids: list, texts: pa.Array, rarity: dict[int, int], size: int) -> WindowIndex:
    """Index a block of items. `rarity`: how often documents hold a word, by its hash; unlisted words are the rarest."""
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    start, length = item_windows(words, size)
    owner = words.text_of_word()[start] if len(start) else start
    inside = np.arange(size) < length[:, None]
    table = np.where(inside, words.hash[np.minimum(start[:, None] + np.arange(size), len(words.hash) - 1)] if len(start) else np.zeros((0, size), np.uint64), np.uint64(0))
    table, window = np.unique(np.column_stack([table, length.astype(np.uint64)]), axis=0, return_inverse=True)
    table, length = np.ascontiguousarray(table[:, :-1]), table[:, -1].astype(np.int64)
    pairs = np.unique(np.column_stack([window.reshape(-1), owner]), axis=0)
    pairs = pairs[[item_ids[i] is not None for i in pairs[:, 1]]] if len(pairs) else pairs

    known, times = np.array(sorted(rarity), np.uint64), np.array([rarity[k] for k in sorted(rarity)], np.int64)
    count = np.zeros(table.shape, np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, table), len(known) - 1)
        count = np.where(known[at] == table, times[at], 0)
    count[np.arange(size) >= length[:, None]] = np.iinfo(np.int64).max
    offset = np.argmin(count, axis=1) if len(table) else np.zeros(0, np.int64)
    rarest = table[np.arange(len(table)), offset]
    order = np.argsort(rarest, kind="stable")
    key, first = np.unique(rarest[order], return_index=True)
    pairs = pairs[np.argsort(np.argsort(order)[pairs[:, 0]], kind="stable")] if len(pairs) else pairs
    place = np.argsort(order)[pairs[:, 0]] if len(pairs) else np.zeros(0, np.int64)
    return WindowIndex(key, np.append(first, len(order)), offset[order], length[order], table[order],
                       np.searchsorted(place, np.arange(len(order) + 1)), np.array([str(item_ids[i]) for i in pairs[:, 1]], object))


def find_windows(words: Words, index: WindowIndex) -> tuple[np.ndarray, np.ndarray]:
    """First word of each occurrence of a window in the texts, and which window it is."""
    none = np.zeros(0, np.int64)
    if not len(index.key) or not len(words.hash):
        return none, none
    low = np.uint64(0xFFFF)
    maybe = np.zeros(1 << 16, bool)
    maybe[index.key & low] = True
    at = np.flatnonzero(maybe[words.hash & low])
    slot = np.minimum(np.searchsorted(index.key, words.hash[at]), len(index.key) - 1)
    equal = index.key[slot] == words.hash[at]
    at, slot = at[equal], slot[equal]
    text_end = np.repeat(words.first[1:], words.counts)
    text_begin = np.repeat(words.first[:-1], words.counts)
    starts, found = [none], [none]
    # A word that begins many windows and is frequent here gives many candidates: take them in runs.
    load = np.cumsum(index.first[slot + 1] - index.first[slot])
    for part in np.split(np.arange(len(at)), np.searchsorted(load, np.arange(1 << 18, load[-1], 1 << 18)) if len(load) else []):
        window, source = expand(index.first, slot[part])
        place = at[part][source]
        start = place - index.offset[window]
        fits = (start >= text_begin[place]) & (start + index.length[window] <= text_end[place])
        start, window = start[fits], window[fits]
        for i in range(index.words.shape[1]):
            same = (i >= index.length[window]) | (words.hash[np.minimum(start + i, len(words.hash) - 1)] == index.words[window, i])
            start, window = start[same], window[same]
        starts.append(start)
        found.append(window)
    return np.concatenate(starts), np.concatenate(found)


def _merged(spans: np.ndarray) -> np.ndarray:
    """Disjoint spans that cover the same words, in order."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.column_stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]])


def _mark(batches: Iterator[pa.RecordBatch], text: str, index: Broadcast) -> Iterator[pa.RecordBatch]:
    """Add the hits of one index to those that the rows carry."""
    for batch in batches:
        for rows in slices(batch, text):
            words = split_words(rows.column(text), NOT_ALPHANUMERIC, lower=True)
            start, window = find_windows(words, index.value)
            owner = np.searchsorted(words.first, start, "right") - 1
            before = zip(rows.column("hit_spans").to_pylist(), rows.column("item_ids").to_pylist(), strict=True)
            spans, items = map(list, zip(*before, strict=True))
            order = np.argsort(owner, kind="stable")
            docs, at = np.unique(owner[order], return_index=True)
            for doc, mine in zip(docs, np.split(order, at[1:]) if len(docs) else [], strict=True):
                first = start[mine] - words.first[doc]
                old = np.frombuffer(spans[doc], np.int64).reshape(-1, 2)
                spans[doc] = _merged(np.concatenate([old, np.column_stack([first, first + index.value.length[window[mine]]])])).tobytes()
                entry, _ = expand(index.value.item_first, np.unique(window[mine]))
                items[doc] = sorted({*items[doc], *index.value.items[entry]})
            new = {"n_words": pa.array(words.counts, pa.int64()), "hit_spans": pa.array(spans, pa.binary()), "item_ids": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(rows.schema.names, rows.columns, strict=True)], names=rows.schema.names)


def _vocabulary_counts(batches: Iterator[pa.RecordBatch], text: str, vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    known = vocabulary.value
    total = np.zeros(len(known), np.int64)
    for batch in batches:
        for rows in slices(batch, text):
            hashes = split_words(rows.column(text), NOT_ALPHANUMERIC, lower=True).hash
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            total += np.bincount(at[known[at] == hashes], minlength=len(known))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "times"])


def indexes(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str, size: int, block_bytes: int) -> list[Broadcast]:
    """Broadcast indexes of all items, each over at most about `block_bytes` of item text."""
    spark = docs.sparkSession
    items = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).filter(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    found = []
    for block in range(blocks):
        mine = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        texts = mine["text"].combine_chunks()
        vocabulary = np.unique(split_words(texts, NOT_ALPHANUMERIC, lower=True).hash)
        rarity: dict[int, int] = {}
        if len(vocabulary):
            sent = spark.sparkContext.broadcast(vocabulary)
            counts = (docs.select(F.col(text).alias("text"))
                      .mapInArrow(lambda b, sent=sent: _vocabulary_counts(b, "text", sent), "word long, times long")
                      .groupBy("word").agg(F.sum("times").alias("times")).toArrow())
            rarity = dict(zip(vocabulary[counts["word"].to_numpy()].tolist(), counts["times"].to_pylist(), strict=True))
        found.append(spark.sparkContext.broadcast(window_index(mine["id"].to_pylist(), texts, rarity, size)))
    return found


def mark_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of `docs` with `n_words`, `hit_spans` and `item_ids`.

    `hit_spans` holds pairs of 64-bit integers: first word and end of each run of words that lies in
    an occurring window. `item_ids` lists the items with such windows, as text, in order. Both are
    empty for a null or empty text and when there are no items. Repeated rows are judged one by one.
    Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z. Items that share an
    id count once; one without an id marks words but is not listed. Columns of `docs` that have one
    of the three new names are replaced.
    """
    rest = [c for c in docs.columns if c not in ("n_words", "hit_spans", "item_ids")]
    out = docs.select(*rest, F.lit(0).cast("long").alias("n_words"), F.lit(b"").alias("hit_spans"), F.array().cast("array<string>").alias("item_ids"))
    for index in indexes(docs, items, text, item_id, item_text, size, block_bytes) or [docs.sparkSession.sparkContext.broadcast(window_index([], pa.array([], pa.string()), {}, size))]:
        out = out.mapInArrow(lambda b, index=index: _mark(b, text, index), out.schema)
    return out


def without_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of `docs` in which no window of any item occurs, with their columns."""
    return mark_contamination(docs, items, **options).filter(F.size("item_ids") + F.octet_length("hit_spans") == 0).select(*docs.columns)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch.column("item_ids").to_pylist()
        spans = [np.frombuffer(x, np.int64).reshape(-1, 2) for x in batch.column("hit_spans").to_pylist()]
        hits = [int((s[:, 1] - s[:, 0]).sum()) for s in spans]
        digest = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(hits, pa.int64()), pa.array(map(len, items), pa.int64()), pa.array(digest, pa.string()), pa.array([h > 0 for h in hits], pa.bool_())],
            names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, so that leaked test material can be removed before training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.drop("text").mapInArrow(_digest, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")
