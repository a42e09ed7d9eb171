"""Groups documents whose sets of word shingles overlap, with no link between different texts lost.

Two documents link when they share at least `PERCENT` of all their shingles. The search for partners
treats inverted lists by length. Lists of a document's rarest shingles are short; at least one of them
must hold any partner, so only these are merged, over all tasks. The long lists are never read: a
candidate is probed for the other shingles by binary search in its own sorted set.

- Copies of a set are collapsed first. Shingles that only one document has cannot count, so a document
  with too many of them is settled without a search.
- In a list, documents are compared with a few of its members at a time, and with none that they are
  already connected to. A list whose members are all connected is done, so a large group of near copies
  takes about one comparison a document, not one a pair. Each round reads only what the one before left open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.llm import key_exchange as exchange
from lunacohort.llm.words import Words, slices, split_words, windows
from lunacohort.operators.components import components
from lunacohort.session import fresh_path

SHINGLE, PERCENT = 5, 75
#: Members of a list that all others are compared with: one in the first round, then so many times more in each.
MORE_PIVOTS = 16

_SETS = "row {row}, id long, n_shingles long, signature binary, shingles binary"
_HASH_BITS = 51
_RUN_TEXTS = 1 << (64 - _HASH_BITS)


def _short(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - _HASH_BITS)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle, ascending, of at most `_RUN_TEXTS` texts. A text of fewer words is one shingle."""
    at, key = windows(words, SHINGLE)
    texts, keys, counts = [words.text_of_word()[at]], [key], words.counts
    for size in range(1, SHINGLE):
        if (counts == size).any():
            at, key = windows(words, size)
            own = words.text_of_word()[at]
            texts.append(own[counts[own] == size])
            keys.append(key[counts[own] == size])
    # Text and hash share one number, which sorts far faster than two.
    both = np.sort(np.concatenate(texts).astype(np.uint64) << np.uint64(_HASH_BITS) | _short(np.concatenate(keys)))
    both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
    return (both >> np.uint64(_HASH_BITS)).astype(np.int64), both & np.uint64((1 << _HASH_BITS) - 1)


def _runs(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in table.to_batches(max_chunksize=_RUN_TEXTS):
        for rows in slices(batch, "text"):
            yield rows, *shingle_sets(split_words(rows.column("text"), lower=True))


def _counted(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)


def _send(table: pa.Table, buckets: int) -> pa.Table:
    keys, _ = _counted([k for _, _, k in _runs(table)])
    return exchange.blocks(table["part"][0].as_py(), keys << np.uint64(64 - _HASH_BITS), buckets)


def _spread(table: pa.Table) -> pa.Table:
    """Answer each part with its shingles that other parts have too; the upper bits tell in how many parts, as a power of two."""
    keys = [_short(exchange.unpack(k)) for k in table["keys"].to_pylist()]
    known, count = _counted(keys)
    level = np.log2(count).astype(np.uint64) + np.uint64(2)
    rows = []
    for part, own in zip(table["part"].to_pylist(), keys, strict=True):
        at = np.searchsorted(known, own)
        more = count[at] > 1
        if more.any():
            rows.append((part, exchange.pack(np.sort(level[at][more] << np.uint64(_HASH_BITS) | own[more]))))
    return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "keys": pa.array([r[1] for r in rows], pa.binary())})


def _sets(table: pa.Table, answer: pa.Table) -> pa.Table:
    """Each document's number of shingles and, unless it has too many of its own, its set with the rarest first."""
    names, out = ["row", "id", "n_shingles", "signature", "shingles"], []
    mask = np.uint64((1 << _HASH_BITS) - 1)
    spread = exchange.received(answer)
    spread = spread[np.argsort(spread & mask)]
    runs = list(_runs(table)) if table.num_rows else []
    local, count = _counted([k for _, _, k in runs])
    local = local[count > 1]
    for rows, text, key in runs:
        ranked = np.where(exchange.among(key, local), np.uint64(1 << _HASH_BITS), np.uint64(0)) | key
        if len(spread):
            at = np.minimum(np.searchsorted(spread & mask, key), len(spread) - 1)
            ranked = np.where(spread[at] & mask == key, spread[at], ranked)
        edge = np.searchsorted(text, np.arange(rows.num_rows + 1))
        total = np.append(0, np.cumsum(ranked > mask))
        n, shared = np.diff(edge), total[edge[1:]] - total[edge[:-1]]
        signature, shingles = [None] * len(n), [None] * len(n)
        for i in np.flatnonzero((n > 0) & (100 * shared >= PERCENT * n)):
            shingles[i] = exchange.pack(np.sort(ranked[edge[i] : edge[i + 1]]))
            signature[i] = hashlib.blake2b(shingles[i], digest_size=16).digest()
        out.append(pa.table([exchange.other_columns(rows), rows.column("id"), pa.array(n, pa.int64()), pa.array(signature, pa.binary()), pa.array(shingles, pa.binary())], names=names))
    return pa.concat_tables(out) if out else pa.table([exchange.other_columns(table), table["id"], pa.array([], pa.int64()), pa.array([], pa.binary()), pa.array([], pa.binary())], names=names)


def _short_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of the lists that are merged: as many of the rarest shingles as a partner may lack, and one more."""
    for batch in batches:
        sets = [exchange.unpack(s) for s in batch.column("shingles").to_pylist()]
        takes = [len(s) - -(-PERCENT * len(s) // 100) + 1 for s in sets]
        # A shingle that one document alone has leads to nobody, but takes its place in the order.
        own = [int(np.searchsorted(s[:t], np.uint64(1 << _HASH_BITS))) for s, t in zip(sets, takes, strict=True)]
        counts = [t - o for t, o in zip(takes, own, strict=True)]
        none = np.zeros(0, np.int64)
        # A partner whose first common shingle is this one shares at most the rest of the set, which limits the partner's size.
        most = [(100 + PERCENT) * (len(s) - np.arange(o, t)) // PERCENT - len(s) for s, o, t in zip(sets, own, takes, strict=True)]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([none, *(s[o:t].astype(np.int64) for s, o, t in zip(sets, own, takes, strict=True))])),
            pa.array(np.repeat(batch.column("id").to_numpy(), counts)), pa.array(np.repeat([len(s) for s in sets], counts).astype(np.int64)),
            pa.array(np.concatenate([none, *most])),
        ], names=["shingle", "id", "n", "most"])


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets overlap enough, by binary search of one set's shingles in the other."""
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("a_set"), batch.column("b_set"), strict=True):
            a, b = exchange.unpack(a.as_py()), exchange.unpack(b.as_py())
            shared = int(exchange.among(a, b).sum())
            linked.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _open(entries: DataFrame) -> DataFrame:
    """Entries that may still lead to a link between documents that are not connected, and their rank in their list.

    Two entries can be partners if neither set is larger than the other's `most`. So the smaller set
    of a pair has a `most` of at least its own size; such entries come first, and a list without one is done.
    """
    whole = Window.partitionBy("shingle")
    limits = {"low": F.min("root"), "high": F.max("root"), "least_n": F.min("n"), "greatest_most": F.max("most"), "leads": F.max(F.col("most") - F.col("n"))}
    left = entries.withColumns({name: value.over(whole) for name, value in limits.items()}).filter("low < high AND leads >= 0 AND most >= least_n AND n <= greatest_most")
    rank = F.row_number().over(whole.orderBy(F.desc(F.col("most") - F.col("n")), "id", "n"))
    return left.select("shingle", "id", "n", "most", "root", rank.alias("rank"))


def _connect(sets: DataFrame) -> DataFrame:
    """`node` and `root` for each of the `sets` (`id`, `shingles`) that is connected to one with a smaller id."""
    lists = sets.select("id", "shingles").mapInArrow(_short_lists, "shingle long, id long, n long, most long")
    entries, pivots, roots = _stored(_open(lists.withColumn("root", F.col("id"))), "lists"), 1, None
    while not entries.isEmpty():
        chosen = entries.filter(F.col("rank") <= pivots).select("shingle", *(F.col(c).alias(f"b_{c}") for c in ("id", "n", "most", "root", "rank")))
        pairs = (entries.join(chosen, "shingle").filter("rank > b_rank AND root != b_root AND n <= b_most AND b_n <= most")
                 .select(F.greatest("id", "b_id").alias("a"), F.least("id", "b_id").alias("b")).distinct())
        found = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set")), "b")
        links = _stored(found.mapInArrow(_probe, "a long, b long"), "links")
        # The chosen members have been compared with all others of their list.
        entries = entries.filter(F.col("rank") > pivots)
        if not links.isEmpty():
            roots = components(links if roots is None else links.union(roots.select("node", "root")))
            entries = entries.drop("root").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
        entries, pivots = _stored(_open(entries), "lists"), pivots * MORE_PIVOTS
    return sets.select(F.col("id").alias("node"), F.col("id").alias("root")).limit(0) if roots is None else roots


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The other columns of each row of `docs` as a struct `row`, with `n_shingles` and `component_id`.

    `component_id` is the smallest id that links lead to, or the row's own. A null text or one without
    words has no shingles and no links. Rows that share an id count as one document in links; rows
    without an id share the id 2 ** 63 - 1. Shingles are compared by 51-bit hashes.
    """
    parts, buckets = exchange.parts_and_buckets(docs, text)
    dealt = exchange.deal(docs, doc_id, text, parts)
    sent = dealt.groupBy("part").applyInArrow(lambda t: _send(t, buckets), exchange.BLOCKS)
    spread = sent.groupBy("bucket").applyInArrow(_spread, exchange.ANSWERS)
    rows = _stored(dealt.groupBy("part").cogroup(spread.groupBy("part")).applyInArrow(_sets, _SETS.format(row=dealt.schema["row"].dataType.simpleString())), "shingle-sets")
    some = rows.filter(F.col("signature").isNotNull())
    sets = _stored(some.groupBy("signature").agg(F.min("id").alias("id"), F.first("shingles").alias("shingles")), "distinct-sets")
    roots = _connect(sets)
    known = _stored(sets.select("signature", "id").join(roots.withColumnRenamed("node", "id"), "id", "left").select("signature", F.coalesce("root", "id").alias("component_id")), "components")
    alone = rows.filter(F.col("signature").isNull()).select("row", "n_shingles", F.col("id").alias("component_id"))
    return some.join(known, "signature").select("row", "n_shingles", "component_id").union(alone)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, so that one of each can be kept."""
    groups = group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return groups.select("row.doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest id, with its columns. Rows without an id stay.

    Rows that share an id are different documents if their texts differ. Of rows with the same id and
    text, that whose other columns come first as JSON stays.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    groups = group_near_duplicates(docs.select(key, "doc_id", "text"), "key").filter(F.col("row.doc_id").isNotNull())
    first = groups.groupBy("component_id").agg(F.min(F.struct("row.doc_id", "row.key")).alias("first")).select("first.key")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    order = F.to_json(F.struct(*others)) if others else F.lit(0)
    rows = docs.filter(F.col("doc_id").isNotNull()).select(key, order.alias("order"), F.struct(*docs.columns).alias("row")).join(first, "key", "left_semi")
    place = F.row_number().over(Window.partitionBy("key").orderBy("order"))
    return rows.withColumn("place", place).filter(F.col("place") == 1).select("row.*").union(docs.filter(F.col("doc_id").isNull()))
