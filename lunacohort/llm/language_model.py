"""Scores texts by a model of the corpus: fluent text is likely, noise is not.

The model is a probabilistic suffix tree over words, with counts from all training texts. It may have
any number of contexts and is never held in one place: each part of the table sends the counts of its
own word sequences and gets back the totals of those that other parts have too. With these totals it
tests its contexts, and what the parts gain from a context is added up before any of them drops it.

Texts and counts pass between tasks several times, so both travel compressed. Totals come back in the
order in which a part sent its sequences, so they need not name them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.llm import key_exchange as exchange
from lunacohort.llm import suffix_tree
from lunacohort.llm.suffix_tree import Sequences
from lunacohort.llm.words import text_bytes
from lunacohort.session import fresh_path

#: Text in a part, at most; sorting its word sequences takes about twenty times as much memory.
PART_BYTES = 12 << 20

_COUNTS = f"{exchange.BLOCKS}, first long"
_TOTALS = "part int, first long, keys binary, notes binary, tokens long, kinds long"
_SCORES = "n_tokens long, n_known long, base_score double, score double"


def _compressed(raw: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(raw)


def _plain(raw: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(raw)


def _each(table: pa.Table, change: Callable[[bytes], bytes]) -> pa.Table:
    """`table` with its keys and notes changed."""
    for name in ("keys", "notes"):
        table = table.set_column(table.column_names.index(name), name, pa.array([change(v) for v in table[name].to_pylist()], pa.binary()))
    return table


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all texts of a batch that go to the same part; the other columns become lists."""
    for batch in batches:
        order = np.argsort(batch.column("part").to_numpy(), kind="stable")
        rows = batch.take(pa.array(order))
        part = rows.column("part").to_numpy()
        edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        data, start = text_bytes(rows.column("text"))
        columns = {"part": pa.array(part[edges[:-1]]), "text": pa.array([_compressed(data[start[a] : start[b]].tobytes()) for a, b in pairwise(edges)], pa.binary())}
        others = {"size": pa.array(np.diff(start)), "train": rows.column("train")}
        if "row" in rows.schema.names:
            others["row"] = exchange.other_columns(rows)
        columns |= {name: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values) for name, values in others.items()}
        yield pa.RecordBatch.from_pydict(columns)


def _texts(table: pa.Table) -> pa.Table:
    """The texts of a part, one a row again. A null text has become an empty one."""
    flat = {name: pc.list_flatten(table[name]).combine_chunks() for name in table.column_names if name not in ("part", "text")}
    ends = np.append(0, np.cumsum(flat.pop("size").to_numpy()))
    data = b"".join(_plain(t) for t in table["text"].to_pylist())
    text = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    return pa.table({"part": pa.array(np.full(len(text), table["part"][0].as_py())), "text": text, **flat})


def _blocks(table: pa.Table, found: Sequences, buckets: int, notes: np.ndarray, send: np.ndarray) -> pa.Table:
    """The chosen sequences with their notes; a block holds a single length."""
    part = table["part"][0].as_py()
    return _each(pa.concat_tables(exchange.blocks(part, found.keys[a:b][send[a:b]], buckets, notes[a:b][send[a:b]]) for a, b in pairwise(found.first)), _compressed)


def _trained(table: pa.Table, found: Sequences) -> np.ndarray:
    """Which tokens are learned from."""
    return table["train"].to_numpy().astype(bool)[found.text]


def _send_counts(table: pa.Table, buckets: int, bits: int) -> pa.Table:
    """All sequences of a part with their counts; `first` is the number of a block's first sequence."""
    table = _texts(table)
    found = suffix_tree.sequences(table, bits)
    sent = _blocks(table, found, buckets, found.count(_trained(table, found)), np.ones(len(found.keys), bool))
    sizes = [zstandard.frame_content_size(k) // 8 for k in sent["keys"].to_pylist()]
    return sent.append_column("first", pa.array(np.cumsum([0, *sizes])[:-1]))


def _total(table: pa.Table) -> pa.Table:
    """For each block, one bit a key that tells whether several parts sent it, and the totals of those; and, once, the sums over all single tokens."""
    table = _each(table, _plain)
    keys = [exchange.unpack(k) for k in table["keys"].to_pylist()]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    count = np.bincount(at, exchange.notes(table)).astype(np.int64)
    shared, single = np.bincount(at)[at] > 1, count[suffix_tree.single(known)]
    cuts, rest = np.cumsum([len(k) for k in keys])[:-1], [0] * (len(keys) - 1)
    chosen = list(zip(np.split(count[at], cuts), np.split(shared, cuts), strict=True))
    return pa.table({"part": table["part"], "first": table["first"], "keys": pa.array([_compressed(np.packbits(s).tobytes()) for _, s in chosen], pa.binary()),
                     "notes": pa.array([_compressed(exchange.pack_notes(c[s])) if s.any() else None for c, s in chosen], pa.binary()),
                     "tokens": pa.array([int(single.sum()), *rest], pa.int64()), "kinds": pa.array([int((single > 0).sum()), *rest], pa.int64())})


def _counts(table: pa.Table, found: Sequences, totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Count of each sequence in all parts, and which of them other parts have too."""
    count, shared = found.count(_trained(table, found)), np.zeros(len(found.keys), bool)
    for first, several, total in zip(totals["first"].to_pylist(), totals["keys"].to_pylist(), totals["notes"].to_pylist(), strict=True):
        at = first + np.flatnonzero(np.unpackbits(np.frombuffer(_plain(several), np.uint8)))
        count[at], shared[at] = exchange.unpack_notes(_plain(total)), True
    return count, shared


def _send_gains(table: pa.Table, totals: pa.Table, buckets: int, bits: int, tokens: int, kinds: int) -> pa.Table:
    """What contexts gain in this part. Those that no other part has are sent only if they lose."""
    table = _texts(table)
    found = suffix_tree.sequences(table, bits)
    count, shared = _counts(table, found, totals)
    gain = suffix_tree.gains(found, count, _trained(table, found), tokens, kinds)
    return _blocks(table, found, buckets, gain, found.contexts() & (shared | (gain < 0)))


def _losing(keys: np.ndarray, gain: np.ndarray) -> np.ndarray:
    _, at = np.unique(keys, return_inverse=True)
    return np.bincount(at, gain)[at] < 0


def _score(table: pa.Table, received: pa.Table, bits: int, tokens: int, kinds: int) -> pa.Table:
    """Rows of `received` without notes name the contexts to drop, all others hold totals."""
    table = _texts(table)
    found, texts = suffix_tree.sequences(table, bits), table.num_rows
    is_total = pc.is_valid(received["notes"])
    count, _ = _counts(table, found, received.filter(is_total))
    kept = np.ones(len(count), bool)
    for keys in received.filter(pc.invert(is_total))["keys"]:
        kept[found.find(exchange.unpack(keys.as_py()))] = False
    own = count[found.at[0]]
    base, score = (np.bincount(found.text, np.log10(p), texts) for p in (suffix_tree.single_chance(own, tokens, kinds), suffix_tree.chances(found, count, kept, tokens, kinds)))
    n_tokens, n_known = (np.bincount(t, minlength=texts).astype(np.int64) for t in (found.text, found.text[own > 0]))
    row = pa.chunked_array([exchange.other_columns(rows) for rows in table.to_batches()])
    return pa.table([row, n_tokens, n_known, base, score], names=["row", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, train: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The other columns of each row as a struct `row`, with `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    The rows where the boolean column `train` is true are learned from. Tokens are the words, A-Z in
    lower case, and one end a text, so a null or empty text has one token. Both scores are log10
    probabilities: `base_score` from smoothed counts of single tokens, `score` from the whole model.
    Repeated rows count as often as they come. Without training rows every word is equally likely.
    `docs` is read several times and must give the same rows each time.
    """
    spark = docs.sparkSession
    size = exchange.text_size(docs, text)
    full = size // PART_BYTES + 1
    parts, buckets, bits = max(exchange.partitions(spark), full), 2 * full, suffix_tree.key_bits(size)
    dealt = exchange.deal(docs, doc_id, text, parts).withColumn("train", F.coalesce(F.col("row")[train], F.lit(False)))
    row = dealt.schema["row"].dataType.simpleString()
    packed = "part int, text binary, size array<long>, train array<boolean>"
    texts = dealt.select("part", "text", "train").mapInArrow(_pack_texts, packed)
    path = fresh_path(spark, "word-counts")
    sent = texts.groupBy("part").applyInArrow(lambda t: _send_counts(t, buckets, bits), _COUNTS)
    sent.groupBy("bucket").applyInArrow(_total, _TOTALS).write.parquet(path)
    totals = spark.read.schema(_TOTALS).parquet(path)
    tokens, kinds = (x or 0 for x in totals.agg(F.sum("tokens"), F.sum("kinds")).first())
    totals = totals.filter(F.col("notes").isNotNull()).select("part", "first", "keys", "notes")
    path = fresh_path(spark, "losing-contexts")
    gains = texts.groupBy("part").cogroup(totals.groupBy("part")).applyInArrow(lambda t, c: _send_gains(t, c, buckets, bits, tokens, kinds), exchange.BLOCKS)
    gains.groupBy("bucket").applyInArrow(lambda t: exchange.answers(_each(t, _plain), _losing), exchange.ANSWERS).write.parquet(path)
    losing = spark.read.schema(exchange.ANSWERS).parquet(path)
    rows = dealt.select("part", "text", "train", "row").mapInArrow(_pack_texts, f"{packed}, row array<{row}>")
    out = rows.groupBy("part").cogroup(totals.unionByName(losing, allowMissingColumns=True).groupBy("part")).applyInArrow(lambda t, c: _score(t, c, bits, tokens, kinds), f"row {row}, {_SCORES}")
    return out.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of them; the others, `held_out`, show what the model is worth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("train"))
    return score_texts(docs, "train").select("row.doc_id", (~F.col("row.train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
