"""Compares 64-bit keys between parts of a table without sending a row for every key.

Texts are dealt to parts by a hash of their id. A part sends its distinct keys, sorted and split by
value, in a few packed blocks; a bucket receives the blocks of one range of keys from all parts, and
answers each part with those of its keys that matter. A key that many texts of a part share is sent
once, so no bucket grows with the copies of a text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS = "part int, bucket int, keys binary, notes binary"
ANSWERS = "part int, keys binary"
#: Text in a part, at most, unless one text is longer.
PART_BYTES = 32 << 20
#: Text whose keys a bucket receives, at most: a task holds all keys of its bucket.
BUCKET_BYTES = 16 << 20


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_size(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def parts_and_buckets(docs: DataFrame, text: str) -> tuple[int, int]:
    """How many of each keep every task in memory, however much text there is."""
    size, least = text_size(docs, text), partitions(docs.sparkSession)
    return max(least, -(-size // PART_BYTES)), max(2 * least, -(-size // BUCKET_BYTES))


def deal(docs: DataFrame, doc_id: str, text: str, into: int | None = None) -> DataFrame:
    """`part`, `id`, `text` and, as `row`, the other columns of each document. Rows without an id come after all others."""
    into = into or parts_and_buckets(docs, text)[0]
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    return docs.select(F.pmod(F.xxhash64(key), F.lit(into)).cast("int").alias("part"), key.alias("id"), F.col(text).alias("text"), F.struct(*(c for c in docs.columns if c != text)).alias("row"))


def other_columns(rows: pa.RecordBatch | pa.Table) -> pa.Array:
    """The column `row` as Spark expects it back: all fields may be null."""
    column = rows.column("row")
    kind = pa.struct([pa.field(f.name, f.type) for f in column.type])
    return pa.StructArray.from_arrays(column.flatten(), fields=list(kind)) if len(column) else pa.array([], kind)


def pack(values: np.ndarray) -> bytes:
    """Differences of ascending 64-bit numbers, first all lowest bytes, so that Spark's compression drops the empty ones."""
    return np.diff(values.astype(np.uint64), prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(raw: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1), dtype=np.uint64)


def blocks(part: int, keys: np.ndarray, buckets: int, notes: np.ndarray | None = None) -> pa.Table:
    """The ascending distinct `keys` of a part, with a 64-bit note for each, by bucket."""
    edge = np.searchsorted(keys, np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64))
    rows = [(i, a, b) for i, (a, b) in enumerate(zip([0, *edge.tolist()], [*edge.tolist(), len(keys)], strict=True)) if b > a]
    return pa.table({
        "part": pa.array([part] * len(rows), pa.int32()), "bucket": pa.array([r[0] for r in rows], pa.int32()),
        "keys": pa.array([pack(keys[a:b]) for _, a, b in rows], pa.binary()),
        "notes": pa.array([pack_notes(notes[a:b]) if notes is not None else None for _, a, b in rows], pa.binary()),
    })


def pack_notes(values: np.ndarray) -> bytes:
    """64-bit notes, first all lowest bytes."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_notes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.int64).reshape(-1)


def notes(table: pa.Table) -> np.ndarray | None:
    if not table.num_rows or table["notes"].null_count:
        return None
    return np.concatenate([unpack_notes(n) for n in table["notes"].to_pylist()])


def answers(table: pa.Table, choose: Callable[[np.ndarray, np.ndarray | None], np.ndarray]) -> pa.Table:
    """Answer the blocks of one bucket: `choose` marks entries of all keys and notes, a key coming once for each part."""
    keys = [unpack(k) for k in table["keys"].to_pylist()]
    chosen = choose(np.concatenate(keys), notes(table))
    own = np.split(chosen, np.cumsum([len(k) for k in keys])[:-1])
    rows = [(p, pack(k[c])) for p, k, c in zip(table["part"].to_pylist(), keys, own, strict=True) if c.any()]
    return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "keys": pa.array([r[1] for r in rows], pa.binary())})


def received(table: pa.Table) -> np.ndarray:
    """All keys that were answered to a part, in order."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(unpack(k) for k in table["keys"].to_pylist())]))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in an ascending array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def in_two_parts(keys: np.ndarray, _: np.ndarray | None = None) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order] = same[:-1] | same[1:]
    return out


def least(keys: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """For each entry, the least note of its key."""
    order = np.lexsort((notes, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    out = np.empty(len(keys), np.int64)
    out[order] = notes[order][new][np.cumsum(new) - 1] if len(keys) else notes
    return out
