"""Writes the token ids of a table of texts as shards that can be searched without unpacking them.

Texts are sorted by id over all tasks; every task encodes its range and writes one file. A file
holds a wavelet matrix for each run of about `SHARD_TOKENS` ids, with the documents in it and their
lengths, so that a reader's memory is bounded however large the file is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.llm.token_ids import shared_encoder, tokenizer_json, with_end
from lunacohort.llm.wavelet import WaveletMatrix, build
from lunacohort.llm.words import slices
from lunacohort.session import fresh_path

SHARD_TOKENS = 4_000_000
_SHARDS = "part int, run int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, matrix binary"


def _encode(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    encoder, part, run = shared_encoder(definition), TaskContext.get().partitionId(), 0
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def shard() -> pa.RecordBatch:
        docs, counts, ids = zip(*held, strict=True)
        ids = np.concatenate(ids)
        row = {"part": part, "run": run, "n_tokens": len(ids), "doc_ids": pa.concat_arrays(docs).to_pylist(), "doc_tokens": np.concatenate(counts).tolist(), "matrix": build(ids)}
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))

    for batch in batches:
        for rows in slices(batch, "text"):
            ids, counts = with_end(*encoder.encode(rows.column("text")), end_id)
            held.append((rows.column("doc_id"), counts, ids))
            if sum(len(x[2]) for x in held) >= shard_tokens:
                yield shard()
                held, run = [], run + 1
    if held:
        yield shard()


def write_token_shards(docs: DataFrame, path: str, definition: str, end_id: int, doc_id: str = "doc_id", text: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of every text, each followed by `end_id`, in ascending order of `doc_id`.

    A null or empty text has only the end id. Rows without an id come first; rows that share an id
    stay separate, in no fixed order. An empty table gives an empty folder of shards.
    """
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(lambda b: _encode(b, definition, end_id, shard_tokens), _SHARDS)
    shards.write.option("compression", "none").parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            raw = memoryview(WaveletMatrix(row["matrix"]).ids().astype("<u4").tobytes())
            ends = np.append(0, np.cumsum(row["doc_tokens"], dtype=np.int64))
            sums = [zlib.crc32(raw[4 * s : 4 * e]) for s, e in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            columns = {"doc_id": pa.array(row["doc_ids"], pa.int64()), "part": pa.array([row["part"]] * len(sums), pa.int32()), "run": pa.array([row["run"]] * len(sums), pa.int32()), "within": pa.array(ends[:-1]), "n_tokens": pa.array(np.diff(ends)), "ids_crc32": pa.array(sums, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of written shards: ids before it over all shards, its own number, and their checksum, from the stored ids."""
    shards = spark.read.schema(_SHARDS).parquet(path)
    before = Window.orderBy("part", "run").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "run", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    found = shards.mapInArrow(_decode, "doc_id long, part int, run int, within long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "run"]).select("doc_id", (F.col("start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards for training, and report where each lies, as read back from the files."""
    path = fresh_path(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_json("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    return token_index(spark, path)
