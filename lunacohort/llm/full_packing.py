"""Packs documents whole into as few training sequences as it can.

Only a document longer than a sequence is cut. Sequences are filled one at a time: the longest piece
that is left comes first, then the combination of other lengths that leaves the least space behind it.
All sums that the lengths at hand can reach are the bits of one number, and adding a length is a shift
of that number, so a search takes microseconds. The pieces found are removed before the next sequence.

Texts are encoded once and only the lengths of their pieces go further. Each task packs thousands of
pieces, so it leaves hardly any space, and its search stays small however much text there is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.llm.token_ids import shared_encoder, tokenizer_json, with_end
from lunacohort.llm.words import slices
from lunacohort.session import fresh_path

SEQUENCE_TOKENS = 2048
#: Pieces that a task packs together, about.
TASK_PIECES = 1 << 15

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fullest(count: list[int], space: int) -> list[int]:
    """Lengths whose sum comes closest to `space` without going beyond; `count[n]` pieces of length n are at hand."""
    reached, mask, steps = 1, (2 << space) - 1, []
    for length in range(space, 0, -1):
        for _ in range(min(count[length], space // length)):
            more = reached | reached << length & mask
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> space:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def fill_sequences(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece."""
    order = np.argsort(lengths, kind="stable")
    count = np.bincount(lengths, minlength=size + 1)
    free = np.cumsum(count).tolist()  # one behind the next free piece of each length, in `order`
    count = count.tolist()
    places, sequences, offsets, sequence, longest = [], [], [], 0, size
    while True:
        while longest and not count[longest]:
            longest -= 1
        if not longest:
            break
        count[longest] -= 1
        offset = 0
        chosen = [longest, *fullest(count, size - longest)]
        count[longest] += 1
        for length in chosen:
            count[length] -= 1
            free[length] -= 1
            places.append(free[length])
            sequences.append(sequence)
            offsets.append(offset)
            offset += length
        sequence += 1
    found = np.empty((2, len(lengths)), np.int64)
    found[:, order[places]] = sequences, offsets
    return found[0], found[1]


def _encode(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(definition)
    for batch in batches:
        for rows in slices(batch, "text"):
            ids, counts = with_end(*encoder.encode(rows.column("text")), end_id)
            pieces = -(-counts // size)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * size
            length = np.minimum(counts[doc] - start, size)
            begin = (np.cumsum(counts) - counts)[doc] + start
            raw = memoryview(ids.astype("<u4").tobytes())
            checks = [zlib.crc32(raw[4 * s : 4 * e]) for s, e in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(checks, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])


def _fill(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if sum(b.num_rows for b in held):
        pieces = pa.Table.from_batches(held)
        sequence, offset = fill_sequences(pieces["length"].to_numpy(), size)
        first = TaskContext.get().partitionId() << 33
        yield from pieces.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset)).combine_chunks().to_batches()


def pack_whole(docs: DataFrame, definition: str, end_id: int, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents, in as few sequences of at most `size` ids as can be found.

    Every id of every text, with `end_id` behind each text, lies in exactly one piece. A document of at
    most `size` ids is one piece; a longer one is cut into pieces of `size` ids and what is left.
    `start` counts the ids of the document before the piece and `offset` those of the sequence, which
    has no gaps. A null or empty text has only the end id; rows that repeat are packed as often as they
    come; an empty table gives no pieces. Texts of any length are encoded whole.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    path = fresh_path(spark, "pieces")
    rows.mapInArrow(lambda b: _encode(b, definition, end_id, size), _PIECES).write.parquet(path)
    pieces = spark.read.schema(_PIECES).parquet(path)
    tasks = 1 + pieces.count() // TASK_PIECES
    return pieces.repartition(tasks).mapInArrow(lambda b: _fill(b, size), f"{_PIECES}, sequence_id long, offset long")


def whole_documents_packed(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Plan of training sequences that keeps all documents whole where they fit."""
    return pack_whole(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json("word_bpe_49k.json", tokenizer_dir), end_id=0)
