"""Packs the token ids of texts into training sequences without changing their order.

The ids of a task's texts form one stream, which is cut into sequences. A cut may lie at the end of a
document, at the end of a sentence, or, where a sentence is long, every few ids inside it. Dynamic
programming picks the cuts that minimise padding plus a price for every cut that splits a document;
a queue that stays in order of cost gives each cut its best predecessor at once. What is left at the
end of a task is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.llm.token_ids import shared_encoder, tokenizer_json, with_end
from lunacohort.llm.words import slices

SEQUENCE_TOKENS = 2048
#: Prices in padded ids: of a cut between sentences, and of one inside a sentence.
SENTENCE_CUT, INNER_CUT = 1, 6
#: Inside a sentence, cuts are considered every so many ids.
INNER_STEP = 16
#: Ids that a task collects before it cuts them.
STREAM_TOKENS = 1 << 20

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def sentence_ends(definition: str) -> np.ndarray:
    """Ids of the tokens that can close a sentence: only stops, question and exclamation marks."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    return np.array(sorted(i for t, i in vocabulary.items() if (piece := t.removesuffix("</w>")) and not piece.strip(".!?")))


def best_cuts(place: np.ndarray, price: np.ndarray, size: int) -> list[int]:
    """Cuts of least total cost from the first place to the last, at most `size` apart.

    A stretch of n ids costs `size` - n for padding, and the price of the cut that ends it. The last
    stretch is free: what is left there is not padded but goes on or is cut further.
    """
    places, prices = place.tolist(), price.tolist()
    cost, back = [0] * len(places), [0] * len(places)
    queue = deque([(places[0], 0, places[0])])  # cost + place, index, place; the least comes first
    for i in range(1, len(places)):
        here = places[i]
        while queue[0][2] < here - size:
            queue.popleft()
        least, back[i], _ = queue[0]
        cost[i] = own = least + size - here + prices[i]
        own += here
        while queue and queue[-1][0] >= own:
            queue.pop()
        queue.append((own, i, here))
    cuts, i = [places[-1]], len(places) - 1
    if i:
        near = range(int(np.searchsorted(place, places[-1] - size)), i)
        back[i] = min(near, key=cost.__getitem__)
    while i:
        i = back[i]
        cuts.append(places[i])
    return cuts[::-1]


def stream_cuts(ids: np.ndarray, doc_end: np.ndarray, stops: np.ndarray, size: int) -> list[int]:
    """Where to cut a stream of ids whose documents end at `doc_end`; its first and last place are cuts."""
    price = np.full(len(ids) + 1, -1)
    price[1:][np.isin(ids, stops)] = SENTENCE_CUT
    price[np.append(0, doc_end)] = 0
    price[-1] = 0
    place = np.flatnonzero(price >= 0)
    step = min(INNER_STEP, size)
    gap = np.diff(place)
    more = (gap - 1) // step
    inner = np.repeat(place[:-1], more) + step * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1)
    price[inner] = INNER_CUT
    place = np.flatnonzero(price >= 0)
    return best_cuts(place, price[place], size)


def tail_cuts(start: int, end: int, size: int) -> list[int]:
    """Cut what is left into whole sequences and descending powers of two."""
    cuts = [start]
    while cuts[-1] < end:
        left = end - cuts[-1]
        cuts.append(cuts[-1] + (size if left >= size else 1 << (left.bit_length() - 1)))
    return cuts


class _Stream:
    """Ids of a task that are not cut yet, and the documents that they come from."""

    def __init__(self, size: int, stops: np.ndarray):
        self.size, self.stops = size, stops
        self.sequence = TaskContext.get().partitionId() << 33
        self.ids, self.held = [], 0
        self.docs, self.begin, self.counts = [], [], []  # begin: of the first held id in its document

    def add(self, docs: list, ids: np.ndarray, counts: np.ndarray) -> None:
        self.ids.append(ids)
        self.held += len(ids)
        self.docs += docs
        self.begin += [0] * len(docs)
        self.counts += counts.tolist()

    def pieces(self, last: bool) -> pa.RecordBatch:
        """Cut what is held; unless it is the last, the two final sequences stay for the next time."""
        ids = np.concatenate(self.ids or [np.zeros(0, np.uint32)])
        begin, counts = np.array(self.begin, np.int64), np.array(self.counts, np.int64)
        doc_end = np.cumsum(counts - begin)
        cuts = stream_cuts(ids, doc_end, self.stops, self.size) if len(ids) else [0]
        if last:
            cuts = [*cuts[:-2], *tail_cuts(cuts[-2], cuts[-1], self.size)] if len(cuts) > 1 else cuts
        else:
            cuts = cuts[:-2]
        done, cuts = cuts[-1], np.array(cuts)
        doc_start = doc_end - (counts - begin)
        start = np.union1d(cuts[:-1], doc_start[doc_start < done])
        end = np.append(start[1:], done)[: len(start)]
        doc = np.searchsorted(doc_end, start, "right")
        sequence = np.searchsorted(cuts, start, "right") - 1
        raw = memoryview(ids.astype("<u4").tobytes())
        columns = {
            "doc_id": pa.array([self.docs[i] for i in doc], pa.int64()), "start": start - doc_start[doc] + begin[doc], "length": end - start,
            "ids_crc32": pa.array([zlib.crc32(raw[4 * s : 4 * e]) for s, e in zip(start.tolist(), end.tolist(), strict=True)], pa.int64()),
            "doc_tokens": counts[doc], "sequence_id": self.sequence + sequence, "offset": start - cuts[sequence],
        }
        self.sequence += len(cuts) - 1
        first = int(np.searchsorted(doc_end, done, "right"))
        if first < len(begin):
            begin[first] += max(0, done - doc_start[first])
        self.ids, self.held = [ids[done:]], len(ids) - done
        self.docs, self.begin, self.counts = self.docs[first:], begin[first:].tolist(), self.counts[first:]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _pack(batches: Iterator[pa.RecordBatch], definition: str, stops: np.ndarray, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    encoder, stream = shared_encoder(definition), _Stream(size, stops)
    for batch in batches:
        for rows in slices(batch, "text"):
            ids, counts = with_end(*encoder.encode(rows.column("text")), end_id)
            stream.add(rows.column("doc_id").to_pylist(), ids, counts)
            if stream.held >= max(STREAM_TOKENS, 4 * size):
                yield stream.pieces(last=False)
    yield stream.pieces(last=True)


def pack(docs: DataFrame, definition: str, end_id: int, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents, in sequences of at most `size` ids; `size` is a power of two.

    Every id of every text, with `end_id` behind each text, lies in exactly one piece. A null or
    empty text has only the end id. `start` counts the ids of the document before the piece,
    `offset` those of the sequence. Repeated rows are packed as often as they come. The order is that
    of the table's partitions, and no text is shuffled; an empty table gives no pieces.
    """
    if size & (size - 1) or size < 1:
        raise ValueError("size must be a power of two")
    stops = sentence_ends(definition)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(lambda b: _pack(b, definition, stops, end_id, size), _PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Plan of training sequences for all documents: which ids of which document go where, with little padding."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json("word_bpe_49k.json", tokenizer_dir), end_id=1)
