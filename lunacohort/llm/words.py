"""Words of a batch of texts as numpy arrays, hashed without a Python loop over words.

The operators on whole texts receive Arrow batches inside Spark tasks. These helpers turn a column
of strings into word positions and 64-bit word hashes for all its texts at once. Word rules are
given as the ASCII bytes that separate words, so that they work on UTF-8 bytes directly.
A null text has no words, like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: All of ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Texts are handled in runs of about this many bytes, to bound a task's memory.
SLICE_BYTES = 2 << 20
#: Bytes that are hashed at once.
STRETCH_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.random.default_rng(20).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Words:
    """Words of several texts, in order. Text `i` holds words `first[i]` to `first[i + 1]`."""

    data: np.ndarray  # UTF-8 bytes of all texts, as delivered
    text_start: np.ndarray  # offset of each text in data, and the end
    start: np.ndarray  # offset of each word in data
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each begins."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs whose texts hold about `limit` bytes; a longer text comes alone."""
    _, start = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        last = max(row + 1, int(np.searchsorted(start, start[row] + limit, "right")) - 1)
        yield batch.slice(row, last - row)
        row = last
    pa.default_memory_pool().release_unused()  # the process goes on to other tasks


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64, for the bytes of a stretch."""
    def up(x: int) -> np.ndarray:
        steps = np.full(STRETCH_BYTES, x, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return up(_BASE), up(pow(_BASE, -1, 1 << 64))


def _long_sum(data: np.ndarray, values: np.ndarray, power: np.ndarray) -> int:
    """The sum that `span_hashes` needs, of one span that is longer than a stretch."""
    total = 0
    for first in range(0, len(data), STRETCH_BYTES):
        part = values[data[first : first + STRETCH_BYTES]]
        total += int((part * power[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, first, 1 << 64)
    return total % (1 << 64)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of ascending spans of bytes; equal spans have equal hashes wherever they lie.

    Bytes are taken a stretch at a time, so the memory needed beside the result doesn't grow with the text.
    """
    (power, inverse), values = _powers(), _byte_values(lower)
    total, first = np.empty(len(start), np.uint64), 0
    while first < len(start):
        base = int(start[first])
        last = int(np.searchsorted(end, base + STRETCH_BYTES, "right"))
        if last <= first:
            last = first + 1
            total[first] = _long_sum(data[base : end[first]], values, power)
        else:
            part = values[data[base : end[last - 1]]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * power[: len(part)], out=sums[1:])
            begin = np.minimum(start[first:last] - base, STRETCH_BYTES - 1)
            total[first:last] = (sums[end[first:last] - base] - sums[begin]) * inverse[begin]
        first = last
    return mix(total + (end - start).astype(np.uint64))


def spans(data: np.ndarray, text_start: np.ndarray, separators: bytes, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs without a separator, none of which crosses texts."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    if lower:
        inside[ord("A") : ord("Z") + 1] = inside[ord("a") : ord("z") + 1]
    inside = inside[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = text_start[(text_start > 0) & (text_start < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Words of all texts. With `lower`, A-Z count as a-z, for the word rule and the hashes."""
    data, text_start = text_bytes(texts)
    start, end = spans(data, text_start, separators, lower)
    return Words(data, text_start, start, end, np.searchsorted(start, text_start), span_hashes(data, start, end, lower))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `size` words that lies within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words.hash[i : i + n] * _FACTORS[i]
    left = np.repeat(words.first[1:], words.counts)[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return at, mix(total[at])


def expand(first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of the groups `which`, where group i is first[i] to first[i + 1], and each one's place in `which`."""
    counts = first[which + 1] - first[which]
    source = np.repeat(np.arange(len(which)), counts)
    within = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[which][source] + within, source


def without_words(texts: pa.Array, words: Words, removed: np.ndarray) -> pa.Array:
    """`texts` less the marked words, each with the white space up to the next word or the end of its text. Null stays null."""
    if not removed.any():
        return texts.cast(pa.string())
    limit = np.append(words.start[1:], len(words.data))
    limit = np.minimum(limit, np.repeat(words.text_start[1:], words.counts))
    step = np.zeros(len(words.data) + 1, np.int8)
    step[words.start[removed]] += 1
    np.subtract.at(step, limit[removed], 1)
    stays = np.cumsum(step, dtype=np.int8)[:-1] == 0
    ends = np.append(0, np.cumsum(stays))[words.text_start].astype(np.int64)
    left = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(words.data[stays].tobytes())])
    return pc.if_else(texts.is_null(), pa.scalar(None, pa.string()), left.cast(pa.string()))
