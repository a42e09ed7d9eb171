"""Finds stretches of a text that repeat the same few words over and over, and cuts them to one round.

A run is a stretch of words with a smallest period q, at least `ROUNDS` periods long, that no
neighbouring word extends. Short periods are found by comparing each word with the one q places on.
Longer ones are found at scales 16, 32, 64 and so on: every group of as many words gets a hash, and
the least hash of every window of as many groups is picked. Inside a run the picked groups come back
exactly one period apart, so two neighbouring picks with equal hashes name a period and a place; the
run is then followed word by word to both ends. Each scale costs a few passes over the texts that are
long enough for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunacohort.llm.words import Words, mix, slices, split_words, without_words

#: A run holds at least this many periods and this many words.
ROUNDS, LEAST_WORDS = 4, 6
#: Periods up to this are looked for directly, longer ones by window minima.
DIRECT = 8

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The least (np.minimum) or greatest (np.maximum) of every `size` neighbours, from two passes over blocks."""
    padded = np.append(values, np.repeat(values[-1:], -len(values) % size)).reshape(-1, size)
    ahead = best.accumulate(padded, axis=1).ravel()
    back = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - size + 1
    return best(back[:n], ahead[size - 1 : size - 1 + n])


def _equal_from(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words are equal from places a < b on, going forward (step 1) or back (-1)."""
    count, size = 0, 16
    while True:
        size = min(size, len(words) - b - count if step > 0 else a - count + 1)
        if size <= 0:
            return count
        ahead = slice(count, count + size)
        left, right = (words[a:], words[b:]) if step > 0 else (words[a::-1], words[b::-1])
        differ = left[ahead] != right[ahead]
        if differ.any():
            return count + int(differ.argmax())
        count, size = count + size, 2 * size


def _short_periods(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for lag in range(1, min(DIRECT, len(words) - 1) + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], words[lag:] == words[:-lag], [False]])))
        start, length = edges[::2], edges[1::2] - edges[::2] + lag
        long = length >= max(LEAST_WORDS, ROUNDS * lag)
        yield start[long], length[long], lag


def _seeds(group: np.ndarray, scale: int) -> list[tuple[int, int, int]]:
    """First place, place behind the last, and lag of stretches whose words come again `lag` later."""
    least = _sliding(group, scale, np.minimum)
    edge = np.zeros(scale - 1, np.uint64)
    picked = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), scale, np.maximum) == group)
    lag = np.diff(picked)
    again = (group[picked[1:]] == group[picked[:-1]]) & (lag > scale // 2) & (lag <= scale)
    lag = np.where(again, lag, 0)
    change = np.flatnonzero(np.diff(np.concatenate([[0], lag, [0]])))
    return [(int(picked[i]), int(picked[j - 1]) + scale, int(lag[i])) for i, j in zip(change[:-1], change[1:], strict=True) if lag[i]]


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of all runs in all texts, by first word and then period."""
    # A word of its own behind each text keeps runs inside their text.
    text = np.arange(len(words.first) - 1)
    place = np.insert(np.arange(len(words.hash)), words.first[1:], -1)
    own = np.insert(words.hash, words.first[1:], mix(text.astype(np.uint64) + np.uint64(1)))
    size = np.repeat(words.counts, words.counts + 1)
    found = [(place[s], n, np.full(len(s), q)) for s, n, q in _short_periods(own)]
    scale, group = 1, own
    while True:
        group = mix(group[:-scale] * np.uint64(3) + group[scale:]) if len(group) > scale else group[:0]
        scale *= 2
        if scale <= DIRECT:
            continue
        enough = size >= ROUNDS * (scale // 2 + 1)
        if not enough.any():
            break
        # Groups that reach into the next text hold the word between them, so they stay unique without it.
        group = np.append(group, mix(np.arange(len(own) - len(group), dtype=np.uint64) + np.uint64(1 << 40)))[enough]
        own, place, size = own[enough], place[enough], size[enough]
        if len(group) < 3 * scale:
            group = np.append(group, mix(np.arange(3 * scale, dtype=np.uint64) + np.uint64(1 << 41)))
        runs = []
        for first, last, lag in _seeds(group, scale):
            first -= _equal_from(own, first - 1, first + lag - 1, -1) if first else 0
            last += _equal_from(own, last, last + lag, 1)
            if last - first + lag >= ROUNDS * lag:
                runs.append((place[first], last - first + lag, lag))
        if runs:
            found.append(tuple(np.array(x) for x in zip(*runs, strict=True)))
        group = group[: len(own)]
    start, length, period = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A multiple of a period describes the same stretch.
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            texts = rows.column("text")
            words = split_words(texts)
            start, length, period = find_runs(words)
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.subtract.at(change, start + length, 1)
            ends = np.searchsorted(start, words.first)
            within = start - words.first[np.searchsorted(words.first, start, "right") - 1]
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (within, length, period)], fields=list(_RUN.value_type)))
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(words.counts, pa.int64()), runs, without_words(texts, words, np.cumsum(change)[:-1] > 0)], names=["row", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of each row of `docs` as a struct `row`, with `n_words`, `runs` and the text `collapsed`.

    `runs` lists each run's first word, counted from 0, its length and its smallest period, in words.
    In the collapsed text every run keeps its first period only; white space between the words that
    stay is kept. Runs may overlap; a word goes if any run holds it behind that run's first period.
    A null text has no words or runs and stays null; empty texts, repeated rows and an empty table
    need no special care. Texts of any length are taken whole, each in memory by itself.
    """
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c != text)).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(_mark, f"row {kind}, n_words long, runs {RUNS}, collapsed string")
    return out.withColumn("row", F.col("row").dropFields("_")) if len(docs.columns) > 1 else out.drop("row")


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for runs, text in zip(batch.column("runs").to_pylist(), batch.column("collapsed").to_pylist(), strict=True):
            listed = "".join(f"{r['start']},{r['length']},{r['period']}\n" for r in runs)
            top = min(runs, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default=None)
            best = (top["start"], top["length"], top["period"], 1000 * top["length"] // top["period"]) if top else (None,) * 4
            out.append((len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest()))
        columns = list(zip(*out, strict=True)) or [()] * 7
        kinds = [pa.int64()] * 5 + [pa.string()] * 2
        names = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document of `docs` (`doc_id`, `text`): how many runs it has, the one with most rounds, and digests of all runs and of the collapsed text."""
    marked = collapse_runs(docs.select("doc_id", "text")).select("row.doc_id", "runs", "collapsed")
    return marked.mapInArrow(_summarise, "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string")
