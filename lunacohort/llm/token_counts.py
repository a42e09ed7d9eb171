"""Counts the tokens of a unigram tokenizer without producing them.

The best segmentation of a text has the greatest sum of piece scores. One pass of an automaton lists
all pieces that end at each character; dynamic programming carries only the best score and its number
of pieces. Of equal sums, the one whose last piece is longest wins, as in the tokenizer itself. No
piece continues behind a word into the next space, so words are scored by themselves, each once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lunacohort.llm.words import mix, slices, span_hashes, text_bytes

SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a process remembers.
REMEMBERED = 2_000_000


def piece_scores(model: bytes) -> list[tuple[str, float]]:
    """Ordinary pieces of a sentencepiece model with their scores."""
    pieces = SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i) or pieces.is_byte(i))]
    return [(pieces.id_to_piece(i), pieces.get_score(i)) for i in ids]


class PieceCounter:
    """Number of pieces and score of texts under a unigram vocabulary. An unknown character counts one piece a byte."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        if pieces:
            self.matches.make_automaton()
        self.longest = max((len(p) for p, _ in pieces), default=1)
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self.cuts = not any(b == SPACE != a for p, _ in pieces for a, b in zip(p, p[1:], strict=False))
        self._forget()

    def _forget(self) -> None:
        self.known, self.counts, self.scores = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0)

    def best(self, text: str) -> tuple[int, float]:
        """Pieces and score of a text in which spaces are already marked."""
        # A piece reaches back over its own length at most, so only that many places are kept.
        kept = self.longest + 1
        score, count = [0.0] * kept, [0] * kept
        found = self.matches.iter(text) if len(self.matches) else iter(())
        end, match = next(found, (-1, None))
        for place, character in enumerate(text):
            top = -np.inf
            while end == place:  # the longest first
                length, own = match
                before = (place + 1 - length) % kept
                if (value := score[before] + own) > top:
                    top, pieces = value, count[before] + 1
                end, match = next(found, (-1, None))
            if character not in self.single and (value := score[place % kept] + self.unknown) > top:
                top, pieces = value, count[place % kept] + len(character.encode())
            score[(place + 1) % kept], count[(place + 1) % kept] = top, pieces
        return count[len(text) % kept], score[len(text) % kept]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pieces and score of each text, which begins with a space that is not written; none for a null or empty one."""
        data, edges = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64), np.zeros(len(texts))
        begins = np.zeros(len(data), bool)
        if self.cuts:
            space = data == 0x20
            begins[1:] = space[1:] & ~space[:-1]
            mark = np.frombuffer(SPACE.encode(), np.uint8)
            begins[3:] &= ~((data[:-3] == mark[0]) & (data[1:-2] == mark[1]) & (data[2:-1] == mark[2]))
        first = edges[edges < len(data)]
        begins[first] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        opens = np.isin(start, first)
        key, at, part = np.unique(mix(span_hashes(data, start, end) + opens), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        found = np.searchsorted(self.known, key)
        new = np.flatnonzero(self.known[np.minimum(found, len(self.known) - 1)] != key if len(self.known) else np.ones(len(key), bool))
        if len(new):
            raw = data.tobytes()
            best = [self.best(SPACE * bool(o) + raw[s:e].decode().replace(" ", SPACE)) for s, e, o in zip(start[at[new]].tolist(), end[at[new]].tolist(), opens[at[new]].tolist(), strict=True)]
            counts, scores = zip(*best, strict=True)
            place = found[new]
            self.known, self.counts, self.scores = np.insert(self.known, place, key[new]), np.insert(self.counts, place, counts), np.insert(self.scores, place, scores)
        slot = np.searchsorted(self.known, key)[part]
        which = np.searchsorted(edges, start, "right") - 1
        return np.bincount(which, self.counts[slot], len(texts)).astype(np.int64), np.bincount(which, self.scores[slot], len(texts))


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(pieces)


def _count(batches: Iterator[pa.RecordBatch], pieces: tuple[tuple[str, float], ...]) -> Iterator[pa.RecordBatch]:
    counter = _counter(pieces)
    for batch in batches:
        for rows in slices(batch, "text"):
            count, score = counter.count(rows.column("text"))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(count), pa.array(score)], names=["id", "n_tokens", "score"])


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: its id, `n_tokens` and the `score` of the best segmentation.

    A null or empty text has no tokens and the score 0. Repeated rows and rows without an id come back
    as often as they are there; other columns play no part, whatever their names. Memory grows with the
    longest text by about ten bytes a character, with or without spaces in it.
    """
    rows, pieces = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), tuple(pieces)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda b: _count(b, pieces), f"id {kind}, n_tokens long, score double").withColumnRenamed("id", doc_id)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens in every document under the pieces and scores of a vocabulary file, to plan a training budget before tokenizing."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = piece_scores(file.read())
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), pieces)
