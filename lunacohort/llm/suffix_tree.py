"""A probabilistic suffix tree over words: how likely the next word is after the longest context that helps.

The contexts of a token are the one to `DEPTH` words before it in its text. A context is kept if it
predicts its successors at least as well as its shorter suffix does, each judged without its own
occurrence. A kept context mixes the counts of its successors with what its suffix expects.

A part of the corpus numbers its own sequences of words. The caller puts in the counts of all parts, and adds up their gains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lunacohort.llm.words import mix, slices, split_words

DEPTH = 2
#: Weight of the suffix's expectation, in occurrences.
SUFFIX_WEIGHT = 1.0
#: Added to the count of every single token.
SMOOTHING = 0.1
#: Gains are whole numbers of this many a nat, so that their sums do not depend on the order.
GAIN_STEPS = 1000
#: Stands for the end of a text among the words.
END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: The two lowest bits of a sequence's key are its length less one. Alone they mark places without a sequence.
_LENGTH = np.uint64(3)
#: Tokens are judged in runs of this many, to bound memory.
_RUN = 1 << 19


@dataclass(frozen=True)
class Sequences:
    """Tokens of some texts, and the sequences of up to `DEPTH` + 1 tokens that end at them."""

    text: np.ndarray  # text of each token
    place: np.ndarray  # of each token in its text
    keys: np.ndarray  # of the distinct sequences, by length, then ascending
    first: np.ndarray  # where the keys of each length begin, and the end
    at: np.ndarray  # number of the sequence with n tokens before token i, as at[n, i]

    def count(self, tokens: np.ndarray) -> np.ndarray:
        """How often each sequence ends at one of the tokens that a mask chooses."""
        return sum(np.bincount(self.at[n, tokens & (self.place >= n)], minlength=len(self.keys)) for n in range(DEPTH + 1))

    def contexts(self) -> np.ndarray:
        """Which sequences have a token after them."""
        out = np.zeros(len(self.keys), bool)
        for n in range(1, DEPTH + 1):
            out[self.at[n - 1, np.flatnonzero(self.place >= n) - 1]] = True
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of some sequences of the same length."""
        n = int(keys[0] & _LENGTH)
        return self.first[n] + np.searchsorted(self.keys[self.first[n] : self.first[n + 1]], keys)


def single(keys: np.ndarray) -> np.ndarray:
    """Which keys are those of single tokens."""
    return keys & _LENGTH == 0


def key_bits(text_bytes: int) -> int:
    """Bits in the key of a longer sequence: enough that at most one in a thousand is taken for another."""
    return max(40, -(-(text_bytes.bit_length() + 8) // 8) * 8)


def sequences(table: pa.Table, bits: int) -> Sequences:
    """Read the column `text`, A-Z in lower case; each text ends with a token of its own."""
    token, size = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in table.select(["text"]).combine_chunks().to_batches():
        for rows in slices(batch, "text"):
            words = split_words(rows.column("text"), lower=True)
            token.append(np.insert(words.hash, words.first[1:], END))
            size.append(words.counts + 1)
    tokens, sizes = np.concatenate(token), np.concatenate(size)
    del token
    place = (np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
    keys, first, at = [], [0], np.empty((DEPTH + 1, len(tokens)), np.int32)
    highest, own = np.uint64((1 << 64) - (1 << 64 - bits)), tokens
    for n in range(DEPTH + 1):
        if n:
            own = mix(np.append(np.uint64(0), own[:-1])[: len(own)] * _STEP + tokens)
        distinct, number = np.unique(np.where(place >= n, own & (highest if n else ~_LENGTH), 0) | np.uint64(n), return_inverse=True)
        at[n] = number + first[-1]
        keys.append(distinct)
        first.append(first[-1] + len(distinct))
    return Sequences(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), place, np.concatenate(keys), np.array(first), at)


def single_chance(count: np.ndarray, tokens: int, kinds: int) -> np.ndarray:
    return (count + SMOOTHING) / (tokens + SMOOTHING * (kinds + 1))


def gains(found: Sequences, count: np.ndarray, train: np.ndarray, tokens: int, kinds: int) -> np.ndarray:
    """By how much each sequence, as a context, predicts the training tokens after it better than its suffix does."""
    out = np.zeros(len(count), np.int64)
    for start in range(0, len(train), _RUN):
        run = slice(start, start + _RUN)
        chance = single_chance(count[found.at[0, run]] - 1, tokens - 1, kinds)
        for n in range(1, DEPTH + 1):
            i = np.flatnonzero(train[run] & (found.place[run] >= n))
            context, suffix = found.at[n - 1, start + i - 1], chance[i]
            chance[i] = (count[found.at[n, start + i]] - 1 + SUFFIX_WEIGHT * suffix) / (count[context] - 1 + SUFFIX_WEIGHT)
            np.add.at(out, context, np.rint(GAIN_STEPS * np.log(chance[i] / suffix)).astype(np.int64))
    return out


def chances(found: Sequences, count: np.ndarray, kept: np.ndarray, tokens: int, kinds: int) -> np.ndarray:
    """Probability of each token after its longest kept context."""
    out = single_chance(count[found.at[0]], tokens, kinds)
    for start in range(0, len(out), _RUN):
        chance = out[start : start + _RUN]
        for n in range(1, DEPTH + 1):
            i = np.flatnonzero(found.place[start : start + _RUN] >= n)
            context = found.at[n - 1, start + i - 1]
            use = kept[context] & (count[context] > 0)
            i, context = i[use], context[use]
            chance[i] = (count[found.at[n, start + i]] + SUFFIX_WEIGHT * chance[i]) / (count[context] + SUFFIX_WEIGHT)
    return out
