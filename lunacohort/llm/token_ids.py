"""Token ids of whole texts, encoding each distinct stretch between white space once.

The supported tokenizers never join a character to white space that follows it, so a text may be cut
before any white space and its parts encoded by themselves with the same ids. Words repeat, so most
parts are already known to the task.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lunacohort.llm.words import WHITE_SPACE, expand, span_hashes, text_bytes

#: Parts and their ids that a task remembers; beyond that it starts anew.
REMEMBERED = 2_000_000
#: UTF-8 of the white space outside ASCII: no cut is made behind it.
_WIDE_SPACE = np.array([int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts as `Tokenizer.encode(text, add_special_tokens=False)` does."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.known, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, key: np.ndarray, parts: list[str]) -> None:
        new = [x.ids for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        slot = len(self.first) - 1 + np.arange(len(new))
        self.first = np.append(self.first, self.first[-1] + np.cumsum([len(x) for x in new]))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(new), np.uint32))
        at = np.searchsorted(self.known, key)
        self.known, self.slot = np.insert(self.known, at, key), np.insert(self.slot, at, slot)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each has. A null text has none."""
        data, text_start = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        space = np.zeros(256, bool)
        space[list(WHITE_SPACE)] = True
        space = space[data]
        cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        before = [data[np.maximum(cut - i, 0)].astype(np.int64) for i in (3, 2, 1)]
        two = before[1] << 8 | before[2]
        begins = np.zeros(len(data), bool)
        begins[cut[~np.isin(two, _WIDE_SPACE) & ~np.isin(before[0] << 16 | two, _WIDE_SPACE)]] = True
        begins[text_start[text_start < len(data)]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        key, at, part = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED or len(self.ids) > 8 * REMEMBERED:
            self._forget()
        found = np.searchsorted(self.known, key)
        new = np.flatnonzero(self.known[np.minimum(found, len(self.known) - 1)] != key if len(self.known) else np.ones(len(key), bool))
        if len(new):
            raw = data.tobytes()
            self._learn(key[new], [raw[s:e].decode() for s, e in zip(start[at[new]].tolist(), end[at[new]].tolist(), strict=True)])
        slot = self.slot[np.searchsorted(self.known, key)][part]
        entry, _ = expand(self.first, slot)
        ends = np.append(0, np.cumsum(self.first[slot + 1] - self.first[slot]))
        return self.ids[entry], np.diff(ends[np.searchsorted(start, text_start)])


@lru_cache(maxsize=2)
def shared_encoder(definition: str) -> TextEncoder:
    """One encoder a process, so that later tasks find the parts that earlier ones have encoded."""
    return TextEncoder(definition)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Add `end_id` behind the ids of each text."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
