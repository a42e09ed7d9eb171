"""Statistics of whole texts that tell prose from boilerplate, lists and noise."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunacohort.llm.words import WHITE_SPACE, mix, slices, span_hashes, spans, split_words, windows

#: Characters that prose rarely holds.
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_stops"]


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CLASSES = {
    "n_symbols": _members(SYMBOLS), "n_upper": _members(bytes(range(65, 91))), "n_digits": _members(bytes(range(48, 58))), "n_stops": _members(b".!?"),
    "word_chars": np.array([b & 0xC0 != 0x80 and b not in WHITE_SPACE for b in range(256)]),
}


def _repeated(owner: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: whether its text has it twice or more, and whether it came before."""
    key = mix(key + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    twice, earlier = np.zeros(len(key), bool), np.zeros(len(key), bool)
    twice[order], earlier[order] = same[:-1] | same[1:], same[:-1]
    return twice, earlier


def count_text(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in `COUNTS` for each text; all are 0 for a null or empty one."""
    words = split_words(texts)
    n, data, edges = len(texts), words.data, words.text_start
    out = {"n_words": words.counts}
    for name, members in _CLASSES.items():
        total = np.append(0, np.cumsum(members[data], dtype=np.int32))
        out[name] = (total[edges[1:]] - total[edges[:-1]]).astype(np.int64)
    start, end = spans(data, edges, b"\n")
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    line_text = np.searchsorted(edges, start, "right") - 1
    out["n_dup_lines"] = np.bincount(line_text[_repeated(line_text, span_hashes(data, start, end))[1]], minlength=n)
    owner = words.text_of_word()
    at, key = windows(words, 3)
    at = at[_repeated(owner[at], key)[0]]
    covered = np.zeros(len(owner), bool)
    for i in range(3):
        covered[at + i] = True
    out["n_repeat_words"] = np.bincount(owner[covered], minlength=n)
    return {k: out[k] for k in COUNTS}


def _count(batches: Iterator[pa.RecordBatch], text: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, text):
            columns = dict(zip(rows.schema.names, rows.columns, strict=True)) | {k: pa.array(v, pa.int64()) for k, v in count_text(rows.column(text)).items()}
            yield pa.RecordBatch.from_arrays([columns[k] for k in names], names=names)


def with_text_counts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` of `docs` (all by default) and the counts of `text`, which replace columns of the same names."""
    kept = [c for c in (docs.columns if keep is None else keep) if c not in COUNTS]
    schema = docs.select(*kept, *(F.lit(0).cast("long").alias(c) for c in COUNTS)).schema
    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(lambda b: _count(b, text, [*kept, *COUNTS]), schema)
