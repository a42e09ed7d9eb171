"""Predicts the language of texts from n-grams, with one filter for all languages.

The filter has a bit for every language in each slot. An n-gram sets its languages' bits in a few
slots; the bits that all its slots share name every language that may contain it. A text's language
is the one that contains most of its n-grams, after taking off the hits that chance explains.

A language keeps the n-grams that make up at least `MIN_RATE` of its text, so 1 / `MIN_RATE` of them
at most, and the filter's size does not depend on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.llm.words import mix, slices, text_bytes

MIN_RATE = 5e-5
#: An n-gram is no mark of a language that uses it this much less than another does.
MIN_SHARE = 0.2
SLOT_BITS, SLOTS = 20, 3
UNKNOWN = "und"

_LETTERS = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Runs of four bytes of the lower-cased texts, as numbers, and where each text's begin.

    What is neither a letter nor outside ASCII counts as a space; runs with two spaces in a row are left out.
    """
    data, edges = text_bytes(pc.utf8_lower(texts))
    clean = np.full(len(data) + len(texts), 32, np.uint32)  # a space behind each text
    place = np.arange(len(data)) + np.repeat(np.arange(len(texts)), np.diff(edges))
    clean[place] = np.where(_LETTERS[data], data, 32)
    if len(clean) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    runs = clean[:-3] << np.uint32(24) | clean[1:-2] << np.uint32(16) | clean[2:-1] << np.uint32(8) | clean[3:]
    space = clean == 32
    double = space[1:] & space[:-1]
    keep = ~(double[:-2] | double[1:-1] | double[2:])
    last = edges[1:] + np.arange(len(texts))  # the space behind each text
    for back in range(3):
        inner = last[:-1] - back
        keep[inner[(inner >= 0) & (inner < len(keep))]] = False
    starts = np.append(0, np.cumsum(keep))[np.minimum(np.append(0, last + 1), len(keep))]
    return runs[keep], starts


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]
    slots: np.ndarray  # a row of bytes for each slot, a bit for each language
    chance: np.ndarray  # that a foreign n-gram seems to be of the language

    @staticmethod
    def places(runs: np.ndarray) -> list[np.ndarray]:
        spread = mix(runs.astype(np.uint64) + np.uint64(1))
        return [(spread >> np.uint64(SLOT_BITS * i) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for i in range(SLOTS)]

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Corrected share of each text's n-grams (rows) that each language (columns) contains."""
        runs, starts = grams(texts)
        first, *more = self.places(runs)
        sizes, out = np.maximum(np.diff(starts), 1), np.zeros((len(texts), len(self.languages)))
        for group in range(self.slots.shape[1]):
            bits = self.slots[first, group]
            for place in more:
                bits = bits & self.slots[place, group]
            for i in range(8 * group, min(8 * group + 8, len(self.languages))):
                total = np.append(0, np.cumsum(bits >> (i - 8 * group) & 1, dtype=np.int64))
                out[:, i] = (total[starts[1:]] - total[starts[:-1]]) / sizes
        return np.clip((out - self.chance) / (1 - self.chance), 0, 1)


def build_filter(languages: list[str], language: np.ndarray, runs: np.ndarray) -> LanguageFilter:
    """Filter for n-grams `runs`, each of the language with that number."""
    slots = np.zeros((1 << SLOT_BITS, -(-len(languages) // 8) or 1), np.uint8)
    for place in LanguageFilter.places(runs):
        np.bitwise_or.at(slots, (place, language // 8), (1 << (language % 8)).astype(np.uint8))
    full = np.array([(slots[:, i // 8] >> (i % 8) & 1).mean() for i in range(len(languages))])
    return LanguageFilter(languages, slots, np.minimum(full**SLOTS, 0.999))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of each language in a task, merged whenever many have gathered."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        runs, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(runs, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(runs[order]) != 0)) if len(runs) else np.zeros(0, np.int64)
        return runs[order][first], np.add.reduceat(counts[order], first) if len(runs) else counts

    for batch in batches:
        for rows in slices(batch, "text"):
            for lang in rows.column("lang").unique().to_pylist():
                own = rows.column("text").filter(pc.equal(rows.column("lang"), lang))
                runs = np.sort(grams(own)[0])
                first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])) if len(runs) else np.zeros(0, np.int64)
                parts = held.setdefault(lang, [])
                parts.append((runs[first], np.diff(np.append(first, len(runs)))))
                if len(parts) > 16:
                    held[lang] = [merged(parts)]
    for lang, parts in held.items():
        runs, counts = merged(parts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs.astype(np.int64)), pa.array(counts)], names=["lang", "gram", "count"])


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilter:
    """Learn from all rows with a text and a language."""
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(_count_grams, "lang string, gram long, count long").groupBy("gram", "lang").agg(F.sum("count").alias("count"))
    totals = {r["lang"]: r["total"] for r in counts.groupBy("lang").agg(F.sum("count").alias("total")).collect()}
    languages = sorted(totals)
    known = docs.sparkSession.createDataFrame([(x, i, totals[x]) for i, x in enumerate(languages)], "lang string, number int, total long")
    rates = counts.join(F.broadcast(known), "lang").withColumn("rate", F.col("count") / F.col("total")).filter(F.col("rate") >= MIN_RATE)
    marks = rates.withColumn("top", F.max("rate").over(Window.partitionBy("gram"))).filter(F.col("rate") >= MIN_SHARE * F.col("top"))
    found = marks.select("number", "gram").toArrow()
    return build_filter(languages, found["number"].to_numpy().astype(np.int64), found["gram"].to_numpy().astype(np.uint32))


def _predict(batches: Iterator[pa.RecordBatch], languages: Broadcast) -> Iterator[pa.RecordBatch]:
    model = languages.value
    ascii_letter = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
    for batch in batches:
        for rows in slices(batch, "text"):
            texts = rows.column("text").fill_null("")
            data, edges = text_bytes(texts)
            total = np.append(0, np.cumsum(ascii_letter[data], dtype=np.int64))
            letters = total[edges[1:]] > total[edges[:-1]]
            for i in np.flatnonzero(~letters & (np.diff(edges) > 0)):
                letters[i] = any(map(str.isalpha, texts[i].as_py()))
            shares = model.shares(texts) if model.languages else np.zeros((len(texts), 1))
            best = np.argmax(shares, axis=1)
            known = letters & bool(model.languages)
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            score = np.where(known, shares[np.arange(len(best)), best], 0.0)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(names, pa.string()), pa.array(score)], names=["id", "lang_pred", "score"])


def predict_languages(docs: DataFrame, languages: LanguageFilter, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: its id, `lang_pred`, and as `score` the share of its n-grams that this language contains.

    A text without a letter, a null one, or any text when nothing was learned is `und` with score 0.
    Of equal shares, the first language by name wins.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(languages)
    out = rows.mapInArrow(lambda b: _predict(b, model), f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return out.withColumnRenamed("id", doc_id)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the others, `held_out`, show how well it works."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = predict_languages(docs, learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
