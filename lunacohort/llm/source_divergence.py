"""Shows how the sources of a language differ in their words, to find sources that need a closer look.

Counting is the whole cost, so it avoids strings. Terms of up to 8 bytes become one 64-bit number and
terms of up to 16 bytes two; they are radix-sorted 16 bits at a time and counted by the length of
their runs. Longer terms are rare and are sorted as bytes, in buckets of similar length. A task sends
one row for each term and source of a stretch of text, and Spark adds them up. The counts are stored
once; everything after them works on that small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.llm.words import expand, slices, spans, text_bytes
from lunacohort.session import fresh_path

#: All of ASCII but letters.
NOT_LETTERS = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Text that is counted at once.
COUNT_BYTES = 8 << 20
#: Stored counts of a language that one task compares, and cells of its table at a time.
BLOCK_ROWS, TABLE_CELLS = 1 << 16, 1 << 22
#: Added to every count, and the scale of shares.
PRIOR, SCALE = 5, 1_000_000_000


def _radix_order(order: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """`order`, sorted by 64-bit words of which the last matters least; equal entries keep their order."""
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word[order] >> np.uint64(shift)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit, kind="stable")]  # a radix sort, for 16 bits
    return order


def _sorted_terms(data: np.ndarray, start: np.ndarray, end: np.ndarray, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bucket of similar length, its terms sorted and, but for the first, whether each differs from the one before."""
    size = end - start
    padded = np.append(data, np.zeros(16, np.uint8))
    eight = np.ndarray(len(data) + 9, ">u8", padded, strides=(1,))

    def word(at: np.ndarray, length: np.ndarray) -> np.ndarray:
        unused = (8 * (8 - np.minimum(length, 8))).astype(np.uint64)
        return eight[at].astype(np.uint64) >> unused << unused

    for least, most in ((1, 8), (9, 16)):
        chosen = order[(size[order] >= least) & (size[order] <= most)]
        if len(chosen):
            words = [word(start[chosen] + i, size[chosen] - i) for i in range(0, most, 8)]
            place = _radix_order(np.arange(len(chosen)), words)
            yield chosen[place], np.any([np.diff(w[place]) != 0 for w in words], axis=0)
    longer = order[size[order] > 16]
    width = 16
    while len(longer):
        width *= 2
        chosen, longer = longer[size[longer] <= width], longer[size[longer] > width]
        if len(chosen):
            table = np.zeros((len(chosen), width), np.uint8)
            source, row = expand(np.append(0, np.cumsum(size[chosen])), np.arange(len(chosen)))
            column = source - np.repeat(np.cumsum(size[chosen]) - size[chosen], size[chosen])
            table[row, column] = data[start[chosen][row] + column]
            terms = table.view(f"S{width}").ravel()
            place = np.argsort(terms, kind="stable")
            yield chosen[place], terms[place][1:] != terms[place][:-1]


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    ends = np.append(0, np.cumsum(end - start))
    source = np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data[source].tobytes())])


def count_terms(texts: pa.Array, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of texts that belong to numbered groups: term, group, occurrences and texts, each pair of term and group once."""
    data, text_start = text_bytes(texts)
    data = np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(32), data)
    start, end = spans(data, text_start, NOT_LETTERS)
    text = np.searchsorted(text_start, start, "right") - 1
    found = [(np.zeros(0, np.int64),) * 3]
    for terms, new in _sorted_terms(data, start, end, np.argsort(group[text], kind="stable")):
        other = np.append(True, new | (np.diff(group[text[terms]]) != 0))
        first = np.flatnonzero(other)
        fresh = other | np.append(True, np.diff(text[terms]) != 0)
        found.append((terms[first], np.diff(np.append(first, len(terms))), np.add.reduceat(fresh.astype(np.int64), first)))
    terms, count, documents = (np.concatenate(x) for x in zip(*found, strict=True))
    return _strings(data, start[terms], end[terms]), group[text[terms]], count, documents


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["language", "source", "term", "n", "documents"]
    for batch in batches:
        for rows in slices(batch, "text", COUNT_BYTES):
            pairs = pa.table([rows.column("language"), rows.column("source"), pa.array(np.arange(rows.num_rows))], names=["language", "source", "row"])
            groups = pairs.group_by(["language", "source"], use_threads=False).aggregate([("row", "list")]).combine_chunks()
            lists = groups["row_list"].combine_chunks()
            group = np.empty(rows.num_rows, np.int64)
            group[lists.flatten().to_numpy()] = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            term, which, count, documents = count_terms(rows.column("text"), group)
            language, source = (groups[c].combine_chunks() for c in names[:2])
            none = np.zeros(len(lists), np.int64)
            # One row without a term keeps groups that have none.
            yield pa.RecordBatch.from_arrays([language, source, pa.nulls(len(lists), pa.string()), pa.array(none), pa.array(none)], names=names)
            yield pa.RecordBatch.from_arrays([language.take(pa.array(which)), source.take(pa.array(which)), term, pa.array(count), pa.array(documents)], names=names)


def _distances(groups: pa.Table, rows: pa.Table) -> pa.Table:
    """Sum of differences between all sources of one language, over the terms of one block."""
    names, empty = groups["source"].to_pylist(), groups["share"].to_numpy()
    place = {name: i for i, name in enumerate(names)}
    total = np.zeros((len(names), len(names)), np.int64)
    if rows.num_rows:
        source = np.array([place[s] for s in rows["of_source"].to_pylist()])
        term = pc.dictionary_encode(rows["term"].combine_chunks()).indices.to_numpy()
        share, order = rows["share"].to_numpy(), np.argsort(term, kind="stable")
        step = max(1, TABLE_CELLS // len(names))
        for first in range(0, int(term.max()) + 1, step):
            width = min(step, int(term.max()) + 1 - first)
            part = order[np.searchsorted(term[order], first) : np.searchsorted(term[order], first + width)]
            table = np.repeat(empty[:, None], width, axis=1)
            table[source[part], term[part] - first] = share[part]
            for i in range(len(names) - 1):
                total[i, i + 1 :] += np.abs(table[i + 1 :] - table[i]).sum(axis=1)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    language = groups["language"][0].as_py() if len(names) else None
    total += total.T
    own = pa.array(names, pa.string())
    return pa.table({"language": pa.array([language] * len(a), pa.string()), "source": own.take(pa.array(a)), "item": own.take(pa.array(b)), "value": pa.array(total[a, b])})


def _share(count: str, total: str) -> F.Column:
    """One more than the rounded-down share of a count among `vocabulary` terms; exact at any size."""
    return F.expr(f"1 + cast({SCALE} as decimal(10, 0)) * ({count} + {PRIOR}) div ({total} + {PRIOR} * vocabulary)")


def source_divergence(docs: DataFrame, language: str = "lang", source: str = "source", text: str = "text", least_documents: int = 30, top: int = 50) -> DataFrame:
    """How far apart the sources of each language are, and which terms mark each source.

    Terms are runs of letters, A-Z in lower case. A language's vocabulary is the terms that at least
    `least_documents` of its rows hold. A term's share in a source is 1 + floor(10^9 (n + 5) / (N + 5 V)),
    with V terms in the vocabulary, N of their occurrences in the source and n of the term's own.
    Returns `language`, `source`, `part`, `item`, `value` and `rank`: part 'pair' gives the summed
    difference of shares to every other source of the language, part 'term' the `top` terms by how much
    their share exceeds that in the whole language. A null text, language or source counts as an empty
    one; repeated rows count as often as they come; an empty table gives no rows. Texts are read whole.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((language, "language"), (source, "source"), (text, "text"))))
    counted = rows.mapInArrow(_count, "language string, source string, term string, n long, documents long")
    counts = counted.groupBy("language", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    of_term = Window.partitionBy("language", "term")
    kept = counts.select("language", "source", "term", "n", F.sum("n").over(of_term).alias("n_language"), F.sum("documents").over(of_term).alias("documents"))
    kept = kept.where(F.col("term").isNull() | (F.col("documents") >= least_documents)).drop("documents")
    path = fresh_path(docs.sparkSession, "term_counts")
    kept.write.parquet(path)
    kept = docs.sparkSession.read.schema(kept.schema).parquet(path)

    terms = kept.where("term is not null")
    sizes = kept.groupBy("language").agg(F.count_distinct("term").alias("vocabulary"), F.sum("n").alias("total_language"))
    groups = kept.groupBy("language", "source").agg(F.sum("n").alias("total")).join(sizes, "language")
    shares = terms.join(groups, ["language", "source"]).select("language", "source", "term", _share("n", "total").alias("share"), _share("n_language", "total_language").alias("usual"))

    blocks = 1 + terms.count() // BLOCK_ROWS
    absent = groups.select("language", "source", F.when(F.col("vocabulary") > 0, _share("0", "total")).otherwise(0).alias("share"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    present = shares.select(F.col("language").alias("of_language"), F.col("source").alias("of_source"), "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("of_block"))
    apart = absent.groupBy("language", "block").cogroup(present.groupBy("of_language", "of_block")).applyInArrow(_distances, "language string, source string, item string, value long")
    pairs = apart.groupBy("language", "source", "item").agg(F.sum("value").alias("value"))

    best = Window.partitionBy("language", "source").orderBy(F.desc("value"), "item")
    marks = shares.where("share > usual").select("language", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    parts = [(pairs.withColumn("rank", F.row_number().over(best)), "pair"), (marks.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top), "term")]
    found = [p.select("language", "source", F.lit(name).alias("part"), "item", "value", "rank") for p, name in parts]
    return found[0].unionByName(found[1])


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("language", "lang")
