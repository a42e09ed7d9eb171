"""Quality filter whose rules are learned from labelled documents and can be read.

Sequential covering: a rule is a conjunction of thresholds on text statistics. It grows, condition by
condition, on two thirds of the labelled rows, and is pruned on the others; then the rows that it
covers are set aside and the next rule is grown. The list becomes one conditional expression, in
order, that Spark evaluates. Rules name bad documents, and a rule that is not reliable on the rows
it was not grown on ends the list, so that clean documents stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.llm.text_statistics import with_text_counts

#: Labelled rows that the rules are learned from, at most; chosen by a hash of the id.
LABELLED_ROWS = 100_000
#: Share of bad documents that a rule must reach among the rows it covers.
PRECISION = 0.95
MIN_COVERED = 5
MAX_RULES, MAX_CONDITIONS, CANDIDATES = 16, 4, 40

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

#: Statistics that rules may test, each a ratio that is comparable between short and long texts.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"), "dup_lines_per_word": ("n_dup_lines", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"), "upper_share": ("n_upper", "word_chars"), "digit_share": ("n_digits", "word_chars"), "stops_per_word": ("n_stops", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool  # greater than the limit, else at most the limit
    limit: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.name] > self.limit) == self.above

    def column(self) -> Column:
        value = ratio(self.name)
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def ratio(name: str) -> Column:
    top, bottom = RATIOS[name]
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


def covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    covered = np.ones(n, bool)
    for condition in rule:
        covered &= condition.holds(table)
    return covered


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Add the condition with the greatest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS and not bad[rows].all():
        now = np.log2(bad[rows].mean())
        best, gain = None, 1e-9
        for name, values in table.items():
            own = values[rows]
            for limit in np.unique(np.quantile(own, np.linspace(0, 1, CANDIDATES + 1)[1:-1])):
                over = own > limit
                for above, mask in ((True, over), (False, ~over)):
                    hits = int(bad[rows][mask].sum())
                    if hits and (value := hits * (np.log2(hits / mask.sum()) - now)) > gain:
                        best, gain = Condition(name, above, float(limit)), value
        if best is None:
            break
        rule.append(best)
        rows = rows[best.holds({best.name: table[best.name][rows]})]
    return tuple(rule)


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Drop last conditions where bad rows then outweigh good ones by at least as much."""
    def worth(part: Rule) -> float:
        covered = bad[rows][covers(part, {k: v[rows] for k, v in table.items()}, len(rows))]
        return (2 * covered.sum() - len(covered)) / max(len(covered), 1)

    return max((rule[:i] for i in range(len(rule), 0, -1)), key=worth) if rule else rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Ordered rules that cover bad rows. Row order decides which rows grow rules and which prune them."""
    n, rules = len(bad), []
    left, growing = np.ones(n, bool), np.arange(n) % 3 != 0
    while len(rules) < MAX_RULES and bad[left & growing].any():
        rule = _grow(table, bad, np.flatnonzero(left & growing))
        rule = _prune(rule, table, bad, np.flatnonzero(left & ~growing))
        covered = covers(rule, table, n) & left
        held = covered & ~growing
        if not rule or covered.sum() < MIN_COVERED or bad[covered].mean() < PRECISION or not held.any() or bad[held].mean() < PRECISION:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def rules_from_labels(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality", limit: int = LABELLED_ROWS) -> list[Rule]:
    """Learn from the documents that `labels` calls good (1) or bad (0). Other labels and documents without text are left out."""
    known = labels.filter(F.col(quality).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.min(quality).alias("quality"))
    counts = with_text_counts(docs.filter(F.col(text).isNotNull()), text, [doc_id]).withColumnRenamed(doc_id, "id")
    sample = (counts.join(known, "id").select("id", "quality", *(ratio(k).alias(k) for k in RATIOS))
              .orderBy(F.xxhash64("id"), "id", *RATIOS).limit(limit).toArrow())
    return learn_rules({k: sample[k].to_numpy() for k in RATIOS}, sample["quality"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that covers a row, from 1; 0 if none does."""
    out = F.lit(0)
    for i, rule in reversed(list(enumerate(rules, 1))):
        condition = rule[0].column()
        for more in rule[1:]:
            condition &= more.column()
        out = F.when(condition, i).otherwise(out)
    return out


def too_short_or_repetitive() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, rules: list[Rule], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns `keep` of `docs` with the text counts, `base_failed`, the number of the `rule` that applies, and `kept`.

    A null or empty text has no words and fails the base rule. Repeated rows get the same verdict.
    """
    out = with_text_counts(docs, text, keep).withColumn("base_failed", too_short_or_repetitive()).withColumn("rule", verdict(rules))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns."""
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text"))
    return judge(row, rules_from_labels(docs, labels), keep=["row"]).filter("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training, with the statistics that decide."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    judged = judge(docs, rules_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
