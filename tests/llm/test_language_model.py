"""Word scores against plain counts; the suffix tree against a plain one, and on held-out documents."""

import math
import re
import zlib
from collections import Counter

from lunacohort.llm import key_exchange, language_model
from lunacohort.llm.suffix_tree import DEPTH

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


def check(docs, rows):
    train = Counter(t for d, text in docs.items() if zlib.crc32(str(d).encode()) % 10 for t in tokens(text))
    total = sum(train.values())
    for r in rows:
        own = tokens(docs[r["doc_id"]])
        base = sum(math.log10((train[t] + 0.1) / (total + 0.1 * (len(train) + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in train for t in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0)


def test_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = language_model.document_scores(spark, folder).collect()
        assert len(rows) == len(docs)
        check(docs, rows)
        unseen = [r for r in rows if r["held_out"]]
        assert sum(r["score"] for r in unseen) > 0.9 * sum(r["base_score"] for r in unseen)


def plain_scores(docs, train):
    """The same model with dictionaries, one text after the other."""
    own = {d: tokens(t) for d, t in docs.items()}
    count = Counter(tuple(own[d][i - n : i + 1]) for d in train for i in range(len(own[d])) for n in range(min(i, DEPTH) + 1))
    total, kinds = sum(c for k, c in count.items() if len(k) == 1), sum(len(k) == 1 for k in count)

    def chances(text, i, less, kept):
        out = [(count[text[i],] - less + 0.1) / (total - less + 0.1 * (kinds + 1))]
        for n in range(1, min(i, DEPTH) + 1):
            context = tuple(text[i - n : i])
            if kept(context):
                out.append((count[*context, text[i]] - less + out[-1]) / (count[context] - less + 1))
        return out

    gain = Counter()
    for d in train:
        for i in range(len(own[d])):
            found = chances(own[d], i, 1, lambda _: True)
            for n in range(1, len(found)):
                gain[tuple(own[d][i - n : i])] += round(1000 * math.log(found[n] / found[n - 1]))
    return {d: sum(math.log10(chances(text, i, 0, lambda c: count[c] and gain[c] >= 0)[-1]) for i in range(len(text))) for d, text in own.items()}


def test_suffix_tree_against_dictionaries(spark, odd):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    docs |= {-1: None, -2: "", -3: " A  b\n", -4: "a b a b a b c " * 300, -5: "a b", -6: "unseen"}
    frame = spark.createDataFrame([(d, t, d % 3 > 0) for d, t in docs.items()], "doc_id long, text string, train boolean")
    assert len({r["part"] for r in key_exchange.deal(frame, "doc_id", "text").collect()}) > 1
    want = plain_scores(docs, [d for d in docs if d % 3])
    for r in language_model.score_texts(frame, "train").collect():
        assert math.isclose(r["score"], want[r["row"]["doc_id"]], rel_tol=1e-6)


def test_contexts_seen_once_in_each_part(spark, monkeypatch):
    """A context that never foretells its next word is dropped, however the texts are dealt."""
    docs = {d: f"then w{d} w{d} w{d}" for d in range(40)}
    frame = spark.createDataFrame([(d, t, True) for d, t in docs.items()], "doc_id long, text string, train boolean")
    want = plain_scores(docs, docs)
    for parts in (1, 8, 64):
        monkeypatch.setattr(key_exchange, "partitions", lambda _, n=parts: n)
        for r in language_model.score_texts(frame, "train").collect():
            assert math.isclose(r["score"], want[r["row"]["doc_id"]], rel_tol=1e-9)


def test_no_training_rows(spark):
    frame = spark.createDataFrame([(1, "ab", False), (2, None, None)], "doc_id int, text string, train boolean")
    assert {r["n_known"] for r in language_model.score_texts(frame, "train").collect()} == {0}
    assert language_model.score_texts(frame.limit(0), "train").count() == 0
