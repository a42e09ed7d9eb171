"""Repeated passages against a plain search."""

import hashlib
import random
import re

from lunacohort.llm import repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, size=13):
    earliest = {}
    for doc, text in docs:
        w = WORD.findall(text or "")
        for i in range(len(w) - size + 1):
            key = tuple(w[i : i + size])
            earliest[key] = min(doc, earliest.get(key, doc))
    out = {}
    for doc, text in docs:
        w = WORD.findall(text or "")
        gone = {i + k for i in range(len(w) - size + 1) if earliest[tuple(w[i : i + size])] < doc for k in range(size)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[doc] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def found(cut):
    rows = cut.select("row.doc_id", "kept_text", "n_words", "n_removed").collect()
    return {r["doc_id"]: (r["n_words"], r["n_removed"], hashlib.sha256(" ".join(WORD.findall(r["kept_text"] or "")).encode()).hexdigest()) for r in rows}


def test_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        rows = repeated_passages.document_repeats(spark, folder).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows} == expected(docs)


def test_every_alignment_and_odd_rows(spark):
    pick = random.Random(1)
    some = lambda n: " ".join(str(pick.randrange(10**6)) for _ in range(n))
    passages = [some(n) for n in (12, 13, 14, 20)]
    docs = [(i, f"{some(pick.randrange(16))}\n {pick.choice(passages)}\t{some(pick.randrange(16))} ") for i in range(150)]
    docs += [(-5, passages[3]), (200, None), (201, ""), (202, " \n"), (203, "é " * 40), (204, "é " * 30), (205, " ".join(passages * 200))]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id int, text string, part string")
    assert found(repeated_passages.cut_repeats(frame)) == expected(docs)
    left = repeated_passages.without_repeats(frame)
    assert left.columns == frame.columns and left.count() == len(docs)
    assert repeated_passages.without_repeats(frame.limit(0)).count() == 0


def test_rows_without_an_id_or_with_the_same(spark):
    text = " ".join(map(str, range(20)))
    frame = spark.createDataFrame([(7, text), (7, text), (None, text), (None, "a " + text)], "doc_id long, text string")
    rows = repeated_passages.cut_repeats(frame).select("row.doc_id", "n_removed").collect()
    assert sorted((r["doc_id"] is None, r["n_removed"]) for r in rows) == [(False, 0), (False, 0), (True, 20), (True, 20)]
