"""Text counts against plain Python, and learned rules on labelled documents."""

import re
import zlib

from lunacohort.llm import quality_rules
from lunacohort.llm.text_statistics import COUNTS, with_text_counts

ODD = [None, "", " \n\t", "a b c a b c d", "x\nx\n \n \nx y\nx", "É é # <|>\r\né", "a a a a", "no " * 30_000, "one two three\none two three\n"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    hit = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)]


def test_counts(spark, sf0001):
    texts = ODD + [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    frame = spark.createDataFrame(list(enumerate(texts)), "n_words long, text string").withColumnRenamed("n_words", "id").selectExpr("id", "text", "'x' n_upper")
    for row in with_text_counts(frame).collect():
        assert [row[c] for c in COUNTS[:5]] == plain(texts[row["id"]]), texts[row["id"]]
    assert with_text_counts(frame.limit(0)).count() == 0


def test_rules_hold_on_documents_they_have_not_seen(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    seen = labels.filter("crc32(cast(doc_id as string)) % 3 != 0")
    rules = quality_rules.rules_from_labels(docs, seen)
    assert rules
    judged = quality_rules.judge(docs, rules, keep=["doc_id"]).filter("not base_failed").join(labels, "doc_id").collect()
    unseen = [r for r in judged if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0]
    good, bad = ([r["kept"] for r in unseen if r["quality"] == q] for q in (1, 0))
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.3 * len(bad)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] * 2, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(0, None), (3, 1), (3, 0), (4, 7), (99, 0)], "doc_id long, quality int")
    assert quality_rules.good_documents(docs, labels).columns == docs.columns
    assert quality_rules.good_documents(docs.limit(0), labels.limit(0)).count() == 0
    assert quality_rules.judge(docs, []).count() == 2 * len(ODD)
