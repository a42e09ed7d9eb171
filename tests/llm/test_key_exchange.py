"""Tasks stay small however much text there is, with the same results."""

from lunacohort.llm import key_exchange, near_duplicates, repeated_passages


def test_buckets_follow_the_text(spark, monkeypatch):
    texts = [" ".join(f"w{d // 2}x{i}" for i in range(60)) for d in range(20)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    size = sum(map(len, texts))

    def results():
        groups, cut = near_duplicates.group_near_duplicates(frame), repeated_passages.cut_repeats(frame)
        return sorted(groups.select("row.doc_id", "component_id").collect()), sorted(cut.select("row.doc_id", "kept_text").collect())

    want = results()
    assert want[0] == [(d, d // 2 * 2) for d in range(20)]
    monkeypatch.setattr(key_exchange, "BUCKET_BYTES", 200)
    sent, blocks = [], key_exchange.parts_and_buckets
    monkeypatch.setattr(key_exchange, "parts_and_buckets", lambda *a: sent.append(blocks(*a)) or sent[-1])
    assert results() == want
    assert sent == [(key_exchange.partitions(spark), -(-size // 200))] * 2
