"""The stages in a row: columns stay, bad rows go, and clean text arrives whole."""

import corpus_pipeline


def test_stages(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        counts = [docs.count()]
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs_next = stage(spark, docs, folder)
            assert docs_next.columns == docs.columns, name
            docs = docs_next.checkpoint()
            counts.append(docs.count())
        assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[4] > 0.4 * counts[0]
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert packed.select("doc_id").distinct().count() == counts[4]


def test_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).filter("length < 1").count() == 0
