"""Token counts against a unigram tokenizer with the same vocabulary."""

import os
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from lunacohort.llm import token_counts
from lunacohort.llm.token_counts import SPACE, PieceCounter


def tokenizer(pieces):
    vocabulary = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256)), *pieces]
    found = Tokenizer(models.Unigram(vocabulary, 0, True))
    found.normalizer = normalizers.Sequence([normalizers.Prepend(SPACE), normalizers.Replace(" ", SPACE)])
    return found


def check(pieces, texts):
    counts, _ = PieceCounter(tuple(pieces)).count(pa.array(texts, pa.string()))
    exact = tokenizer(pieces)
    for text, count in zip(texts, counts.tolist(), strict=True):
        assert count == (len(exact.encode(text, add_special_tokens=False).ids) if text else 0), text


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return token_counts.piece_scores(file.read())


def test_documents_and_odd_texts(pieces, sf0001):
    odd = [None, "", " ", "  a  b ", "▁ ▁a", "a▁ b", "é\n\t\x00 𝒳 漢字", "x" * 3000, "a " * 3000]
    check(pieces, odd + pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist())


def test_memory_of_an_unbroken_text(pieces):
    """What is kept on the way doesn't grow with the text."""
    counter, text = PieceCounter(tuple(pieces)), "tokens" * 100_000
    tracemalloc.start()
    count, _ = counter.best(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count > 0 and peak < 16 * len(text)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(st.sampled_from("ab▁"), min_size=1, max_size=4), st.integers(-9, -1), min_size=1, max_size=12), st.lists(st.text(st.sampled_from("ab c▁"), max_size=9), min_size=1, max_size=4))
def test_ties_in_any_vocabulary(vocabulary, texts):
    check([(p, float(s)) for p, s in vocabulary.items()], texts)


def test_tables(spark, pieces):
    frame = spark.createDataFrame([(1, None, 0), (1, "a b", 0), (1, "a b", 0)], "doc_id int, text string, score int")
    assert [r["n_tokens"] for r in token_counts.count_tokens(frame, pieces).orderBy("n_tokens").collect()] == [0, 2, 2]
    assert token_counts.count_tokens(frame.limit(0), pieces).count() == 0
