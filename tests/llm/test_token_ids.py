"""Part-wise encoding against the tokenizer on whole texts."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lunacohort.llm.token_ids import TextEncoder, tokenizer_json

ODD = [None, "", " ", "a", "  two  spaces ", "x  y", "x 　 y \n z", "it's <|endoftext|> a<|endoftext|>  b \n\n\t c", "é É ́x ÀÉ", "<|startoftext|>", "I'Ll\r\nGO", "\x1c \x1d a", "a" * 5000]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def pair(request):
    definition = tokenizer_json(request.param)
    return TextEncoder(definition), Tokenizer.from_str(definition)


def check(pair, texts):
    ids, counts = pair[0].encode(pa.array(texts, pa.string()))
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert own.tolist() == (pair[1].encode(text, add_special_tokens=False).ids if text else []), text


def test_documents_and_odd_texts(pair, sf0001):
    texts = pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist()
    check(pair, ODD + texts)
    check(pair, texts[:50] + ODD[::-1])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab 's1.\n\t  ́éÉ<|>İΣ"), max_size=12), min_size=1, max_size=5))
def test_any_text(pair, texts):
    check(pair, texts)
