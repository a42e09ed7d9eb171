"""Wavelet matrices and token shards: exact round trips."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lunacohort.llm import token_shards
from lunacohort.llm.token_ids import tokenizer_json
from lunacohort.llm.wavelet import WaveletMatrix, build


@pytest.mark.parametrize("ids", [[], [7], [3] * 20, list(range(9)), np.random.default_rng(1).zipf(1.3, 200_000) % 50_000])
def test_matrix_answers_as_the_plain_sequence(ids):
    ids = np.array(ids, np.uint32)
    matrix = WaveletMatrix(build(ids))
    assert matrix.ids().tolist() == ids.tolist() and len(matrix) == len(ids)
    pick = np.random.default_rng(2)
    for _ in range(60 if len(ids) else 0):
        place, start, end = pick.integers(len(ids)), *sorted(pick.integers(len(ids) + 1, size=2))
        token = int(ids[place])
        assert matrix[int(place)] == token
        assert matrix.count(token, int(start), int(end)) == (ids[start:end] == token).sum()
        k = int(pick.integers((ids == token).sum()))
        assert matrix.find(token, k) == np.flatnonzero(ids == token)[k]
    assert matrix.count(99_999) == 0
    with pytest.raises(IndexError):
        matrix.find(99_999, 0)


def test_shards_hold_all_texts_in_order(spark, tmp_path):
    definition = tokenizer_json("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    texts = {9: "b!", 1: None, 4: "", 2: "The  end <|endoftext|>", 30: "long " * 20_000, 7: "b!", 5: "é"}
    frame = spark.createDataFrame([(k, "x", v) for k, v in texts.items()], "doc_id long, part string, text string")
    path = str(tmp_path / "shards")
    token_shards.write_token_shards(frame, path, definition, 0, shard_tokens=5)
    start = 0
    for row in token_shards.token_index(spark, path).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts.pop(row["doc_id"]) or "", add_special_tokens=False).ids, 0]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not texts


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    token_shards.write_token_shards(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_json("byte_bpe_50k.json"), 0)
    assert token_shards.token_index(spark, path).count() == 0
