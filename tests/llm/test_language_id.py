"""Languages of held-out documents, and what the filter says about single n-grams."""

import numpy as np
import pyarrow as pa

from lunacohort.llm import language_id


def test_held_out_documents(spark, sf001):
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = language_id.document_languages(spark, sf001).collect()
    assert {r["doc_id"] for r in rows} == set(lang) and all(0 <= r["score"] <= 1 for r in rows)
    unseen = [r["lang_pred"] == lang[r["doc_id"]] for r in rows if r["held_out"]]
    assert len(unseen) > 100 and np.mean(unseen) > 0.98


def test_grams_match_a_plain_loop():
    texts = ["Ab, cd", None, "", "x", "É  1a", "abc"]
    runs, starts = language_id.grams(pa.array(texts))
    for i, text in enumerate(texts):
        clean = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in (text or "").lower().encode()) + b" "
        expected = [clean[k : k + 4] for k in range(len(clean) - 3) if b"  " not in clean[k : k + 4]]
        assert [int(r).to_bytes(4, "big") for r in runs[starts[i] : starts[i + 1]]] == expected, text


def test_filter_names_all_languages_of_a_gram():
    runs = np.arange(5000, dtype=np.uint32)
    names = [f"l{i}" for i in range(11)]
    found = language_id.build_filter(names, (runs % 11).astype(np.int64), runs)
    place = found.places(runs)
    bits = found.slots[place[0]] & found.slots[place[1]] & found.slots[place[2]]
    member = bits[:, np.arange(11) // 8] >> (np.arange(11) % 8) & 1
    assert member[np.arange(5000), runs % 11].all() and member.mean() < 1.05 / 11


def test_odd_rows(spark):
    texts = [None, "", "123 !", "—", "the cat", "die Katze", "é"]
    frame = spark.createDataFrame([(i, t, "en" if i == 4 else "de" if i == 5 else None, "x") for i, t in enumerate(texts)], "doc_id int, text string, lang string, score string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_languages(frame, language_id.learn_languages(frame)).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "und", 4: "en", 5: "de", 6: "de"}
    none = language_id.learn_languages(frame.limit(0))
    assert {r["lang_pred"] for r in language_id.predict_languages(frame, none).collect()} == {"und"}
