"""Divergence of sources against counting with dictionaries."""

import random
import re
from collections import Counter, defaultdict

from lunacohort.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(0x41, 0x5B)}


def expected(docs, least=30, top=50):
    """Rows of (lang, source, part, item, value, rank) for documents of (text, lang, source)."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= least]
        sources = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(usual[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def found(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()]
        assert found(source_divergence.divergent_sources(spark, folder)) == expected(docs)


def test_terms_of_all_lengths_and_odd_rows(spark, monkeypatch):
    pick = random.Random(5)
    terms = ["".join(pick.choices("abAé語", k=n)) for n in [*range(1, 20), 31, 32, 33, 64, 65, 200] for _ in range(2)]
    docs = [(pick.choice(" 1\n-[`").join(pick.choices(terms, k=pick.randrange(30))), pick.choice(["x", None, ""]), pick.choice("pqr")) for _ in range(150)]
    docs += [(None, "x", "none"), ("", "lonely", None), ("word", "lonely", "b"), docs[0], docs[0]]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, n int")
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", 20)
    assert found(source_divergence.source_divergence(frame, least_documents=3, top=4)) == expected(docs, 3, 4)
    assert source_divergence.source_divergence(frame.limit(0)).count() == 0
