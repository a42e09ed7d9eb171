"""Shards are balanced, keep equal texts together, and number their rows without gaps."""

import zlib
from collections import Counter, defaultdict

from lunacohort.llm import sharding


def test_schedule_is_longest_first():
    assert sharding.schedule({"a": 7, "b": 6, "c": 5, "d": 4, "e": 1}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 0}
    assert sharding.schedule({}, 3) == {}


def test_documents(spark, odd, sf001):
    for folder in (odd, sf001):
        texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = sharding.document_shards(spark, folder).collect()
        assert {r["doc_id"] for r in rows} == set(texts)
        load, slots, places = Counter(), defaultdict(list), defaultdict(set)
        for r in rows:
            raw = texts[r["doc_id"]].encode()
            assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
            load[r["shard"]] += r["size"]
            slots[r["shard"]].append(r["slot"])
            places[raw].add(r["shard"])
        assert set(load) == set(range(8)) and max(load.values()) < 1.01 * min(load.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(p) == 1 for p in places.values())


def test_hot_group_and_odd_rows(spark):
    rows = [(i, 1 if i % 3 else None, 5) for i in range(300)] + [(1000 + i, i, 1) for i in range(300)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "id long, g long, size long, shard string")
    out = sharding.assign_shards(frame, "g", "size", 4).collect()
    assert len(out) == len(rows) and len({r["shard"] for r in out if r["g"] == 1}) == 1 and len({r["shard"] for r in out if r["g"] is None}) == 1
    assert sharding.number_rows(sharding.assign_shards(frame.limit(0), "g", "size", 4), "shard", "id").count() == 0


def test_many_shards_are_all_filled(spark):
    frame = spark.range(60_000).selectExpr("id", "xxhash64(id) as g", "1 + id % 3 as size")
    loads = [r[0] for r in sharding.assign_shards(frame, "g", "size", 1000).groupBy("shard").agg({"size": "sum"}).select("sum(size)").collect()]
    assert len(loads) == 1000 and max(loads) <= 1.05 * min(loads)
