"""Shards near equal in bytes, equal texts together, slots without gaps."""

import zlib
from collections import defaultdict

from fillflow.llm.shard_packing import longest_first, numbered, pack

SCHEMA = "doc_id long, text string, shard string"


def test_largest_items_go_first_to_the_emptiest_shard():
    assert longest_first([3, 9, 4, 5], 2) == [0, 0, 1, 1]
    sizes = [7 * k % 200 for k in range(300)]
    placed, loads = longest_first(sizes, 7), [0] * 7
    for item in sorted(range(300), key=lambda i: -sizes[i]):
        assert loads[placed[item]] == min(loads)
        loads[placed[item]] += sizes[item]


def test_rows_are_packed_whole(spark):
    texts = [None, "", "é" * 50, "one text with many copies"] + [f"text {i % 90} " * (i % 13 + 1) for i in range(600)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(700 + i, texts[3], "") for i in range(200)]
    got = pack(spark.createDataFrame(rows, SCHEMA), 5).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    text_of, shard_of, slots, loads = dict((r[0], r[1] or "") for r in rows), {}, defaultdict(list), defaultdict(int)
    for r in got:
        text = text_of[r.doc_id]
        assert (r.size, r.text_crc32) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        assert shard_of.setdefault(text, r.shard) == r.shard
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(loads) == set(range(5)) and max(loads.values()) < 1.05 * min(loads.values())


def test_numbers_run_on_from_chunk_to_chunk(spark):
    rows = spark.range(1000).selectExpr("id % 3 as part", "id")
    got = numbered(rows, "part", ["id"], chunk_rows=50).groupBy("part").agg({"slot": "max", "id": "count"}).collect()
    assert all(r["max(slot)"] == r["count(id)"] - 1 for r in got)


def test_no_rows(spark):
    assert pack(spark.createDataFrame([], SCHEMA), 3).count() == 0
