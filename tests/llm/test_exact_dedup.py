"""Exact duplicates against a plain grouping in Python, and the index on its own."""

import hashlib
import re

import numpy as np

from fillflow.llm import exact_dedup
from fillflow.llm.exact_dedup import PerfectHash, build_index, deduplicate, group_new, look_up, text_digests, winners

SCHEMA = "doc_id long, text string, digest string"


def expected(rows):
    groups = {}
    for doc_id, text, _ in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(key, []).append((-len(text or ""), doc_id))
    return sorted(
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g
    )


def test_odd_texts(spark):
    texts = [None, "", " \t\n\x0b\x0c\r", "a b", "ab", "a  b", " ab", "ab ", "é é", "éé", "x" * 200_000, "AB", "ab"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    assert sorted(map(tuple, deduplicate(spark.createDataFrame(rows, SCHEMA)).collect())) == expected(rows)
    assert deduplicate(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_with_few_and_with_many_copies(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HOT_SHARE", 4)
    monkeypatch.setattr(exact_dedup, "ROWS_PER_SHARD", 7)
    rows = [(i, f"text {i % 40 if i % 3 else 0}", "") for i in range(300)]
    assert sorted(map(tuple, deduplicate(spark.createDataFrame(rows, SCHEMA)).collect())) == expected(rows)


def test_hash_function_is_perfect_and_minimal():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    slots = PerfectHash.build(b"".join(digests)).slots(b"".join(digests))
    assert sorted(slots) == list(range(5000))
    assert len(PerfectHash.build(b"").slots(b"")) == 0


def test_new_texts_are_grouped_apart_from_the_history(spark):
    old = text_digests(spark.createDataFrame([(1, "seen", ""), (2, "also seen", "")], SCHEMA))
    new = text_digests(spark.createDataFrame([(7, "se en", ""), (8, "new", ""), (9, "n ew", "")], SCHEMA))
    found = look_up(new, build_index(winners(old), 3), 3)
    assert {(r.doc_id, r.keep_id) for r in found.collect()} == {(7, 1), (8, None), (9, None)}
    fresh = group_new(found.where("keep_id is null").drop("keep_id", "group_size"))
    assert {(r.doc_id, r.keep_id, r.group_size) for r in fresh.collect()} == {(8, 9, 2), (9, 9, 2)}


def test_digests_outside_the_index_are_not_found():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(100)]
    shard = exact_dedup.Shard(*exact_dedup.Shard.columns(digests[:50], list(range(50)), [2] * 50))
    keep, _ = shard.look_up(digests)
    assert keep == [*range(50), *[None] * 50]
    assert np.all(np.array(shard.keep_ids) >= 0)
