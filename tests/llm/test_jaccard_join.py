"""Near-duplicate groups against all pairs compared in Python."""

import random

import numpy as np
import pytest

from fillflow.llm import jaccard_join
from fillflow.llm.jaccard_join import near_duplicates

SCHEMA = "doc_id long, text string, component string"


def expected(rows, words, percent):
    sets, group = {}, {}
    for i, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        group[i] = i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def documents():
    r = random.Random(5)
    word = lambda: f"w{r.randrange(3000)}"
    passage = [word() for _ in range(40)]
    rows = [(0, None, ""), (1, "", ""), (2, " \n", ""), (3, "One two", ""), (4, "one  TWO", ""), (5, "two one", "")]
    base = [word() for _ in range(100)]
    for _ in range(60):
        # A long chain: each text differs a little from the one before it.
        base = list(base)
        base[r.randrange(100)] = word()
        rows.append((len(rows), " ".join(base), ""))
    for n in range(50):
        own = [word() for _ in range(r.randrange(1, 60))]
        rows.append((len(rows), " ".join(own[: n % 7] + passage + own), ""))
    rows.append((len(rows), "same " * 5000, ""))
    rows.append((len(rows), "same " * 70, ""))
    return rows


@pytest.mark.parametrize("words, percent, block", [(4, 85, 4096), (5, 80, 8)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block)
    rows = documents()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, words, percent)


def test_a_column_may_fill_several_arrow_batches(spark):
    rows = documents()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, 5, 80)


@pytest.mark.parametrize("n, m", [(0, 3), (40, 40), (900, 1100), (300, 20_000)])
def test_bitmaps_never_differ_in_more_bits_than_the_sets(n, m):
    r = np.random.default_rng(n)
    values = r.integers(0, 2**64, n + m, dtype=np.uint64)
    left, right = np.unique(values[: n + m // 2]), np.unique(values[n:])
    apart = jaccard_join._bits_apart(jaccard_join._parities(left), jaccard_join._parities(right))
    assert apart <= len(np.setxor1d(left, right))
    assert jaccard_join._bits_apart(jaccard_join._parities(left), jaccard_join._parities(left)) == 0


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_first_of_equal_columns_stands_for_them(spark):
    held = {10: (1, 2), 11: (1, 2), 12: (1, 2, 3), 13: (2, 3), 14: (2, 3), 15: (3,)}
    places = {n: [k for k, nodes in held.items() if n in nodes] for n in (1, 2, 3)}
    rows = [(k, n, places[n].index(k)) for k, nodes in held.items() for n in nodes]
    kept = jaccard_join.shared_columns(spark.createDataFrame(rows, "key long, node long, place int")).collect()
    expected_rows = {(k, n, places[n].index(k), min(held[k]), len(held[k])) for k in (10, 12, 13) for n in held[k]}
    assert len(kept) == 7 and {(r.key, r.node, r.place, r.least, r.rows) for r in kept} == expected_rows
