"""Sampled segmentations: lossless, the same on every run, and drawn with the right probabilities."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillflow.llm.piece_sampling import Lattice, decode, encode, row_seeds
from fillflow.llm.queries import vocabulary

TEXTS = [None, "", " ", "\n\n x\t", "▁ a  b▁", "<0x41> <s>", "日本語 ☃𝒳", "one two, three. Four!", "x" * 30_000, "of the " * 9000]
SCHEMA = "doc_id long, text string, pieces string"


@pytest.fixture(scope="module")
def pieces():
    return vocabulary()


def test_decoding_returns_the_text(spark, pieces):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS * 3)], SCHEMA)
    once = encode(rows.repartition(5), pieces, F.col("doc_id"))
    again = encode(rows.orderBy(F.desc("doc_id")).coalesce(1), pieces, F.col("doc_id"))
    got = {r.doc_id: r for r in decode(once, pieces).collect()}
    assert {i: r.decoded for i, r in got.items()} == dict(enumerate(TEXTS * 3))
    assert {r.doc_id: r.pieces for r in again.collect()} == {i: r.pieces for i, r in got.items()}
    assert got[7].pieces != got[17].pieces or got[9].pieces != got[19].pieces
    assert decode(encode(rows.limit(0), pieces, F.col("doc_id")), pieces).count() == 0


def test_paths_are_drawn_by_their_weight(pieces):
    weight = {pieces.content[i]: 1 / (rank + 2.7) for rank, i in enumerate(pieces.ranked)}

    def paths(text):
        if not text:
            yield (), 1.0
        for k in range(1, len(text) + 1):
            if text[:k] in weight:
                yield from (((text[:k], *rest), weight[text[:k]] * w) for rest, w in paths(text[k:]))

    every, n = dict(paths(b" then")), 20_000
    found, sizes = Lattice(pieces).sample([" then"] * n, row_seeds(range(n), 0))
    ends = np.cumsum(sizes)
    drawn = Counter(tuple(pieces.content[p] for p in found[e - k : e]) for e, k in zip(ends, sizes))
    assert set(drawn) <= set(every)
    assert all(abs(drawn[p] / n - w / sum(every.values())) < 0.02 for p, w in every.items())
