"""Vector codes against plain integer clustering without trees."""

import hashlib
import math
import os

import numpy as np
import pytest

from fillflow.llm import vector_codes
from fillflow.llm.vector_codes import BallTree, codebooks_digest, compress, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def nearest(parts, entries):
    return np.array([((entries - p) ** 2).sum(axis=1).argmin() for p in parts])


def expected(rows):
    """Ids, codes, errors and the codebooks' digest, comparing every part with every entry."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: r[0])
    whole = np.array([[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in kept], np.int64)
    parts = np.split(whole, 4, axis=1)
    codes, books = [], []
    for part in parts:
        entries = part[:256].copy()
        for _ in range(4):
            at = nearest(part, entries)
            for e in set(at):
                entries[e] = part[at == e].sum(axis=0) // (at == e).sum()
        codes.append(nearest(part, entries))
        books.append(entries)
    error = sum(((p - b[c]) ** 2).sum(axis=1) for p, b, c in zip(parts, books, codes))
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    by_label = {}
    for r, e in zip(kept, error):
        by_label[r[2]] = by_label.get(r[2], 0) + int(e)
    texts = ["".join(f"{c[i]:02x}" for c in codes) for i in range(len(kept))]
    return [(r[0], t, int(e), by_label[r[2]]) for r, t, e in zip(kept, texts, error)], digest


def check(spark, rows):
    coded, codebooks = compress(spark.createDataFrame(rows, SCHEMA))
    found = with_label_errors(coded).select("vec_id", "code", "error", "label_error").orderBy("vec_id").collect()
    want, digest = expected(rows)
    assert list(map(tuple, found)) == want
    assert codebooks_digest(codebooks) == digest


@pytest.mark.parametrize("block_rows", [97, 2048])
def test_clusters_ties_and_odd_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 8))
    vectors = [(centres[i % 30] + 0.05 * rng.normal(size=8)).tolist() for i in range(900)]
    vectors += [[0.25] * 8] * 300 + [[k / 1024 for k in range(8)], [-0.0001] * 8]
    rows = [(3 * i, v, None if i % 7 == 0 else i % 5, "clash") for i, v in enumerate(vectors)]
    bad = [None, [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.0] * 7 + [-math.inf]]
    check(spark, rows + [(3 * i + 1, v, 1, "") for i, v in enumerate(bad)])


def test_fewer_vectors_than_entries_and_none(spark):
    check(spark, [(i, [i / 8] * 4, 1, "") for i in range(5)])
    coded, codebooks = compress(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert coded.count() == 0 and codebooks == []


def test_given_vectors(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet")
    check(spark, [(*r, "") for r in spark.read.parquet(path).select("vec_id", "embedding", "label").collect()])


def test_owned_balls_are_not_opened():
    rng = np.random.default_rng(1)
    entries = np.array([[0.0, 0.0], [10_000.0, 0.0]])
    points = np.rint(rng.normal(size=(500, 2)) * 20 + entries[rng.integers(0, 2, 500)])
    tree = BallTree.build(points)
    kept = tree.candidates(entries)
    assert kept[0].all() and (kept.sum(axis=1) == 1).sum() >= 2
    code, sums, counts = tree.assign(entries)
    assert (code == (tree.points[:, 0] > 5000)).all()
    assert counts.sum() == 500 and (sums.sum(axis=0) == points.sum(axis=0)).all()
