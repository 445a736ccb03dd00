"""Removed passages against a plain count of every string of 200 bytes."""

import os
import random
from collections import Counter

import pytest

from fillflow.llm import repeated_passages
from fillflow.llm.repeated_passages import LENGTH, remove_repeats

SCHEMA = "doc_id long, text string, key string, spans string"


def expected(rows):
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for (doc_id, *_), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc_id, len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def check(spark, rows):
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA))
    assert sorted(((*r[:4], bytes(r[4])) for r in found.collect()), key=repr) == expected(rows)


def prose(rng, n):
    return " ".join(rng.choice(["ant", "bee", "cat", "dormouse", "élan", "fox", "gnu", "heron"]) + rng.choice("123456789") for _ in range(n))


@pytest.mark.parametrize("group_phrases", [2, 20_000])
def test_copies_shared_passages_and_odd_texts(spark, monkeypatch, group_phrases):
    monkeypatch.setattr(repeated_passages, "GROUP_PHRASES", group_phrases)
    monkeypatch.setattr(repeated_passages, "_STARTS", 1500)
    rng = random.Random(3)
    shared = [prose(rng, n) for n in (28, 33, 40, 60, 200)]
    texts = [None, "", "short", "x" * 199, "x" * 200, "x" * 900, "ab" * 300, "😀" * 120, "abc" * 67, shared[4], shared[4]]
    texts += [f"{prose(rng, rng.randrange(60))} {rng.choice(shared)} {prose(rng, rng.randrange(60))}" for _ in range(60)]
    for _ in range(30):
        words = shared[4].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts.append(f"{shared[3]}, {shared[3]}")
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, prose(rng, 50), "", ""), (5, prose(rng, 50), "", "")] * 2
    check(spark, rows)


def test_no_rows_and_no_repeats(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    rng = random.Random(4)
    check(spark, [(i, prose(rng, 80), "", "") for i in range(5)])


def test_given_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    rows = spark.read.parquet(path).select("doc_id", "text").collect()
    check(spark, [(*r, "", "") for r in rows])
