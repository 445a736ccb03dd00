"""The trained models: exact sums where they are defined, held-out accuracy elsewhere."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillflow.llm import brown_model, language_kernel, quality_model, queries

ODD = [(-1, None), (-2, ""), (-3, " \t"), (-4, "123 !?"), (-5, "word " * 40_000), (-6, "é")]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_word_scores(spark, folder):
    docs = queries.table(spark, folder, "documents").select("doc_id", "text").where("doc_id < 400")
    docs = docs.union(spark.createDataFrame(ODD, "doc_id long, text string"))
    train = docs.where("doc_id % 10 <> 0")
    scored = brown_model.score(docs, brown_model.train(train), {"doc_id": F.col("doc_id")}).collect()
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for i, text in words.items() if i % 10 for w in text)
    size = math.log10(counts.total() + 0.1 * (len(counts) + 1))
    better = []
    for r in scored:
        text = words[r.doc_id]
        assert r.n_tokens == len(text) and r.n_known == sum(w in counts for w in text)
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.1) - size for w in text))
        assert r.score < 0
        better += [r.score > r.base_score] if r.doc_id % 10 == 0 and r.doc_id >= 0 else []
    assert len(scored) == len(words) and np.mean(better) > 0.9


def test_class_scores_from_counted_words(spark, folder, monkeypatch):
    """Few known words, so that most classes and counts come from stored tables."""
    monkeypatch.setattr(brown_model, "KNOWN", 300)
    monkeypatch.setattr(brown_model, "CLUSTERED", 100)
    docs = queries.table(spark, folder, "documents").select("doc_id", "text").where("doc_id < 300")
    docs = docs.union(spark.createDataFrame(ODD, "doc_id long, text string"))
    model = brown_model.train(docs.where("doc_id % 10 <> 0"))
    scored = brown_model.score(docs, model, {"doc_id": F.col("doc_id")}).collect()

    by_ending = lambda word: brown_model.class_by_ending(word, model.endings)
    context, drawn = (dict(zip(model.words, of.tolist())) for of in (model.contexts, model.word_classes))
    stored = {bytes(r["word"]): r for r in model.rare.collect()}
    drawn |= {word: r["class"] for word, r in stored.items()}
    moved = [word for word in stored if drawn[word] != by_ending(word)]
    assert len(moved) > 10 and not stored.keys() & set(model.words)

    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), brown_model.END] for r in docs.collect()}
    before = lambda text: [context[w] if w in context else by_ending(w) for w in [text[-1], *text[:-1]]]
    counts, steps = Counter(), Counter()
    for i, text in texts.items():
        if i % 10:
            counts.update(text)
            steps.update((h, drawn[w]) for h, w in zip(before(text), text))
    assert drawn.keys() == counts.keys()
    size, held = len(model.class_words), Counter(drawn.values())
    follows, emits = Counter(), Counter()
    for (h, c), n in steps.items():
        follows[h] += n
        emits[c] += n

    def likelihood(h, word):
        c = drawn[word] if word in drawn else by_ending(word)
        step = (steps[h, c] + 0.1) / (follows[h] + 0.1 * size)
        return math.log10(step * (counts[word] + 0.1) / (emits[c] + 0.1 * (held[c] + 1)))

    for r in scored:
        text = texts[r.doc_id]
        assert r.score == pytest.approx(sum(map(likelihood, before(text), text)))


def test_word_scores_without_training_texts(spark):
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    model = brown_model.train(odd.where("false"))
    scored = {r.doc_id: r for r in brown_model.score(odd, model, {"doc_id": F.col("doc_id")}).collect()}
    assert len(scored) == len(ODD) and all(r.n_known == 0 and math.isfinite(r.score) for r in scored.values())
    assert brown_model.score(odd.where("false"), model, {}).count() == 0


def test_no_move_raises_the_likelihood_after_the_exchange():
    def likelihood(bigrams, of):
        member = np.eye(3)[of]
        table = member.T @ bigrams @ member
        terms = [(x * np.log(np.maximum(x, 1))).sum() for x in (table, table.sum(axis=0), table.sum(axis=1))]
        return terms[0] - terms[1] - terms[2]

    draw = np.random.default_rng(0)
    for _ in range(5):
        bigrams = (draw.poisson(3, (12, 12)) * draw.integers(0, 9, (12, 12))).astype(float)
        of = brown_model.exchange(bigrams, 3, rounds=50)
        reached = likelihood(bigrams, of)
        assert reached > likelihood(bigrams, np.arange(12) % 3)
        for word in range(12):
            for c in range(3):
                moved = of.copy()
                moved[word] = c
                assert likelihood(bigrams, moved) <= reached + 1e-6


def test_languages_of_texts_held_out(spark, folder):
    rows = queries.document_languages(spark, folder).join(queries.table(spark, folder, "documents"), "doc_id")
    right = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    docs = queries.table(spark, folder, "documents")
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    got = language_kernel.identify(odd, language_kernel.train(docs), {"doc_id": F.col("doc_id")}).collect()
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {-1, -2, -3, -4}
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language_kernel.train(docs.where("false"))
    assert {r.lang_pred for r in language_kernel.identify(odd, nothing, {}).collect()} == {"und"}


def test_languages_of_many_scripts():
    """Words made up for the test from letters of each script."""
    scripts = {"el": 0x3B1, "ru": 0x430, "hy": 0x561, "he": 0x5D0, "th": 0xE01, "ka": 0x10D0, "ja": 0x3042, "zh": 0x4E00, "ko": 0xAC00}
    draw = np.random.default_rng(2)

    def text(first):
        size = 3000 if first >= 0x4E00 else 22
        return " ".join("".join(map(chr, first + draw.integers(0, size, 4))) for _ in range(80))

    texts, names = zip(*[(text(first), name) for name, first in scripts.items() for _ in range(60)])
    model = language_kernel.fit(texts[::2], names[::2])
    found, scores, letters = model.predict(texts[1::2])
    assert np.mean(np.array(found) == names[1::2]) > 0.99 and letters.all()


def test_quality_of_texts_held_out(spark, folder):
    rows = queries.document_quality(spark, folder).join(queries.table(spark, folder, "labels"), "doc_id")
    got = rows.where("held_out").select("quality", "score").collect()
    good, bad = ([r.score for r in got if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    untrained = quality_model.train(odd.withColumn("quality", F.lit(None).cast("int")))
    assert {r.score for r in quality_model.rate(odd, untrained, {}).collect()} == {0.5}


def test_folds_follow_the_id_as_text(spark):
    got = spark.range(50).toDF("doc_id").select("doc_id", queries.fold(10).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.doc_id).encode()) % 10 for r in got)
