"""Text quality by logistic regression on hashed word n-grams.

Words and runs of punctuation are tokens. A token that repeats the one before it
becomes a repeat mark, and every token also has a shape (capitals, lower case,
digits, punctuation). The features are the presence of token n-grams and shape
n-grams, hashed into ``BUCKETS``. The weights are learned by
follow-the-regularised-leader updates. Several learners each read a part of a
bounded sample of labelled documents, and their weights are averaged. A score is
a sparse dot product.

A null text counts as empty. A text without tokens scores by the intercept.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillflow.llm.sampling import labelled_sample
from fillflow.llm.tokens import HashedWords, map_texts, mixed, remembered, text_bytes, windows

BUCKETS = 1 << 18
SAMPLE_PER_LABEL = 8000
LEARNERS = 4
PASSES = 10
# Learning rate, its smoothing, and the L1 and L2 penalties of the updates.
ALPHA, BETA, L1, L2 = 20.0, 1.0, 0.001, 0.0

_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
_REPEAT = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
_SHAPES = np.uint64(7)


def _shape(token: bytes) -> int:
    text = token.decode("utf-8", "replace")
    if not text[0].isalnum():
        return 1
    if text.isdigit():
        return 2
    if text.isupper() and len(text) > 1:
        return 3
    return 4 if text[0].isupper() else 5


class ShapedWords(HashedWords):
    """Token to its hash, with the token's shape in the lowest three bits."""

    def value(self, word: bytes) -> int:
        return super().value(word) & ~7 | _shape(word)


def buckets(text: bytes, memory: ShapedWords) -> np.ndarray:
    """The distinct feature buckets of a text; bucket 0 is the intercept."""
    codes = memory.of(_TOKEN.findall(text))
    shapes = codes & _SHAPES
    again = np.zeros(len(codes), bool)
    again[1:] = codes[1:] == codes[:-1]
    words = np.where(again, _REPEAT, codes)
    parts = [windows(words, 1), windows(words, 2), windows(shapes, 2), windows(shapes, 4)]
    found = np.concatenate([mixed(p + np.uint64(k)) for k, p in enumerate(parts)])
    return np.unique(np.append(found % np.uint64(BUCKETS - 1) + np.uint64(1), np.uint64(0))).astype(np.int32)


def learn(rows: list[np.ndarray], labels: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates over the rows, in order, ``passes`` times."""
    z, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    for _ in range(passes):
        for at, label in zip(rows, labels):
            w, size = weights(at), 1 / np.sqrt(len(at))
            g = (1 / (1 + np.exp(-np.clip(w.sum() * size, -30, 30))) - label) * size
            z[at] += g - (np.sqrt(squares[at] + g * g) - np.sqrt(squares[at])) / ALPHA * w
            squares[at] += g * g
    return weights(slice(None))


@dataclass
class QualityModel:
    weights: np.ndarray

    def score(self, texts: list[bytes], memory: ShapedWords) -> np.ndarray:
        sums = [self.weights[at].sum() / np.sqrt(len(at)) for at in (buckets(t, memory) for t in texts)]
        return 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -30, 30)))


def train(docs: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """The model of up to ``per_label`` documents with ``quality`` 0 and as many with 1."""

    def fit(group: pa.Table) -> pa.Table:
        group = group.sort_by([("order", "ascending"), ("doc_id", "ascending")])
        memory = remembered(ShapedWords)
        rows = [buckets(t, memory) for t in text_bytes(group.column("text").combine_chunks())]
        learned = learn(rows, group.column("quality").to_numpy())
        return pa.table({"weights": pa.array([learned.astype(np.float32).tobytes()], pa.binary())})

    rows = docs.select("doc_id", "quality", F.col("text").cast("string").alias("text")).where("quality in (0, 1)")
    dealt = (
        labelled_sample(rows, "quality", per_label)
        .withColumn("order", F.xxhash64("doc_id"))
        .withColumn("learner", F.pmod("order", F.lit(LEARNERS)))
    )
    learned = dealt.groupBy("learner").applyInArrow(fit, "weights binary").collect()
    parts = [np.frombuffer(r.weights, np.float32) for r in learned] or [np.zeros(BUCKETS, np.float32)]
    return QualityModel(np.mean(parts, axis=0))


def rate(docs: DataFrame, model: QualityModel, keep: dict[str, Column]) -> DataFrame:
    """The columns ``keep`` names and ``score``, the probability of good quality, from ``text`` alone."""

    def start():
        memory = remembered(ShapedWords)
        return lambda texts: {"score": pa.array(model.score(text_bytes(texts), memory))}

    return map_texts(docs, "text", keep, start, "score double")
