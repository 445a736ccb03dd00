"""Language identification with a string kernel.

Two texts are compared by the character n-grams (n from 1 to ``SPECTRUM``) that
occur in both, whatever their number (a blended presence spectrum). The kernel
is normalised, so long and short texts compare. A Nyström map over landmark
texts turns the kernel into features of fixed size, and kernel ridge regression
separates each language from the rest. Whole texts are scored in batches by two
matrix products.

N-grams are taken over lower-cased letters of any script. Everything that is not a
letter counts as one space. N-grams are told apart by a hash of ``GRAM_BITS`` bits.

``und`` is predicted for texts without a letter, null texts included, with
score 0, and for every text when no label was learned.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillflow.llm.sampling import labelled_sample
from fillflow.llm.tokens import map_texts, mixed

SPECTRUM = 3
GRAM_BITS = 18
LANDMARKS_PER_LANGUAGE = 40
SAMPLE_PER_LANGUAGE = 400
RIDGE = 1e-2
UNKNOWN = "und"

_SPACE = 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """Whether each character code is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def grams(text: str) -> np.ndarray:
    """Presence of every n-gram's hash; all false for a text without letters."""
    present = np.zeros(1 << GRAM_BITS, bool)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return present
    symbols = np.full(len(codes) + 2, _SPACE, np.uint64)
    symbols[1:-1][letters] = codes[letters]
    gram = np.zeros(len(symbols), np.uint64)
    for n in range(1, SPECTRUM + 1):
        gram = mixed((gram[: len(symbols) - n + 1] + symbols[n - 1 :]) * _FACTOR)
        present[gram >> np.uint64(64 - GRAM_BITS)] = True
    return present


@dataclass
class LanguageModel:
    known: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def features(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Presence of the landmarks' n-grams, scaled to length 1, and whether a text has a letter."""
        rows = np.zeros((len(texts), len(self.known)), np.float32)
        letters = np.zeros(len(texts), bool)
        for i, text in enumerate(texts):
            present = grams(text)
            letters[i] = present.any()
            rows[i] = present[self.known]
        return rows / np.maximum(np.sqrt(rows.sum(axis=1, keepdims=True)), 1), letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its score, and whether the text has a letter."""
        rows, letters = self.features(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), letters
        votes = np.clip((rows @ self.landmarks.T) @ self.weights, 0, 1)
        best = votes.argmax(axis=1)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
        return names, np.where(letters, votes[np.arange(len(best)), best], 0).astype(np.float64), letters


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """The model of labelled texts; the first texts of each language are its landmarks."""
    names = sorted(set(languages))
    marks = [i for name in names for i in [k for k, x in enumerate(languages) if x == name][:LANDMARKS_PER_LANGUAGE]]
    seen = np.zeros(1, bool)
    for i in marks:
        seen = seen | grams(texts[i])
    model = LanguageModel(np.flatnonzero(seen), np.empty(0), np.empty(0), names)
    if not names:
        return model
    rows, _ = model.features(texts)
    model.landmarks = rows[marks]
    # Nyström: features K(x, marks) @ M^(-1/2), then ridge regression on them.
    values, vectors = np.linalg.eigh((model.landmarks @ model.landmarks.T).astype(np.float64))
    use = values > 1e-6 * max(values.max(), 1e-12)
    root = vectors[:, use] / np.sqrt(values[use])
    mapped = rows.astype(np.float64) @ model.landmarks.T @ root
    targets = np.array([[x == name for name in names] for x in languages], np.float64)
    # Each language weighs the same, however many sample rows it has.
    weight = np.sqrt(1 / targets.sum(axis=0))[targets.argmax(axis=1)][:, None]
    a, b = mapped * weight, targets * weight
    solved = np.linalg.solve(a.T @ a + RIDGE * np.eye(a.shape[1]), a.T @ b)
    model.weights = (root @ solved).astype(np.float32)
    return model


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """The model of up to ``per_language`` documents of each value of ``lang``."""
    rows = docs.select("doc_id", "lang", F.col("text").cast("string").alias("text"))
    sample = labelled_sample(rows, "lang", per_language).where("text is not null")
    found = sorted(sample.select("doc_id", "lang", "text").toArrow().to_pylist(), key=lambda r: r["doc_id"])
    return fit([r["text"] for r in found], [r["lang"] for r in found])


def identify(docs: DataFrame, model: LanguageModel, keep: dict[str, Column], text_as: str | None = None) -> DataFrame:
    """The columns ``keep`` names, ``lang_pred``, ``score`` (0 to 1) and ``has_letters`` of every row, from ``text`` alone.

    ``text_as`` names a column for the text, if it is wanted too.
    """

    def start():
        def predict(texts: pa.Array) -> dict:
            names, scores, letters = model.predict([t or "" for t in texts.to_pylist()])
            return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores), "has_letters": pa.array(letters)}

        return predict

    return map_texts(docs, "text", keep, start, "lang_pred string, score double, has_letters boolean", 256, text_as)
