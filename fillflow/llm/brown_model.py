"""A class-based bigram language model with Brown classes, trained and applied on Spark.

A text's probability is the product, over its words and one end mark, of
``P(class | class before) * P(word | class)``.

* Word counts cover every training text.
* Exchange clustering starts with the ``CLUSTERED`` most frequent words. It
  moves one word at a time to the class that raises the likelihood of the
  class bigrams most, until no word moves. The table of their bigrams has a fixed
  size limit, so this part runs on the Spark driver.
* These classes, and for other words the class that most clustered words with the
  same ending have, are the contexts of all words: the ``class before`` above.
* Then every training word is exchanged by its own contexts, in rounds. A word
  goes to the class in which the classes before it are most likely. To leave its first
  class, they must be as many times as likely there as there are classes, so a word
  seen once or twice mostly stays. Tasks move the words, and the driver holds only
  the class table and the ``KNOWN`` most frequent words.
* A word that was never seen takes its class from its ending.
* Counts are smoothed by adding ``DELTA``. A class keeps the share of one more
  word for words never seen.

The scoring tasks hold the counts and classes of the ``KNOWN`` most frequent
words. Those of all rarer words come from a join.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillflow.llm.tokens import lower_words, map_texts, slices, text_bytes
from fillflow.storage import written_back

DELTA = 0.1
CLASSES = 48
CLUSTERED = 3000
KNOWN = 100_000
LONGEST_ENDING = 4
EXCHANGE_ROUNDS = 12
CONTEXT_ROUNDS = 4
# The end mark is a token that no word can equal, since words hold no white space.
END = b"\n"


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts; each text also counts one end mark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            counts = Counter({END: batch.num_rows})
            for text in text_bytes(batch.column("text")):
                counts.update(lower_words(text))
            yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values())], ["word", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _entropy_terms(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def exchange(bigrams: np.ndarray, classes: int, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """The class of each word after exchange clustering of a words-by-words table of bigram counts.

    Words are in order of frequency and start in classes by that order. Each
    move maximises the likelihood of the class bigrams with the counts as they
    are after the moves before it.
    """
    words = len(bigrams)
    of = np.arange(words) % classes
    member = np.eye(classes)[of]
    after, before = bigrams @ member, bigrams.T @ member
    table = member.T @ after
    for _ in range(rounds):
        moved = 0
        for w in range(words):
            home, own = of[w], bigrams[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[home] -= own
            left[home] -= own
            table[home] -= right
            table[:, home] -= left
            table[home, home] -= own
            # Wherever w goes, its neighbours' classes keep their bigrams with it.
            rows, columns = table.sum(axis=1) + left, table.sum(axis=0) + right
            grown = table + right
            gain = (_entropy_terms(grown) - _entropy_terms(table)).sum(axis=1)
            gain += (_entropy_terms(table + left[:, None]) - _entropy_terms(table)).sum(axis=0)
            corner = np.diagonal(table)
            gain += (
                _entropy_terms(corner + right + left + own)
                - _entropy_terms(corner + right)
                - _entropy_terms(corner + left)
                + _entropy_terms(corner)
            )
            gain -= _entropy_terms(rows + right.sum() + own) - _entropy_terms(rows)
            gain -= _entropy_terms(columns + left.sum() + own) - _entropy_terms(columns)
            best = int(gain.argmax())
            if gain[best] <= gain[home] + 1e-9:
                best = home
            table[best] += right
            table[:, best] += left
            table[best, best] += own
            if best != home:
                moved += 1
                of[w] = best
                after[:, home] -= bigrams[:, w]
                after[:, best] += bigrams[:, w]
                before[:, home] -= bigrams[w]
                before[:, best] += bigrams[w]
        if not moved:
            break
    return of


class WordCodes(dict):
    """Word to its number when it is one of ``words``, else ``-1 - class`` from its ending."""

    def __init__(self, words: list[bytes], endings: dict[bytes, int]):
        super().__init__(zip(words, range(len(words))))
        self.endings = endings

    def __missing__(self, word: bytes) -> int:
        return -1 - class_by_ending(word, self.endings)


def _classes(codes: np.ndarray, word_classes: np.ndarray) -> np.ndarray:
    """The classes that ``WordCodes`` stand for."""
    out = -1 - codes
    numbered = codes >= 0
    out[numbered] = word_classes[codes[numbered]]
    return out


def class_by_ending(word: bytes, endings: dict[bytes, int]) -> int:
    for k in range(LONGEST_ENDING, 0, -1):
        found = endings.get(word[-k:])
        if found is not None:
            return found
    return 0


def endings_of(words: list[bytes], counts: np.ndarray, classes: np.ndarray) -> dict[bytes, int]:
    """The class that most occurrences with an ending have, for every ending of ``words``."""
    totals: dict[bytes, Counter] = {}
    for word, n, c in zip(words, counts, classes):
        if word != END:
            for k in range(1, LONGEST_ENDING + 1):
                totals.setdefault(word[-k:], Counter())[int(c)] += int(n)
    return {ending: max(sorted(seen), key=seen.get) for ending, seen in totals.items()}


@dataclass
class BrownModel:
    """What scoring needs. ``rare`` is a stored table (``word, n, class``); everything else has a fixed size limit.

    ``contexts`` are the classes of ``words`` as the word before, ``word_classes`` those they are drawn from.
    ``transitions`` counts how often each class follows each context.
    """

    rare: DataFrame
    tokens: int
    vocabulary: int
    words: list[bytes]
    word_counts: np.ndarray
    contexts: np.ndarray
    word_classes: np.ndarray
    endings: dict[bytes, int]
    transitions: np.ndarray
    class_words: np.ndarray


def _text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("string").alias("text"))


def _bigram_table(docs: DataFrame, words: list[bytes]) -> np.ndarray:
    """Counts of neighbours among ``words``; a text starts and ends at the end mark."""
    size = len(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = dict(zip(words, range(size)))
        end = numbers[END]
        for batch in slices(batches, 4096):
            codes = [end]
            for text in text_bytes(batch.column("text")):
                codes.extend(numbers.get(w, -1) for w in lower_words(text))
                codes.append(end)
            at = np.array(codes)
            pairs = (at[:-1] * size + at[1:])[(at[:-1] >= 0) & (at[1:] >= 0)]
            pair, n = np.unique(pairs, return_counts=True)
            yield pa.record_batch([pair, n], ["pair", "n"])

    rows = _text(docs).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size, np.float32)
    table[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return table.reshape(size, size)


def _word_contexts(
    docs: DataFrame, words: list[bytes], contexts: np.ndarray, endings: dict[bytes, int], classes: int
) -> tuple[np.ndarray, DataFrame]:
    """How often each word follows each context: a table for ``words``, and a stored row for every other word.

    The rows have ``word``, its number of tokens ``n``, its class by ending, and ``seen`` with ``context, n``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, table = WordCodes(words, endings), np.zeros(len(words) * classes, np.int64)

        def rows(word: pa.Array, place: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([word, pa.array(place, pa.int64()), pa.array(n, pa.int64())], ["word", "place", "n"])

        for batch in slices(batches):
            others, places = [], [np.empty(0, np.int64)]
            for text in text_bytes(batch.column("text")):
                seen = [END, *lower_words(text), END]
                at = np.fromiter(map(codes.__getitem__, seen), np.int64, len(seen))
                before, here = _classes(at, contexts)[:-1], at[1:]
                known = here >= 0
                np.add.at(table, here[known] * classes + before[known], 1)
                rare = np.flatnonzero(~known)
                others.extend(seen[i + 1] for i in rare)
                places.append((-1 - here[rare]) * classes + before[rare])
            yield rows(pa.array(others, pa.binary()), np.concatenate(places), np.ones(len(others), np.int64))
        filled = np.flatnonzero(table)
        for start in range(0, len(filled), 1 << 16):
            place = filled[start : start + (1 << 16)]
            yield rows(pa.nulls(len(place), pa.binary()), place, table[place])

    counted = _text(docs).mapInArrow(count, "word binary, place long, n long").groupBy("word", "place")
    counted = written_back(counted.agg(F.sum("n").alias("n")), "word_contexts")
    known = counted.where("word is null").select("place", "n").toArrow()
    table = np.zeros(len(words) * classes)
    table[known.column("place").to_numpy()] = known.column("n").to_numpy()
    ending, context = F.expr(f"place div {classes}"), F.col("place") % classes
    rare = counted.where("word is not null").groupBy("word").agg(
        F.sum("n").alias("n"), F.first(ending).alias("ending"), F.collect_list(F.struct(context.alias("context"), "n")).alias("seen")
    )
    return table.reshape(len(words), classes), written_back(rare, "rare_words")


def best_classes(fit: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The class of each row with the highest log likelihood ``fit``, where all but the ``first`` one have to make up for a prior."""
    fit = fit.copy()
    fit[np.arange(len(fit)), first] += np.log(fit.shape[1])
    return fit.argmax(axis=1)


def _rare_classes(batch: pa.RecordBatch, likely: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each rare word, and how often it follows each context."""
    seen, classes = batch.column("seen"), len(likely)
    row = np.repeat(np.arange(batch.num_rows), seen.value_lengths().to_numpy())
    context, n = (seen.flatten().field(i).to_numpy() for i in range(2))
    table = np.bincount(row * classes + context, n, batch.num_rows * classes).reshape(-1, classes)
    return best_classes(table @ likely, batch.column("ending").to_numpy()), table


def _transitions(rare: DataFrame, likely: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contexts by classes over all rare words, and the number of words in each class."""
    classes = len(likely)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((classes + 1, classes))
        for batch in slices(batches):
            of, table = _rare_classes(batch, likely)
            member = np.eye(classes)[of]
            sums[:classes] += table.T @ member
            sums[classes] += member.sum(axis=0)
        yield pa.record_batch([np.arange(sums.size), sums.ravel().astype(np.int64)], ["place", "n"])

    sums = np.zeros((classes + 1) * classes)
    for place, n in rare.mapInArrow(total, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        sums[place] = n
    sums = sums.reshape(-1, classes)
    return sums[:classes], sums[classes]


def train(docs: DataFrame, classes: int = CLASSES) -> BrownModel:
    """The model of all texts of ``docs`` (column ``text``; null counts as empty)."""
    counts = written_back(word_counts(docs), "word_counts")
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN).toArrow()
    words, word_n = top.column("word").to_pylist(), top.column("n").to_numpy().astype(np.float64)

    clustered = words[:CLUSTERED]
    if words and END not in clustered:
        clustered[-1] = END
    of = exchange(_bigram_table(docs, clustered), classes) if words else np.empty(0, np.int64)
    group = dict(zip(clustered, of))
    endings = endings_of(clustered, word_n, of)
    contexts = np.array([group[w] if w in group else class_by_ending(w, endings) for w in words], np.int64)

    known, rare = _word_contexts(docs, words, contexts, endings, classes)
    # With nothing known about contexts, every word stays in its first class.
    likely = np.zeros((classes, classes))
    for step in range(CONTEXT_ROUNDS + 1):
        if step:
            shares = transitions + DELTA
            likely = np.log(shares / shares.sum(axis=0))
        word_classes = best_classes(known @ likely, contexts)
        member = np.eye(classes)[word_classes]
        transitions, class_words = _transitions(rare, likely)
        transitions, class_words = transitions + known.T @ member, class_words + member.sum(axis=0)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            of, _ = _rare_classes(batch, likely)
            yield pa.record_batch([batch.column("word"), batch.column("n"), of], ["word", "n", "class"])

    classed = written_back(rare.mapInArrow(name, "word binary, n long, class long"), "word_classes")
    return BrownModel(
        classed, tokens, vocabulary, words, word_n, contexts, word_classes, endings, transitions, class_words
    )


def score(docs: DataFrame, model: BrownModel, keep: dict[str, Column]) -> DataFrame:
    """One row per document with its log10 probability.

    ``keep`` names columns to carry over. The others are ``n_tokens`` (words and
    one end mark), ``n_known`` (tokens seen in training), ``base_score`` (the
    smoothed unigram model) and ``score`` (this model). Null texts count as
    empty and hold the end mark only.
    """
    classes = len(model.class_words)
    step = np.log10((model.transitions + DELTA) / (model.transitions.sum(axis=1, keepdims=True) + DELTA * classes))
    # A word's probability is its smoothed count times the entry of its context and class.
    path = (step - np.log10(model.transitions.sum(axis=0) + DELTA * (model.class_words + 1))).ravel()
    base = float(np.log10(model.tokens + DELTA * (model.vocabulary + 1)))
    words, contexts, word_classes, endings = model.words, model.contexts, model.word_classes, model.endings
    emission = np.log10(model.word_counts + DELTA)

    def start():
        codes = WordCodes(words, endings)

        def one(text: bytes) -> tuple:
            seen = [*lower_words(text), END]
            at = np.fromiter(map(codes.__getitem__, seen), np.int64, len(seen))
            here = at >= 0
            before = np.roll(_classes(at, contexts), 1)
            known = at[here]
            counted = float(emission[known].sum())
            drawn = counted + float(path[before[here] * classes + word_classes[known]].sum())
            others = [seen[i] for i in np.flatnonzero(~here)]
            return len(seen), len(known), counted - base * len(seen), drawn, others, before[~here], -1 - at[~here]

        def scores(texts: pa.Array) -> dict:
            *numbers, others, before, endings_here = zip(*map(one, text_bytes(texts)))
            names = ("n_tokens", "n_known", "base_score", "score")
            ends = pa.array(np.cumsum([0, *map(len, others)]), pa.int32())
            parts = [pa.array(chain.from_iterable(others), pa.binary()), *map(np.concatenate, (before, endings_here))]
            rare = pa.StructArray.from_arrays([pa.array(p) for p in parts], ["word", "context", "ending"])
            return dict(zip(names, map(pa.array, numbers))) | {"rare": pa.ListArray.from_arrays(ends, rare)}

        return scores

    added = (
        "n_tokens long, n_known long, base_score double, score double, "
        "rare array<struct<word: binary, context: long, ending: long>>"
    )
    # The row numbers are stored, so both sides of the join below see the same ones.
    numbered = map_texts(docs, "text", keep, start, added).withColumn("row", F.monotonically_increasing_id())
    scored = written_back(numbered, "text_scores")
    emitted = F.log10(F.coalesce("n", F.lit(0)) + F.lit(DELTA))
    place = F.col("context") * classes + F.coalesce("class", "ending")
    more = (
        scored.select("row", F.inline("rare"))
        .join(model.rare, "word", "left")
        .select("row", "n", emitted.alias("emitted"), F.get(F.lit(path), place.cast("int")).alias("path"))
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum("emitted").alias("more_base"),
            F.sum(F.col("emitted") + F.col("path")).alias("more"),
        )
    )
    none = F.lit(0)
    return scored.join(more, "row", "left").select(
        *keep,
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", none)).alias("n_known"),
        (F.col("base_score") + F.coalesce("more_base", none)).alias("base_score"),
        (F.col("score") + F.coalesce("more", none)).alias("score"),
    )
