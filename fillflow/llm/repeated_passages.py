"""Removes passages that occur more than once in a corpus, by prefix-free parsing and suffix order.

Texts are UTF-8 bytes. A byte is removed when it lies in a string of ``LENGTH`` bytes that also
starts anywhere else, in the same text or in another. Matches do not cross texts.

* **Parse.** A rolling hash is taken of every ``GRAM`` bytes. The least one within a string of
  ``LENGTH`` bytes is the string's trigger. Strings in a row with one trigger form a phrase, so
  phrases overlap by ``LENGTH - 1`` bytes and every string lies in one phrase. Equal strings have
  equal triggers, wherever they stand.
* **Dictionary.** A trigger that occurs once settles its strings: they are unique. So does a phrase that
  occurs again, with all its strings repeated. Copied text is thus never compared, however often it
  was copied. Only phrases that share a trigger but differ are left, each taken once.
* **Order.** The suffixes of those phrases are sorted, which puts the strings of the corpus in order.
  Equal neighbours are repeats. Since phrases overlap by a whole string, no suffix has to be
  followed into the next phrase. Equal strings have their trigger at the same distance, so
  each distance is sorted on its own.

A trigger with more than ``GROUP_PHRASES`` different phrases is not sorted in one task. Its strings
are grouped by their SHA-256 digest instead.

A null text counts as empty. Repeated rows are repeats of each other. Rows without ``doc_id`` are
treated like all others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.llm.tokens import mixed, slices, text_bytes
from fillflow.storage import written_back

LENGTH = 200
GRAM = 32
GROUP_PHRASES = 20_000

# Low bits of a hash that are replaced by a position, and the starts handled at once with them.
_PLACE = np.uint64(2**20 - 1)
_STARTS = 2**20 - 1024
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_PHRASES = "key binary, trigger long, phrase long, start long, strings int, distance int"
_SPANS = "trigger long, phrase long, spans array<struct<first: int, last: int>>"


def rolling_hashes(text: bytes) -> np.ndarray:
    """A hash of every ``GRAM`` bytes of a text, by joining hashes of half the length."""
    values = np.empty(len(text) - 7, np.uint64)
    for offset in range(8):
        values[offset::8] = np.frombuffer(text, "<u8", (len(text) - offset) // 8, offset)
    values, size = mixed(values), 8
    while size < GRAM:
        values = mixed(values[:-size] * _FACTOR + values[size:])
        size *= 2
    return values


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def phrases(text: bytes) -> Iterator[tuple[np.ndarray, list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """The phrases of a text: triggers, hashes of the phrases, first starts, numbers of strings, distances to the trigger.

    Of equal hashes in a string the last is the trigger, so a trigger stands at one place in its phrase.
    """
    for first in range(0, len(text) - LENGTH + 1, _STARTS):
        piece = text[first : first + _STARTS + LENGTH - 1]
        hashes = rolling_hashes(piece)
        placed = (hashes & ~_PLACE) | (_PLACE - np.arange(len(hashes), dtype=np.uint64))
        trigger = (_PLACE - (_least(placed, LENGTH - GRAM + 1) & _PLACE)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(trigger)) + 1])
        ends = np.append(starts[1:], len(trigger))
        view = memoryview(piece)
        names = [xxhash.xxh3_64_intdigest(view[a : b + LENGTH - 1]) for a, b in zip(starts.tolist(), ends.tolist())]
        yield hashes[trigger[starts]], names, starts + first, ends - starts, trigger[starts] - starts


def parse(texts: DataFrame) -> DataFrame:
    """Every phrase of ``texts`` (columns ``key`` and ``text``) with its trigger and place."""
    schema = pa.schema(
        [("key", pa.binary()), ("trigger", pa.int64()), ("phrase", pa.int64()), ("start", pa.int64())]
        + [("strings", pa.int32()), ("distance", pa.int32())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            found, keys = [], []
            for key, text in zip(batch.column("key").to_pylist(), text_bytes(batch.column("text"))):
                for triggers, names, *places in phrases(text):
                    found.append([triggers.view(np.int64), np.array(names, np.uint64).view(np.int64), *places])
                    keys += [key] * len(names)
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                arrays = [pa.array(keys, pa.binary()), *(pa.array(c, f.type, safe=False) for c, f in zip(columns, list(schema)[1:]))]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return texts.select("key", "text").mapInArrow(run, _PHRASES)


def repeated_strings(group: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, list[dict]]]:
    """Which strings of phrases with a common trigger are repeated: phrase and spans of starts, both ends included.

    ``group`` has phrase, copies, distance to the trigger and text of each different phrase.
    """
    repeated = [np.full(len(text) - LENGTH + 1, copies > 1) for _, copies, _, text in group]
    for before in range(LENGTH - GRAM + 1):
        order = []
        for at, (_, _, distance, text) in enumerate(group):
            start = distance - before
            if 0 <= start < len(repeated[at]):
                order.append((text[start : start + LENGTH], at, start))
        order.sort()
        for (string, at, start), (other, other_at, other_start) in zip(order, order[1:]):
            if string == other:
                repeated[at][start] = repeated[other_at][other_start] = True
    for (phrase, *_), marks in zip(group, repeated):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], marks, [0]])))
        if len(edges):
            yield phrase, [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def _sorted_groups(rows: DataFrame) -> DataFrame:
    """Repeated strings of the phrases in ``rows``, one trigger after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("trigger", pa.int64()), ("phrase", pa.int64())]
            + [("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))]
        )
        current, group = None, {}

        def finished() -> pa.RecordBatch:
            found = list(repeated_strings(list(group.values())))
            rows = [{"trigger": current, "phrase": p, "spans": s} for p, s in found]
            return pa.RecordBatch.from_pylist(rows, schema=schema)

        for batch in slices(batches):
            columns = (batch.column(c).to_pylist() for c in ("trigger", "phrase", "copies", "distance", "text"))
            for trigger, phrase, *rest in zip(*columns):
                if trigger != current:
                    if len(group) > 0:
                        yield finished()
                    current, group = trigger, {}
                group[phrase] = (phrase, *rest)
        if group:
            yield finished()

    return rows.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(run, _SPANS)


def _grouped_strings(rows: DataFrame) -> DataFrame:
    """The same result as ``_sorted_groups`` for triggers of any size, from a row for each string."""
    rows = rows.dropDuplicates(["trigger", "phrase"])
    starts = F.sequence(F.lit(0), F.length("text") - LENGTH)
    digest = F.unhex(F.sha2(F.substring("text", F.col("start") + 1, F.lit(LENGTH)), 256))
    strings = rows.select("*", F.explode(starts).alias("start")).select("trigger", "phrase", "copies", "start", digest.alias("digest"))
    again = strings.groupBy("digest").agg(F.sum("copies").alias("n")).where("n > 1").select("digest")
    span = F.struct(F.col("start").alias("first"), F.col("start").alias("last"))
    return strings.join(again, "digest").groupBy("trigger", "phrase").agg(F.collect_list(span).alias("spans"))


def _phrase_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` phrases with their text, cut from the text that holds them."""
    text = F.col("text").cast("binary")
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct(*[c for c in wanted.columns if c != "key"])).alias("wanted"))
    cut = F.substring(text, (F.col("w.start") + 1).cast("int"), F.col("w.strings") + LENGTH - 1)
    return (
        texts.join(lists, "key")
        .select(text.alias("text"), F.explode("wanted").alias("w"))
        .select("w.trigger", "w.phrase", "w.copies", "w.distance", "w.large", cut.alias("text"))
    )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Per ``key`` of a text with repeated strings, ``spans`` of their starts: ``first`` and ``last``."""
    parsed = parse(texts)
    triggers = parsed.groupBy("trigger").agg(
        F.count(F.lit(1)).alias("n"), (F.min("phrase") != F.max("phrase")).alias("differ")
    )
    triggers = written_back(triggers.where("n > 1").select("trigger", "differ"), "repeated_triggers")
    found = written_back(parsed.join(triggers, "trigger"), "repeated_phrases")

    place = F.min(F.struct("key", "start", "strings", "distance"))
    differing = found.where("differ").groupBy("trigger", "phrase").agg(F.count(F.lit(1)).alias("copies"), place.alias("place"))
    differing = written_back(differing.select("trigger", "phrase", "copies", "place.*"), "differing_phrases")
    large = differing.groupBy("trigger").count().where(F.col("count") > GROUP_PHRASES)
    large = large.select("trigger", F.lit(True).alias("large"))
    wanted = differing.join(large, "trigger", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    cut = written_back(_phrase_texts(texts, wanted), "phrase_texts")
    spans = _sorted_groups(cut.where("not large")).union(_grouped_strings(cut.where("large")))

    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("strings") - 1).alias("last")))
    repeated = found.where("not differ").select("key", "start", whole.alias("spans")).union(
        found.where("differ").join(spans, ["trigger", "phrase"]).select("key", "start", "spans")
    )
    moved = F.transform(
        "spans", lambda s: F.struct((s.first + F.col("start")).alias("first"), (s.last + F.col("start")).alias("last"))
    )
    return repeated.groupBy("key").agg(F.flatten(F.collect_list(moved)).alias("spans"))


def removed_runs(spans: list[dict]) -> list[tuple[int, int]]:
    """The runs of bytes that repeated strings cover, as start and end, from the spans of their starts."""
    runs = []
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if runs and first <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], last + LENGTH)
        else:
            runs.append((first, last + LENGTH))
    return runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row: sizes in bytes, removed runs, and the bytes that stay."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(F.concat_ws(" ", doc_id, text))).alias("key"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in slices(batches):
            rows = []
            for text, spans in zip(text_bytes(batch.column("text")), batch.column("spans").to_pylist()):
                runs, kept, at = removed_runs(spans or []), [], 0
                for start, end in runs:
                    kept.append(text[at:start])
                    at = end
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), len(runs), kept))
            numbers = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:3]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers, pa.array([r[3] for r in rows], pa.binary())], names)

    both = texts.join(repeated_spans(texts), "key", "left").select("doc_id", "text", "spans")
    return both.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
