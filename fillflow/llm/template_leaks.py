"""Benchmark questions in documents, also with other numbers, names and units.

Texts are rewritten as templates: numbers, names and units become typed
placeholders, and all other words are lower-cased and stripped of punctuation.
Windows of template words are hash-joined between documents and benchmark items.
Where windows match at the same distance from each other, they form a passage,
and the values in their slots are compared. A window counts if each value is
unchanged or replaced by the new value that most slots with the same old value
got in that passage.

* A number is a word with a digit in it. A unit is one of ``UNITS`` right after a
  number. A name is a capitalised word. One that starts a sentence may be a name
  or not, so windows with such a word are matched under both readings.
* A window needs ``LITERAL`` words that are not placeholders, as one of
  placeholders alone says nothing.
* An item is in a document when ``COVERED`` of its windows are found there with
  consistent slots.
* An item without any such window, because it is short or dense in numbers and
  names, is in a document that holds all its words in order, with the same values
  and arithmetic signs. Case and punctuation do not matter.

Documents send a window to the join only if a bit array of fixed size, filled
from the benchmark, has its bit set. The join is therefore small and also right
for a benchmark of any size. Null texts count as empty.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.llm.tokens import HashedWords, mixed, remembered, slices, text_bytes, windows

WINDOW = 8
LITERAL = 4
COVERED = 0.5
FILTER_BITS = 24
UNITS = frozenset(
    b"mm cm m km in inch inches ft feet foot yd yards mile miles mg g kg gram grams kilogram kilograms oz lb lbs pounds "
    b"ton tons ml l litre litres liter liters s sec seconds min minutes h hour hours day days week weeks month months "
    b"year years percent % dollars euros cents usd eur km/h mph".split()
)

_TITLE, _STOP, _NUMBER, _UNIT, _EMPTY, _FLAGS = (np.uint64(x) for x in (1, 2, 4, 8, 16, 31))
_A_NUMBER, _A_UNIT, _A_NAME = (np.uint64(32 * k) for k in (1, 2, 3))
_EDGES = b"\"'`.,:;!?()[]{}<>*#$%&|~_+=/\\-"
# The edges that change neither a number's value nor a calculation.
_MARKS = b"\"'`,:;!?()[]{}#&|~_\\"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_DIGIT = re.compile(rb"[0-9]")
_SENTENCE_END = re.compile(rb"[.!?][\"')\]]*$")


class TemplateWords(HashedWords):
    """Word to the hash of its plain form, with flags for its possible types in the lowest five bits."""

    def value(self, word: bytes) -> int:
        plain = word.strip(_EDGES)
        # Bytes have the same methods as text for ASCII letters, without decoding.
        text = plain if plain.isascii() else plain.decode("utf-8", "replace")
        lower = plain.lower() if plain.isascii() else text.lower().encode("utf-8", "replace")
        flags = int(text[:1].isupper() and (len(text) == 1 or not text.isupper()))
        if len(plain) < len(word) and _SENTENCE_END.search(word):
            flags |= 2
        if not plain.isalpha() and _DIGIT.search(plain):
            flags |= 4
        unit = lower in UNITS or word in UNITS
        flags |= 8 * unit | 16 * (not plain and not unit)
        return super().value(lower) & ~31 | flags


class ExactWords(HashedWords):
    """Word to the hash of its plain form, with its signs if it is a number or has nothing else; 0 for punctuation."""

    def value(self, word: bytes) -> int:
        plain = word.strip(_EDGES)
        if not plain or _DIGIT.search(plain):
            plain = word.lstrip(_MARKS).rstrip(_MARKS + b"." + b"*" * bool(plain))
        return super().value(plain.decode("utf-8", "replace").lower().encode("utf-8", "replace")) if plain else 0


def template(words: list[bytes], memory: TemplateWords) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The words that count, their template codes, which of them are slots, and which are names only if read so."""
    codes = memory.of(words)
    full = (codes & _EMPTY) == 0
    flags, at = codes[full], np.flatnonzero(full)
    begins = np.ones(len(at), bool)
    stops = np.cumsum((codes & _STOP) > 0)
    begins[1:] = stops[at[1:] - 1] > np.concatenate(([0], stops))[at[:-1]]
    number = (flags & _NUMBER) > 0
    unit = ((flags & _UNIT) > 0) & np.concatenate(([False], number[:-1])) if len(at) else number
    title = ((flags & _TITLE) > 0) & ~number & ~unit
    name = title & ~begins
    out = flags & ~_FLAGS
    for where, code in ((number, _A_NUMBER), (unit, _A_UNIT), (name, _A_NAME)):
        out[where] = code
    return [words[i] for i in at] if len(at) < len(words) else words, out, number | unit | name, title & begins


def exact_runs(codes: np.ndarray, lengths: list[int]) -> np.ndarray:
    """A hash of every run of so many consecutive words, for each of ``lengths``."""
    powers = np.cumprod(np.full(len(codes), _ODD))
    back = np.cumprod(np.full(len(codes), _INVERSE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers)))
    runs = [mixed((sums[n:] - sums[:-n]) * back[: len(codes) - n + 1] + np.uint64(n)) for n in lengths if n <= len(codes)]
    return np.concatenate(runs) if runs else codes[:0]


def template_windows(
    rows: DataFrame, key: str, bits: np.ndarray | None = None, lengths: list[int] | None = None
) -> DataFrame:
    """``key, window, place, slots, offsets, words`` for each window with enough literal words (and its bit in ``bits``).

    ``offsets`` are the slots' places in the window. ``words`` is null except for
    windows that are exact runs of so many words. Those are the runs of the given
    ``lengths``, or without ``lengths`` the whole text if it has no other window.
    """

    def usable(hashes: np.ndarray, slot: np.ndarray) -> np.ndarray:
        filled = np.concatenate(([0], np.cumsum(slot)))
        use = filled[WINDOW:] - filled[:-WINDOW] <= WINDOW - LITERAL
        return use & has_bit(hashes)

    def has_bit(hashes: np.ndarray) -> np.ndarray:
        if bits is None:
            return np.ones(len(hashes), bool)
        return bits[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, exact = remembered(TemplateWords), remembered(ExactWords)
        for batch in slices(batches):
            out = []
            for row, text in zip(batch.column(key).to_pylist(), text_bytes(batch.column("text"))):
                every = text.split()
                words, codes, slot, maybe = template(every, memory)
                hashes, before = windows(codes, WINDOW), len(out)
                readings = [(hashes, slot, usable(hashes, slot))] if len(hashes) else []
                if len(hashes) and maybe.any():
                    hashes, named = windows(np.where(maybe, _A_NAME, codes), WINDOW), slot | maybe
                    touched = np.concatenate(([0], np.cumsum(maybe)))
                    readings.append((hashes, named, usable(hashes, named) & (touched[WINDOW:] > touched[:-WINDOW])))
                for hashes, slot, use in readings:
                    for at in np.flatnonzero(use).tolist():
                        offsets = np.flatnonzero(slot[at : at + WINDOW]).tolist()
                        values = [words[at + k].strip(_EDGES).decode("utf-8", "replace") for k in offsets]
                        out.append((row, int(hashes[at].view(np.int64)), at, values, offsets, None))
                if lengths or lengths is None and len(out) == before:
                    codes = exact.of(every)
                    codes = codes[codes > 0]
                    runs = exact_runs(codes, lengths or [len(codes)] if len(codes) else [])
                    size = len(codes) if lengths is None else None
                    for run in np.unique(runs[has_bit(runs)]).view(np.int64).tolist():
                        out.append((row, run, 0, [], [], size))
            columns = zip(*out) if out else [()] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = [key, "window", "place", "slots", "offsets", "words"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int64()]
    source = rows.select(F.col(key).cast("long").alias(key), F.col("text").cast("string").alias("text"))
    schema = f"{key} long, window long, place long, slots array<string>, offsets array<long>, words long"
    return source.mapInArrow(emit, schema)


def consistent(passage: list[dict]) -> tuple[list[int], int]:
    """The places of a passage's windows that count, and how many different slot values were replaced.

    Each window has its ``place`` in the item, its slots' ``offsets``, and their
    ``old`` and ``new`` values. Where new values are equally frequent, an unchanged
    one comes first. After it, the first one is taken for a number, as two equal
    quantities may become different ones, and none for a name.
    """
    slots = {w["place"] + k: pair for w in passage for k, *pair in zip(w["offsets"], w["old"], w["new"])}
    ways: dict[str, Counter] = defaultdict(Counter)
    for _, (old, new) in sorted(slots.items()):
        ways[old][new] += 1
    allowed = {}
    for old, times in ways.items():
        (new, most), *others = times.most_common(2)
        tied = bool(others) and others[0][1] == most
        clear = not tied or times[old] < most and any(c.isdigit() for c in old)
        allowed[old] = {old, new} if clear else {old}
    places = [w["place"] for w in passage if all(new in allowed[old] for old, new in zip(w["old"], w["new"]))]
    return places, sum(any(new != old for new in times) for old, times in ways.items())


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, covered, changed_slots`` for every benchmark item found in a document.

    ``covered`` is the share of the item's windows found, and ``changed_slots``
    how many different slot values the document replaced.
    """
    items = template_windows(benchmark.where("item_id is not null"), "item_id")
    high = F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("bit")
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[items.select(high).distinct().toArrow().column("bit").to_numpy()] = True
    lengths = sorted(r.words for r in items.where("words is not null").select("words").distinct().collect())

    sizes = items.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    asked = items.select(
        "item_id", "window", F.col("place").alias("item_place"), F.col("slots").alias("old"), F.col("offsets")
    )
    # A passage has each window of its item at most once a reading, so its list is no longer than the item.
    window = F.struct(F.col("item_place").alias("place"), "offsets", "old", F.col("slots").alias("new"))
    passages = (
        template_windows(docs.where("doc_id is not null"), "doc_id", bits, lengths)
        .drop("offsets", "words")
        .join(asked, "window")
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_list(window).alias("passage"))
        .select("doc_id", "item_id", "passage")
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            places, changed = zip(*map(consistent, batch.column("passage").to_pylist())) if batch.num_rows else ((), ())
            columns = [batch.column(0), batch.column(1), pa.array(places, pa.list_(pa.int64())), pa.array(changed, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "item_id", "places", "changed"])

    return (
        passages.mapInArrow(judge, "doc_id long, item_id long, places array<long>, changed long")
        .select("doc_id", "item_id", "changed", F.explode("places").alias("place"))
        .groupBy("doc_id", "item_id")
        .agg(F.countDistinct("place").alias("found"), F.max("changed").alias("changed_slots"))
        .join(sizes, "item_id")
        .withColumn("covered", F.col("found") / F.col("windows"))
        .where(F.col("covered") >= COVERED)
        .select("doc_id", "item_id", "covered", "changed_slots")
    )
