"""Words of a text and hashes of word windows, for functions that work on Arrow batches.

Words are the runs of characters between ASCII white space, taken from the
UTF-8 bytes: ``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at the
six ASCII white-space characters only.
"""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows handled at once inside a task, so that working memory does not follow the Arrow batch.
SLICE_ROWS = 1024

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(
    rows: DataFrame,
    text: str,
    keep: dict[str, Column],
    start: Callable[[], Callable[[pa.Array], dict]],
    added: str,
    slice_rows: int = SLICE_ROWS,
    text_as: str | None = None,
) -> DataFrame:
    """The columns that ``keep`` names, the text itself as ``text_as`` if given, and columns computed from the column ``text`` of the same row.

    ``start`` is called once in each task. What it returns takes the texts of a
    slice of rows and gives the columns that ``added`` declares, by name.
    """
    names = list(keep)
    source = rows.select(*(c.alias(n) for n, c in keep.items()), F.col(text).cast("string").alias("_text"))
    carried = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema if f.name != "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in slices(batches, slice_rows):
            kept = {name: batch.column(name) for name in names}
            if text_as:
                kept[text_as] = batch.column("_text")
            yield pa.RecordBatch.from_pydict(kept | compute(batch.column("_text")))

    if text_as:
        carried += f"`{text_as}` string, "
    return source.mapInArrow(run, carried + added)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def lower_words(text: bytes) -> list[bytes]:
    return text.lower().split()


class HashedWords(dict):
    """Word to 64-bit hash, remembered for up to ``limit`` words."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.value(word)
        return value

    def value(self, word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(word)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@cache
def remembered(kind: type[HashedWords]) -> HashedWords:
    """One word memory of a kind per Python worker, so later tasks know the words of earlier ones."""
    return kind()


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits spread, so that any bits of them can serve as a hash."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each window of ``n`` consecutive values; none when there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    out = hashes[:count].copy()
    for k in range(1, n):
        out = mixed(out * _FACTOR + hashes[k : k + count])
    return out


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct ``n``-word shingles; a shorter text is one shingle, an empty one has none."""
    return np.unique(windows(hashes, min(n, len(hashes)))) if len(hashes) else hashes
