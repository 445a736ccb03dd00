"""Exact deduplication against a history of texts, looked up through minimal perfect hashing.

Texts are equal when they are the same after all ASCII white space is removed.
Every text becomes a SHA-256 digest. The history is the set of distinct digests
with the row that won each of them. It is stored as an index in shards. Each
shard numbers its ``n`` digests from 0 to ``n - 1`` with a minimal perfect hash
function, and slot ``i`` holds the full digest and its winner. A look-up
computes one slot and compares all 32 bytes. Digests that are not in the
history are grouped among themselves.

A digest that a thousandth of all rows or more share (there can be at most a
thousand of these) is looked up where its rows are, so a text with millions of
copies does not meet in one task.

Null texts count as empty. Of equal texts the row with the most characters in
the original text wins, then the smallest id; a row without id wins only when
no other row has that text. Rows that repeat an id are all returned.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.llm.tokens import mixed, slices, text_bytes
from fillflow.storage import written_back

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ROWS_PER_SHARD = 50_000
HOT_SHARE = 1000

_INDEX = "shard int, sizes array<int>, bits binary, digests binary, keep_ids array<long>, group_sizes array<long>"
_FOUND = "doc_id long, digest binary, n_points long, keep_id long, group_size long"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the digest of the text without white space, and the text's length in characters."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = text_bytes(batch.column("text"))
            digests = [hashlib.sha256(t.translate(None, WHITE_SPACE)).digest() for t in texts]
            points = pc.fill_null(pc.utf8_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), points],
                ["doc_id", "digest", "n_points"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(digest, "doc_id long, digest binary, n_points long")


def winners(digests: DataFrame) -> DataFrame:
    """Each distinct digest with the id of the row that wins it and the number of its rows."""
    order = F.struct(-F.col("n_points"), F.col("doc_id").isNull(), F.col("doc_id"))
    grouped = digests.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return grouped.select("digest", F.col("first.doc_id").alias("keep_id"), "group_size")


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    a, b = keys[:, level % 2], keys[:, 2 + level % 2]
    return (mixed(a + np.uint64(level + 1) * (b | np.uint64(1))) % np.uint64(size)).astype(np.int64)


def _as_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint64).reshape(-1, 4)


class PerfectHash:
    """A minimal perfect hash function of distinct digests, as bit arrays by level.

    On each level a digest that is alone at its position sets the bit there and
    is placed; the others go to the next level. A digest's slot is the number of
    set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: bytes):
        self.sizes = sizes
        self.bits = np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(sizes)).astype(bool)
        self.rank = np.cumsum(self.bits) - 1

    @classmethod
    def build(cls, digests: bytes) -> "PerfectHash":
        left, sizes, levels = _as_keys(digests), [], []
        while len(left):
            if len(levels) > 200:
                raise ValueError("digests must be distinct")
            size = 2 * len(left) + 1
            at = _positions(left, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        packed = np.packbits(np.concatenate(levels)).tobytes() if levels else b""
        return cls(sizes, packed)

    def slots(self, digests: bytes) -> np.ndarray:
        """The slot of each digest; for digests that were not built in, -1 or any slot."""
        keys = _as_keys(digests)
        slot, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + _positions(keys[left], level, size)
            hit = self.bits[at]
            slot[left[hit]] = self.rank[at[hit]]
            left, start = left[~hit], start + size
        return slot


class Shard:
    """One shard of the index: the hash function, and full digests and winners by slot."""

    def __init__(self, sizes, bits, digests, keep_ids, group_sizes):
        self.hash = PerfectHash(sizes, bits)
        self.digests = np.frombuffer(digests, "S32") if digests else np.empty(0, "S32")
        self.raw = _as_keys(digests)
        self.keep_ids, self.group_sizes = keep_ids, group_sizes

    @staticmethod
    def columns(digests: list[bytes], keep_ids: list, group_sizes: list) -> tuple:
        """The shard's stored form."""
        joined = b"".join(digests)
        function = PerfectHash.build(joined)
        order = np.argsort(function.slots(joined))
        return (
            function.sizes,
            np.packbits(function.bits).tobytes(),
            _as_keys(joined)[order].tobytes(),
            [keep_ids[i] for i in order],
            [group_sizes[i] for i in order],
        )

    def look_up(self, digests: list[bytes]) -> tuple[list, list]:
        """Winner and group size of each digest; group size is None where the history lacks it."""
        joined = b"".join(digests)
        slots = self.hash.slots(joined)
        if not len(self.raw):
            return [None] * len(slots), [None] * len(slots)
        same = (slots >= 0) & (self.raw[slots] == _as_keys(joined)).all(axis=1)
        keep = [self.keep_ids[s] if ok else None for s, ok in zip(slots, same)]
        return keep, [self.group_sizes[s] if ok else None for s, ok in zip(slots, same)]


def _shard_of(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """The index of ``history`` (rows as from ``winners``), one row per shard."""

    def build(group: pa.Table) -> pa.Table:
        columns = Shard.columns(*(group.column(c).to_pylist() for c in ("digest", "keep_id", "group_size")))
        values = [[group.column("shard")[0].as_py()], *([c] for c in columns)]
        types = [pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        names = ["shard", "sizes", "bits", "digests", "keep_ids", "group_sizes"]
        return pa.table([pa.array(v, t) for v, t in zip(values, types)], names)

    return history.withColumn("shard", _shard_of(shards)).groupBy("shard").applyInArrow(build, _INDEX)


def _found(batch: pa.RecordBatch, shard: Shard | None) -> pa.RecordBatch:
    n = batch.num_rows
    keep, sizes = shard.look_up(batch.column("digest").to_pylist()) if shard else ([None] * n, [None] * n)
    columns = [batch.column(c) for c in ("doc_id", "digest", "n_points")]
    names = ["doc_id", "digest", "n_points", "keep_id", "group_size"]
    return pa.record_batch([*columns, pa.array(keep, pa.int64()), pa.array(sizes, pa.int64())], names)


def look_up(digests: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``digests`` with ``keep_id`` and ``group_size`` from the index, null where it lacks the digest.

    Rows are sorted behind the index row of their shard, so a task holds one
    shard of the index and one batch of rows at a time.
    """
    names = ("sizes", "bits", "digests", "keep_ids", "group_sizes")
    rows = digests.withColumn("shard", _shard_of(shards)).withColumn("kind", F.lit(1))
    both = rows.unionByName(index.withColumn("kind", F.lit(0)), allowMissingColumns=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, at = None, None
        for batch in batches:
            keys = batch.column("shard").to_numpy()
            kinds = batch.column("kind").to_numpy()
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(kinds) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if kinds[start] == 0:
                    shard, at = Shard(*(batch.column(c)[start].as_py() for c in names)), keys[start]
                else:
                    yield _found(batch.slice(start, end - start), shard if at == keys[start] else None)

    return both.repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(search, _FOUND)


def group_new(digests: DataFrame) -> DataFrame:
    """Rows outside the history with the winner and size of their own group."""
    return digests.join(winners(digests), "digest")


def deduplicate(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The history holds the texts that occur more than once. Texts that occur
    once are not in it and form groups of their own.
    """
    digests = written_back(text_digests(docs), "text_digests")
    history = written_back(winners(digests).where("group_size > 1"), "text_history")
    rows = digests.count()

    hot_rows = history.where(F.col("group_size") * HOT_SHARE >= rows).toArrow()
    columns = Shard.columns(*(hot_rows.column(c).to_pylist() for c in ("digest", "keep_id", "group_size")))

    def search_hot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(*columns)
        for batch in batches:
            yield _found(batch, shard)

    hot = digests.mapInArrow(search_hot, _FOUND)
    rest = hot.where("group_size is null").drop("keep_id", "group_size")
    # The history is smaller than the rows to look up, so their number decides.
    shards = rows // ROWS_PER_SHARD + 1
    looked_up = written_back(look_up(rest, build_index(history, shards), shards), "text_lookups")
    new = group_new(looked_up.where("group_size is null").drop("keep_id", "group_size"))
    found = hot.where("group_size is not null").unionByName(looked_up.where("group_size is not null"))
    return found.unionByName(new).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
