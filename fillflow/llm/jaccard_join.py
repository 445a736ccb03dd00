"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Documents and shingles form a sparse incidence matrix, and the product of that
matrix with its transpose holds the number of shingles each pair shares. The
product is computed in blocks, and only where a pair can still be similar:

* Columns are put in one fixed order, rare shingles first. Two documents whose
  similarity reaches the threshold must share a shingle in the first
  ``n - ceil(threshold * n) + 1`` of their own ``n``, so the product starts with
  these columns only.
* A pair is dropped when its sizes, or a lower bound on the number of shingles
  the two do not share, rule the threshold out. The bound is the number of
  differing bits of two parity bitmaps: a shingle in both changes nothing.
* The first column that two documents share leaves room for the overlap they need
  after it, in both. Pairs are taken only from columns where that is so, and only
  from the first of the columns that the same documents share.
* For the pairs that are left, the overlap is counted over all columns.

Documents with equal sets are one class, and only classes are compared. A group
of many near copies would still hold all pairs. So each column first links its
classes with its smallest one. Then only classes that are not connected yet are
compared with each other, in blocks of bounded size.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillflow.llm.components import components
from fillflow.llm.tokens import HashedWords, lower_words, remembered, shingle_set, slices, text_bytes
from fillflow.storage import written_back

BITMAP_BITS = 1024
# The column order comes from one in so many documents. It changes the cost and never the result.
ORDER_SAMPLE = 16
MOST_FREQUENT = 200_000
BLOCK_ROWS = 4096

_FREQUENT = np.uint64(1 << 62)


def _sets(batch: pa.RecordBatch, words: int, memory: HashedWords) -> list[np.ndarray]:
    return [shingle_set(memory.of(lower_words(t)), words) for t in text_bytes(batch.column("text"))]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """The shingles that most documents of a sample hold, the most frequent last (at most ``MOST_FREQUENT``)."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = remembered(HashedWords)
        for batch in slices(batches):
            found, counts = np.unique(np.concatenate(_sets(batch, words, memory)), return_counts=True)
            yield pa.record_batch([found.view(np.int64), counts], ["shingle", "n"])

    sample = _texts(docs).where(F.pmod(F.xxhash64("doc_id"), F.lit(ORDER_SAMPLE)) == 0)
    counts = sample.mapInArrow(emit, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where("n > 2").orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toArrow()
    return top.column("shingle").to_numpy()[::-1].view(np.uint64)


def incidence(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document: size and signature of its set, parity bitmap, and its first columns in the fixed order."""
    by_hash = np.argsort(frequent)
    ordered = frequent[by_hash]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = remembered(HashedWords)
        for batch in slices(batches):
            sizes, signatures, bitmaps, columns = [], [], [], []
            for shingles in _sets(batch, words, memory):
                n = len(shingles)
                keys = shingles >> np.uint64(2)
                if len(ordered):
                    at = np.minimum(np.searchsorted(ordered, shingles), len(ordered) - 1)
                    keys = np.where(ordered[at] == shingles, _FREQUENT | by_hash[at].astype(np.uint64), keys)
                keys.sort()
                bits = np.bincount((shingles % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS) & 1
                sizes.append(n)
                signatures.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bitmaps.append(np.packbits(bits.astype(np.uint8)).tobytes())
                columns.append(keys[: n + (-percent * n) // 100 + 1 if n else 0].view(np.int64))
            offsets = np.cumsum([0, *map(len, columns)], dtype=np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(columns)))
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(signatures, pa.binary()),
                    pa.array(bitmaps, pa.binary()),
                    prefix,
                ],
                ["doc_id", "n", "signature", "bitmap", "columns"],
            )

    schema = "doc_id long, n long, signature binary, bitmap binary, columns array<long>"
    return _texts(docs).mapInArrow(rows, schema)


def _least_overlap(n: Column, m: Column, percent: int) -> Column:
    """The fewest shared shingles with which sets of these sizes reach the threshold."""
    return F.ceil(F.lit(percent) * (n + m) / F.lit(100 + percent))


def _sizes_fit(n: Column, m: Column, percent: int) -> Column:
    return F.lit(100) * F.least(n, m) >= F.lit(percent) * F.greatest(n, m)


def _parities(shingles: np.ndarray) -> bytes:
    """A parity bitmap of at least half as many bits as there are shingles, so that it tells long texts apart too."""
    size = max(64, 1 << (len(shingles) // 2).bit_length())
    bits = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def _bits_apart(left: bytes, right: bytes) -> int:
    """The number of bits in which two bitmaps differ, the longer one folded to the length of the other."""
    x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    length = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(b.reshape(-1, length), axis=0) for b in (x, y))
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))


def _with_both(pairs: DataFrame, values: DataFrame, names: list[str]) -> DataFrame:
    """``a, b`` and the columns ``names`` of both nodes, as ``left_`` and ``right_`` columns."""
    for side, prefix in (("a", "left_"), ("b", "right_")):
        pairs = pairs.join(values.select(F.col("node").alias(side), *(F.col(n).alias(prefix + n) for n in names)), side)
    return pairs


def similar_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose overlap over all columns reaches the threshold.

    Whole sets are sent only for pairs that bitmaps in proportion to the sets leave possible.
    """

    def of_nodes(nodes: DataFrame, name: str, kind: str, value: Callable[[np.ndarray], bytes]) -> DataFrame:
        def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            memory = remembered(HashedWords)
            for batch in slices(batches):
                found = _sets(batch, words, memory)
                sizes, data = pa.array(map(len, found), pa.int64()), pa.array(map(value, found), pa.binary())
                yield pa.record_batch([batch.column("doc_id"), sizes, data], ["node", "n", kind])

        ids = nodes.select(F.col("a").alias("doc_id")).union(nodes.select("b")).distinct()
        needed = _texts(docs).join(ids, "doc_id", "left_semi")
        return written_back(needed.mapInArrow(values, f"node long, n long, {kind} binary"), name).dropDuplicates(["node"])

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total = np.add(*(batch.column(c).to_numpy() for c in ("left_n", "right_n")))
            most = total - 2 * -(-percent * total // (100 + percent))
            apart = map(_bits_apart, *(batch.column(c).to_pylist() for c in ("left_parities", "right_parities")))
            near = np.fromiter(apart, np.int64, batch.num_rows) <= most
            yield batch.select(["a", "b"]).filter(pa.array(near))

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            keep = []
            for left, right in zip(*(batch.column(c).to_pylist() for c in ("left_shingles", "right_shingles"))):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sketches = of_nodes(pairs, "set_parities", "parities", _parities)
    near = _with_both(pairs, sketches, ["n", "parities"]).mapInArrow(possible, "a long, b long")
    near = written_back(near, "possible_pairs")
    whole = of_nodes(near, "shingle_sets", "shingles", np.ndarray.tobytes)
    return _with_both(near, whole, ["shingles"]).mapInArrow(overlaps, "a long, b long")


_COMPARED = ("node", "component", "n", "after")


def _unconnected(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs within a column that are in different components and that no bound rules out.

    ``entries`` has ``key, node, component, n, bitmap``, the number ``after`` of the
    node's columns from this one on, and the column's number of rows ``rows``. A column of many rows is cut into blocks, and each pair of
    blocks is compared on its own.
    """
    blocks = F.ceil(F.col("rows") / F.lit(BLOCK_ROWS)).cast("int")
    dealt = (
        entries.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select(*(F.col(c).cast("long").alias(c) for c in ("key", "low", "high", "block", *_COMPARED)), "bitmap")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            parts = [b for b in (held, batch) if b is not None]
            if not parts:
                continue
            rows = pa.Table.from_batches(parts).combine_chunks()
            ends = _group_ends(*(rows.column(c).to_numpy() for c in ("key", "low", "high")))
            # The last group may go on in the next batch.
            cut = rows.num_rows if batch is None else int(np.searchsorted(ends, rows.num_rows))
            held = next(iter(rows.slice(cut).to_batches()), None)
            a, b = _possible_pairs(rows.slice(0, cut), ends[:cut], percent)
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    ordered = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def _group_ends(*keys: np.ndarray) -> np.ndarray:
    """For each row of sorted keys, where its group ends."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    starts = np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1
    edges = np.concatenate(([0], starts, [len(keys[0])]))
    return np.repeat(edges[1:], np.diff(edges))


def _possible_pairs(rows: pa.Table, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within groups that are in different components and that no bound rules out."""
    names = (*_COMPARED, "low", "high", "block")
    node, component, n, after, low, high, block = (rows.column(c).to_numpy() for c in names)
    bits = np.frombuffer(b"".join(rows.column("bitmap").to_pylist()), np.uint64).reshape(-1, BITMAP_BITS // 64)
    found, first, step = [np.empty((2, 0), np.int64)], np.arange(len(node)), 0
    while len(first):
        step += 1
        first = first[first + step < ends[first]]
        i, j = first, first + step
        fit = (component[i] != component[j]) & (100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j]))
        fit &= (low[i] == high[i]) | (block[i] != block[j])
        i, j = i[fit], j[fit]
        total = n[i] + n[j]
        least = -(-percent * total // (100 + percent))
        room = np.minimum(after[i], after[j]) >= least
        i, j, total, least = i[room], j[room], total[room], least[room]
        apart = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
        near = apart <= total - 2 * least
        found.append(np.sort([node[i[near]], node[j[near]]], axis=0))
    a, b = np.unique(np.concatenate(found, axis=1), axis=1)
    return a, b


def shared_columns(columns: DataFrame) -> DataFrame:
    """The rows ``node, place, key`` of columns with several nodes, with the column's ``least`` node and number of ``rows``.

    A passage that documents share fills many columns with the same nodes. All of them order these columns alike, so the first
    one leaves each pair the most room after it, and stands for the others.
    """
    # Both uses of the repartitioned rows read the same columns, so they share one shuffle.
    dealt = columns.select("key", "node", "place").where("key is not null").repartition("key")
    nodes = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"nodes_{k}") for k in range(2)]
    counted = dealt.groupBy("key").agg(
        F.min("node").alias("least"), F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"), *nodes
    )
    same = counted.where("rows > 1").groupBy("least", "rows", "nodes_0", "nodes_1")
    return dealt.join(same.agg(F.min_by("key", "first").alias("key")).select("key", "least", "rows"), "key")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their shared shingles are at least
    ``percent`` % of all their shingles. A component is everything that links
    reach, named by its smallest id. Rows may repeat, but different texts need
    different ids. A text with fewer words than a shingle is one shingle. A null
    text, or one without words, has none and links with nothing.
    """
    rows = written_back(incidence(docs, words, percent, frequent_shingles(docs, words)), "incidence")
    classes = rows.where("n > 0").groupBy("signature").agg(F.min("doc_id").alias("node"), F.first("n").alias("n"))
    classes = written_back(classes.where("node is not null"), "shingle_classes")
    chosen = rows.select("doc_id", "signature", "columns").join(
        classes.select(F.col("node").alias("doc_id"), "signature"), ["doc_id", "signature"]
    )

    columns = chosen.select(F.col("doc_id").alias("node"), F.posexplode("columns").alias("place", "key"))
    shared = shared_columns(columns)
    sized = shared.join(classes.select("node", "n"), "node").withColumn("after", F.col("n") - F.col("place"))
    entries = written_back(sized.drop("place"), "shared_columns")

    bitmaps = rows.select(F.col("doc_id").alias("node"), F.col("n").alias("size"), "bitmap").dropDuplicates(["node"])
    stars = entries.where("node <> least").select(F.col("least").alias("a"), F.col("node").alias("b"), "n").distinct()
    apart = F.lit(0)
    for start in range(0, BITMAP_BITS // 8, 8):
        word = lambda side: F.conv(F.hex(F.substring(side, start + 1, 8)), 16, -10).cast("long")
        apart = apart + F.bit_count(word("left").bitwiseXOR(word("right")))
    m = F.col("size")
    likely = (
        stars.join(bitmaps.select(F.col("node").alias("a"), "size", F.col("bitmap").alias("left")), "a")
        .where(_sizes_fit(F.col("n"), m, percent))
        .join(bitmaps.select(F.col("node").alias("b"), F.col("bitmap").alias("right")), "b")
        .where(apart <= F.col("n") + m - 2 * _least_overlap(F.col("n"), m, percent))
        .select("a", "b")
    )
    links = written_back(similar_pairs(written_back(likely, "likely_pairs"), docs, words, percent), "links")
    found = written_back(components(links), "components")

    placed = entries.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_rows = placed.join(mixed.where("low < high").select("key"), "key").join(bitmaps.drop("size"), "node")
    others = written_back(_unconnected(open_rows, percent), "likely_pairs")
    more = written_back(similar_pairs(others, docs, words, percent), "links")
    found = written_back(components(links.union(more)), "components") if more.head(1) else found

    named = classes.join(found, "node", "left").select("signature", F.coalesce("component", "node").alias("component"))
    return rows.join(named, "signature", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )
