"""Compresses vectors to short codes by clustering their parts, with metric trees.

Every component ``x`` becomes the integer ``floor(1024 * x)``. Vectors are cut into
``PARTS`` consecutive parts. Each part position has a codebook of at most ``ENTRIES``
entries, at first the parts of the vectors with the smallest ids. A few rounds assign
each part to its nearest entry and move the entry to the mean of its parts, rounded
down. The code names the entry of each part.

Each block of vectors is stored once, with a tree of balls over each of its parts. The
trees are built from the middle out: anchors take the points nearest to them, anchors
are merged upwards into larger balls and divided downwards. A ball caches the sum and
number of its points. A search hands a ball's candidate entries down to the balls
inside it and drops those that no point of the ball can be nearest to. When one
is left, the whole ball goes to it by its cached sum. Only points in balls that stay
disputed are compared one by one. The distances that decide are exact integers, so the
result does not depend on how rows are spread over blocks.

Rows whose vector is null, or holds a null or non-finite component, are left out, and so are
vectors whose length is not that of the vector with the smallest id. Integers
beyond +-2**21 count as that bound, which keeps distances exact. Rows without an id come last.
With fewer than ``ENTRIES`` vectors the codebooks are shorter. Repeated rows each get a row.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.llm.tokens import slices
from fillflow.storage import written_back

SCALE = 1024
BOUND = 2.0**21
PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_ROWS = 2048
LEAF_POINTS = 48

_TREE = "struct<points: binary, nodes: binary, sums: binary, radii: binary>"
_TREES = pa.list_(pa.struct([(name, pa.binary()) for name in ("points", "nodes", "sums", "radii")]))
# Added to the radius when candidates are dropped: far more than rounding errors of distances.
_SLACK = 1e-3


def integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -BOUND, BOUND)


def part_slices(length: int) -> list[slice]:
    edges = [length * k // PARTS for k in range(PARTS + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """The rows of ``points`` divided among about sqrt(n) anchors, each taking those nearest to it.

    Each new anchor is the point farthest from its own. One group means that all points are equal.
    """
    owner = np.zeros(len(points), np.int64)
    distance = ((points - points[0]) ** 2).sum(axis=1)
    for anchor in range(1, int(len(points) ** 0.5) + 1):
        far = int(distance.argmax())
        if distance[far] == 0:
            break
        to_new = ((points - points[far]) ** 2).sum(axis=1)
        stolen = to_new < distance
        owner[stolen] = anchor
        distance[stolen] = to_new[stolen]
    return [rows for rows in (np.flatnonzero(owner == a) for a in range(owner.max() + 1)) if len(rows)]


def _merged(points: np.ndarray, groups: list[np.ndarray]) -> list:
    """The groups as a binary tree of nested lists: the two balls that fit in the smallest ball are merged first."""
    size = len(groups)
    centres = np.array([points[g].mean(axis=0) for g in groups])
    weights = np.array([len(g) for g in groups], np.float64)
    radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centres)])
    trees = [_divided(points, g) for g in groups]

    def reach(i: int) -> np.ndarray:
        return np.sqrt(((centres - centres[i]) ** 2).sum(axis=1)) + radii + radii[i]

    cost = np.array([reach(i) for i in range(size)])
    np.fill_diagonal(cost, np.inf)
    for _ in range(size - 1):
        a, b = divmod(int(cost.argmin()), size)
        centre = (centres[a] * weights[a] + centres[b] * weights[b]) / (weights[a] + weights[b])
        radii[a] = max(np.sqrt(((centres[i] - centre) ** 2).sum()) + radii[i] for i in (a, b))
        centres[a], weights[a], trees[a] = centre, weights[a] + weights[b], [trees[a], trees[b]]
        gone = np.isinf(cost[a]) & (np.arange(size) != a)
        row = np.where(gone, np.inf, reach(a))
        row[a] = row[b] = np.inf
        cost[a], cost[:, a] = row, row
        cost[b], cost[:, b] = np.inf, np.inf
        last = a
    return trees[last]


def _divided(points: np.ndarray, rows: np.ndarray) -> np.ndarray | list:
    """A tree over some rows of ``points``: the rows themselves when they are few or all equal."""
    if len(rows) <= LEAF_POINTS:
        return rows
    groups = _anchors(points[rows])
    return rows if len(groups) == 1 else _merged(points, [rows[g] for g in groups])


class BallTree:
    """Points in the order of the tree's leaves, and balls as ranges of them, each behind its parent.

    ``nodes`` holds start, end, parent, depth and whether the ball is a leaf.
    """

    def __init__(self, points: np.ndarray, nodes: np.ndarray, sums: np.ndarray, radii: np.ndarray, rows: np.ndarray):
        self.points, self.nodes, self.sums, self.radii, self.rows = points, nodes, sums, radii, rows
        self.counts = nodes[:, 1] - nodes[:, 0]

    @classmethod
    def build(cls, points: np.ndarray) -> "BallTree":
        rows, nodes, stack, end = [], [], [(_divided(points, np.arange(len(points))), -1, 0)], 0
        while stack:
            tree, parent, depth = stack.pop()
            leaf = isinstance(tree, np.ndarray)
            nodes.append([end, end + len(tree) if leaf else -1, parent, depth, leaf])
            if leaf:
                rows.append(tree)
                end += len(tree)
            else:
                stack += [(child, len(nodes) - 1, depth + 1) for child in reversed(tree)]
        for node in reversed(nodes):
            if node[2] >= 0:
                nodes[node[2]][1] = max(nodes[node[2]][1], node[1])
        rows = np.concatenate(rows)
        ordered = points[rows]
        sums = np.array([ordered[a:b].sum(axis=0) for a, b, *_ in nodes])
        radii = np.array(
            [np.sqrt(((ordered[a:b] - s / (b - a)) ** 2).sum(axis=1).max()) for (a, b, *_), s in zip(nodes, sums)]
        )
        return cls(ordered, np.array(nodes, np.int32), sums, radii, rows)

    def stored(self) -> dict:
        points = np.column_stack([self.rows, self.points]).astype(np.int32)
        arrays = {"points": points, "nodes": self.nodes, "sums": self.sums, "radii": self.radii}
        return {name: a.tobytes() for name, a in arrays.items()}

    @classmethod
    def read(cls, stored: dict) -> "BallTree":
        radii = np.frombuffer(stored["radii"])
        sums = np.frombuffer(stored["sums"]).reshape(len(radii), -1)
        nodes = np.frombuffer(stored["nodes"], np.int32).reshape(len(radii), -1)
        points = np.frombuffer(stored["points"], np.int32).reshape(-1, sums.shape[1] + 1)
        return cls(points[:, 1:].astype(np.float64), nodes, sums, radii, points[:, 0])

    def candidates(self, entries: np.ndarray) -> np.ndarray:
        """Per ball, which entries may be the nearest of one of its points."""
        centres = self.sums / self.counts[:, None]
        squares = np.zeros((len(centres), len(entries)))
        for at in range(entries.shape[1]):
            squares += (centres[:, at, None] - entries[:, at]) ** 2
        distance = np.sqrt(squares)
        kept = np.ones(distance.shape, bool)
        for depth in range(self.nodes[:, 3].max() + 1):
            at = np.flatnonzero(self.nodes[:, 3] == depth)
            inherited = kept[self.nodes[at, 2]] if depth else kept[at]
            nearest = np.where(inherited, distance[at], np.inf).min(axis=1)
            kept[at] = inherited & (distance[at] <= (nearest + 2 * self.radii[at] + _SLACK)[:, None])
        return kept

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entry of each point in tree order, and sum and number of the points of each entry."""
        kept = self.candidates(entries)
        owned = kept.sum(axis=1) == 1
        code = np.empty(len(self.points), np.int64)
        sums, counts = np.zeros(entries.shape), np.zeros(len(entries))
        norms = (entries**2).sum(axis=1)
        disputed = np.zeros(len(code), bool)
        for node in np.flatnonzero(owned | (self.nodes[:, 4] == 1)):
            start, end, parent = self.nodes[node, :3]
            if parent >= 0 and owned[parent]:
                continue
            open_ = np.flatnonzero(kept[node])
            if owned[node]:
                code[start:end] = open_[0]
                sums[open_[0]] += self.sums[node]
                counts[open_[0]] += self.counts[node]
            else:
                distance = norms[open_] - 2 * (self.points[start:end] @ entries[open_].T)
                code[start:end] = open_[distance.argmin(axis=1)]
                disputed[start:end] = True
        single = code[disputed]
        counts += np.bincount(single, minlength=len(entries))
        for at in range(entries.shape[1]):
            sums[:, at] += np.bincount(single, self.points[disputed, at], len(entries))
        return code, sums, counts


def complete_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, label, vector`` of the rows whose vector has numbers only."""
    rows = vectors.select("vec_id", "label", F.col(column).cast("array<double>").alias("vector"))
    top = F.lit(float("inf"))
    return rows.where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < top, F.lit(False))))


def first_codebooks(rows: DataFrame) -> list[np.ndarray]:
    """Per part, the parts of the vectors with the smallest ids."""
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    vectors = integers(np.array([r.vector for r in first if len(r.vector) == len(first[0].vector)]))
    return [vectors[:, part] for part in part_slices(vectors.shape[1])] if len(first) else []


def build_trees(rows: DataFrame, length: int) -> DataFrame:
    """Blocks of vectors of one ``length``: their ids and labels, and a tree over each part."""
    label = rows.schema["label"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK_ROWS):
            vectors = integers(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
            trees = [BallTree.build(vectors[:, part]).stored() for part in part_slices(length)]
            lists = [pa.ListArray.from_arrays([0, len(vectors)], batch.column(c)) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([trees], _TREES)], ["vec_ids", "labels", "trees"])

    whole = rows.where(F.size("vector") == length)
    return whole.mapInArrow(build, f"vec_ids array<long>, labels array<{label}>, trees array<{_TREE}>")


def _totals(blocks: DataFrame, codebooks: list[np.ndarray]) -> dict[int, int]:
    """Sums and numbers of each entry's parts, by position in the joined codebooks with a column for the number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(c), c.shape[1] + 1)) for c in codebooks]
        for batch in slices(batches, 1):
            for total, entries, tree in zip(totals, codebooks, batch.column("trees")[0].as_py()):
                _, sums, counts = BallTree.read(tree).assign(entries)
                total += np.column_stack([sums, counts])
        flat = np.concatenate([t.ravel() for t in totals]).astype(np.int64)
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["cell", "total"])

    cells = blocks.select("trees").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total"))
    return dict(cells.collect())


def moved(codebooks: list[np.ndarray], totals: dict[int, int]) -> list[np.ndarray]:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    out, start = [], 0
    for entries in codebooks:
        shape = len(entries), entries.shape[1] + 1
        cells = np.array([totals.get(start + k, 0) for k in range(shape[0] * shape[1])], np.int64).reshape(shape)
        used = cells[:, -1] > 0
        new = entries.copy()
        new[used] = cells[used, :-1] // cells[used, -1:]
        out.append(new)
        start += cells.size
    return out


def encode(blocks: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vec_id, label, code, error`` of every vector in the blocks."""
    label = blocks.schema["labels"].dataType.elementType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            ids, labels = (batch.column(c).flatten() for c in ("vec_ids", "labels"))
            codes, errors = np.empty((len(ids), PARTS), np.uint8), np.zeros(len(ids))
            for at, (entries, stored) in enumerate(zip(codebooks, batch.column("trees")[0].as_py())):
                tree = BallTree.read(stored)
                found = tree.assign(entries)[0]
                codes[tree.rows, at] = found
                errors[tree.rows] += ((tree.points - entries[found]) ** 2).sum(axis=1)
            texts = [row.tobytes().hex() for row in codes]
            columns = [ids, labels, pa.array(texts, pa.string()), pa.array(errors.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(code, f"vec_id long, label {label}, code string, error long")


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    numbers = (str(int(x)) for entries in codebooks for x in entries.ravel())
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """The code and squared error of every complete vector, and the codebooks."""
    rows = complete_vectors(vectors)
    codebooks = first_codebooks(rows)
    blocks = written_back(build_trees(rows, sum(c.shape[1] for c in codebooks)), "vector_trees")
    for _ in range(rounds if codebooks else 0):
        codebooks = moved(codebooks, _totals(blocks, codebooks))
    return written_back(encode(blocks, codebooks), "vector_codes"), codebooks


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the summed error of the rows with the same label; rows without one count together."""
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
