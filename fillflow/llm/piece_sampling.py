"""Sampled subword segmentations of texts, and their lossless decoding.

The vocabulary of a SentencePiece model spans a lattice over each text: every
way to cut it into pieces is a path. Forward filtering sums the weight of all
paths up to each position, and backward sampling then draws one path with
probability proportional to its weight. The draws depend only on the row's key,
the seed and the place in the text, so a row gets the same segmentation in any
partition and on any retry.

No piece of the vocabulary reaches over the start of a run of spaces, over a line
break, or from a letter to a punctuation mark, so the lattice is a chain of
independent parts there. The forward
sums of each distinct part are computed once and kept for later rows.

A piece at rank ``r`` of the vocabulary weighs ``(r + 2.7) ** -sharpness``, since
the model's own scores only give the order of its merges. Characters outside the
vocabulary, the space symbol itself included, become byte pieces. Decoding
therefore returns exactly the text that was encoded. A null text has null pieces,
and an empty one has none.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillflow.llm.tokens import mixed, slices

SPACE = "▁"
SHARPNESS = 1.0
MOST_EDGES = 4_000_000
SLICE_ROWS = 256

# Where a text falls into independent parts: at spaces, line breaks, and marks right after a letter.
_LETTER, _MARK = r"[^\W\d_²]", r"[,.;:!?%*&$#|]"
_PART = re.compile(rf" *{_LETTER}+(?={_MARK})| +[^ \n]*|[^ \n]+|\n")
_ACROSS = re.compile(rf"\n|[^ ] |{_LETTER}{_MARK}")
_ROW, _STEP, _FACTOR = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0xC2B2AE3D27D4EB4F))
# Probabilities are multiples of this, so a draw does not depend on what else a task has sampled.
_GRID = 2.0**-24


class Vocabulary:
    """The pieces of a SentencePiece model file.

    ``content`` is what each piece stands for, and ``ranked`` the ids of all
    pieces that are not special and not single bytes, in order.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.digest = hashlib.sha256(model.serialized_model_proto()).digest()
        self.content, self.ranked, self.bytes = [b""] * model.get_piece_size(), [], {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.content[i] = bytes([int(piece[3:5], 16)])
                self.bytes[self.content[i]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.content[i] = piece.replace(SPACE, " ").encode()
                self.ranked.append(i)
                if _ACROSS.search(piece.replace(SPACE, " ")):
                    raise ValueError(f"piece {piece!r} reaches over a boundary")


class Lattice(dict):
    """Part of a text to its last state in the table of forward sums.

    A state is a position in a part, and an edge into it is a piece that ends
    there. The edges of a state are consecutive in the table, each with the
    probability of it or an edge before it.
    """

    def __init__(self, vocabulary: Vocabulary, sharpness: float = SHARPNESS):
        super().__init__()
        count = len(vocabulary.content)
        # A byte outside ASCII is written as one character that no text can hold.
        spelled = {b.decode("ascii", "surrogateescape"): (i, count) for b, i in vocabulary.bytes.items()}
        spelled |= {vocabulary.content[i].decode(): (i, rank) for rank, i in enumerate(vocabulary.ranked)}
        letters = "".join(re.escape(vocabulary.content[i].decode()) for i in vocabulary.ranked if _is_letter(vocabulary.content[i]))
        self.unknown = re.compile(f"[^{letters}]")
        self.log_weight = np.zeros(count)
        starts = {}
        for text, (piece, rank) in spelled.items():
            self.log_weight[piece] = -sharpness * np.log(rank + 2.7)
            for k in range(1, len(text)):
                starts.setdefault(text[:k], -1)
            starts[text] = piece
        # Hashes of all beginnings of pieces, and the piece that each one is, if any.
        hashes = _spelling_hashes(list(starts))
        order = np.argsort(hashes)
        self.hashes, self.piece_at = hashes[order], np.array(list(starts.values()))[order]
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.states = self.edges = 0
        self.first = np.empty(MOST_EDGES, np.int32)
        self.until = np.empty(MOST_EDGES, np.float32)
        self.piece, self.origin = np.empty(MOST_EDGES, np.int32), np.empty(MOST_EDGES, np.int32)

    def _append(self, table: str, at: int, values: np.ndarray) -> None:
        old = getattr(self, table)
        if at + len(values) > len(old):
            setattr(self, table, np.concatenate((old[:at], np.empty(at + 2 * len(values), old.dtype))))
        getattr(self, table)[at : at + len(values)] = values

    def add(self, parts: list[str]) -> None:
        """Forward filtering of new parts, all at once."""
        escape = lambda m: m[0].encode().decode("ascii", "surrogateescape")
        spelled = [self.unknown.sub(escape, p) for p in parts]
        size = np.fromiter(map(len, spelled), np.int64, len(spelled))
        codes = np.frombuffer("".join(spelled).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        end_of = np.repeat(np.cumsum(size), size)
        place = np.arange(len(codes)) - (end_of - np.repeat(size, size))

        # All pieces in the parts: every start is followed for as long as it can still become a piece.
        start, hashed, found, length = np.arange(len(codes)), np.zeros(len(codes), np.uint64), [], 0
        while len(start):
            hashed = mixed(hashed * _FACTOR + codes[start + length] + np.uint64(1))
            at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
            good = self.hashes[at] == hashed
            start, hashed, piece = start[good], hashed[good], self.piece_at[at[good]]
            whole = piece >= 0
            found.append((start[whole], start[whole] + length, piece[whole]))
            length += 1
            more = start + length < end_of[start]
            start, hashed = start[more], hashed[more]
        start, end, piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(end * 64 - (end - start), kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        first = np.searchsorted(end, np.arange(len(codes) + 1))

        # The log sum over all paths to each state, one place of all parts at a time.
        sums = np.zeros(len(codes))
        weight = self.log_weight[piece]
        by_place = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[by_place], np.arange(place.max() + 2))
        chance = np.empty(len(end))
        for k in range(len(cuts) - 1):
            states = by_place[cuts[k] : cuts[k + 1]]
            n = first[states + 1] - first[states]
            group = np.cumsum(n) - n
            edges = np.arange(n.sum()) + np.repeat(first[states] - group, n)
            before = np.where(place[start[edges]] > 0, sums[start[edges] - 1], 0.0)
            reached = before + weight[edges]
            top = np.maximum.reduceat(reached, group)
            share = np.exp(reached - np.repeat(top, n))
            total = np.add.reduceat(share, group)
            sums[states] = top + np.log(total)
            chance[edges] = share / np.repeat(total, n)
        running = np.cumsum(chance)
        base = np.concatenate(([0.0], running))[first[end]]
        until = np.round((running - base) / _GRID) * _GRID
        until[first[1:] - 1] = 1.0

        self.update(zip(parts, (self.states + np.cumsum(size) - 1).tolist()))
        self._append("first", self.states, self.edges + first[:-1])
        self._append("until", self.edges, until)
        self._append("piece", self.edges, piece)
        self._append("origin", self.edges, np.where(place[start] > 0, self.states + start - 1, -1))
        self.states, self.edges = self.states + len(codes), self.edges + len(end)

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward sampling: all pieces of the texts, one text after another, and each text's number of pieces."""
        if self.edges > MOST_EDGES // 2:
            self.reset()
        parts = [_PART.findall(t) for t in texts]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        flat = list(chain.from_iterable(parts))
        new = set(flat).difference(self)
        if new:
            self.add(sorted(new))
        state = np.fromiter(map(self.__getitem__, flat), np.int64, len(flat))
        place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
        draw = mixed(np.repeat(seeds, counts) + place.astype(np.uint64) * _ROW)
        at, length, steps = np.arange(len(flat)), np.zeros(len(flat), np.int64), []
        while len(at):
            bits = mixed(draw[at] ^ np.uint64((len(steps) + 1) * int(_STEP) % 2**64)) >> np.uint64(40)
            drawn = (bits + 0.5) * _GRID
            edge = self.first[state]
            late = np.flatnonzero(self.until[edge] < drawn)
            while len(late):
                edge[late] += 1
                late = late[self.until[edge[late]] < drawn[late]]
            steps.append((at, self.piece[edge]))
            length[at] += 1
            state = self.origin[edge]
            on = state >= 0
            at, state = at[on], state[on]
        last = np.cumsum(length) - 1
        out = np.empty(length.sum(), np.int32)
        for step, (where, pieces) in enumerate(steps):
            out[last[where] - step] = pieces
        total = np.concatenate(([0], np.cumsum(length)))
        ends = np.cumsum(counts)
        return out, total[ends] - total[ends - counts]


def _is_letter(content: bytes) -> bool:
    return len(content.decode()) == 1


def _spelling_hashes(texts: list[str]) -> np.ndarray:
    values = np.zeros(len(texts), np.uint64)
    for k in range(max(map(len, texts))):
        longer = np.array([i for i, t in enumerate(texts) if len(t) > k])
        codes = np.array([ord(texts[i][k]) + 1 for i in longer], np.uint64)
        values[longer] = mixed(values[longer] * _FACTOR + codes)
    return values


_lattices: dict[tuple, Lattice] = {}


def shared_lattice(vocabulary: Vocabulary, sharpness: float) -> Lattice:
    """One lattice per Python worker, so later tasks start with the parts it already knows."""
    key = vocabulary.digest, sharpness
    if key not in _lattices:
        _lattices.clear()
        _lattices[key] = Lattice(vocabulary, sharpness)
    return _lattices[key]


def row_seeds(keys: list, seed: int) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(str(k), seed) for k in keys], np.uint64)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, key: Column, seed: int = 0, sharpness: float = SHARPNESS
) -> DataFrame:
    """``docs`` with ``pieces``, a sampled segmentation of ``text`` as piece ids (replaces a column of that name)."""
    fields = [c for c in docs.columns if c.lower() != "pieces"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = shared_lattice(vocabulary, sharpness)
        for batch in slices(batches, SLICE_ROWS):
            columns = batch.column("row").flatten()
            texts = columns[fields.index("text")].to_pylist()
            found, n = lattice.sample([t or "" for t in texts], row_seeds(batch.column("key").to_pylist(), seed))
            nulls = pa.array([t is None for t in texts], pa.bool_())
            offsets = pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32())
            pieces = pa.ListArray.from_arrays(offsets, pa.array(found), mask=nulls)
            yield pa.record_batch([*columns, pieces], [*fields, "pieces"])

    docs = docs.withColumn("text", F.col("text").cast("string"))
    source = docs.select(F.struct(*fields).alias("row"), key.cast("string").alias("key"))
    schema = docs.select(*fields).schema.add("pieces", T.ArrayType(T.IntegerType()))
    return source.mapInArrow(rows, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``pieces`` stand for."""
    fields = [c for c in encoded.columns if c.lower() != "decoded"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = pa.array(vocabulary.content, pa.binary())
        for batch in slices(batches, SLICE_ROWS):
            pieces = batch.column("pieces")
            offsets = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy())))
            spelled = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), content.take(pieces.flatten()))
            texts = pc.if_else(pieces.is_null(), None, pc.binary_join(spelled, b"").cast(pa.string()))
            yield pa.record_batch([*(batch.column(c) for c in fields), texts], [*fields, "decoded"])

    return encoded.select(*fields).mapInArrow(rows, encoded.select(*fields).schema.add("decoded", T.StringType()))
