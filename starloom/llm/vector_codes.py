"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

The entries of a part's codebook stand in a geometric near-neighbour access tree.  Some of
them are split points; each other entry hangs below the closest, and every split point
keeps the range of its distances to each of these groups.  Once a query's distance to a
split point is known, groups out of reach are left out with all that is below them.

Components are whole numbers, so distances and ties are exact.  Bounds use square roots,
which are rounded; they are widened by more than that error, so no entry that could win or
tie is ever left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = 4  # split points of a tree node
SLACK = 1e-9  # part of a distance by which bounds are widened
LARGEST = 1 << 26  # components beyond it are held there: sums of squares fit 64 bits


class AccessTree:
    """Nearest entries among some whole-numbered points, ties to the lower number."""

    def __init__(self, points: np.ndarray, members: np.ndarray | None = None):
        self.points = points
        rest = np.arange(len(points)) if members is None else members
        # Split points far from one another, starting with the lowest number.
        chosen = [rest[0]]
        gap = self._far(rest, rest[0])
        while len(chosen) < min(SPLITS, len(rest)) and gap.max() > 0:
            chosen.append(rest[gap.argmax()])
            gap = np.minimum(gap, self._far(rest, chosen[-1]))
        if len(chosen) == 1:
            chosen = list(rest)  # equal points
        self.splits = np.array(chosen)
        rest = rest[~np.isin(rest, self.splits)]
        far = np.array([self._far(rest, s) for s in self.splits])
        owner = far.argmin(axis=0) if len(rest) else np.zeros(0, dtype=int)
        groups = [rest[owner == j] for j in range(len(self.splits))]
        spread = [[np.sqrt(self._far(np.append(g, p), s)) for g, p in zip(groups, self.splits)] for s in self.splits]
        self.low = np.array([[d.min() for d in row] for row in spread])
        self.high = np.array([[d.max() for d in row] for row in spread])
        self.below = [AccessTree(points, g) if len(g) else None for g in groups]

    def _far(self, members: np.ndarray, to: int) -> np.ndarray:
        return ((self.points[members] - self.points[to]) ** 2).sum(axis=1)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the number of its nearest point, and their squared distance."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        number = np.full(len(queries), len(self.points))
        self._search(queries, np.arange(len(queries)), best, number)
        return number, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        alive = np.ones((len(self.splits), len(rows)), dtype=bool)
        for i, s in enumerate(self.splits):
            here = np.flatnonzero(alive[i])
            at = rows[here]
            square = ((queries[at] - self.points[s]) ** 2).sum(axis=1)
            wins = (square < best[at]) | ((square == best[at]) & (s < number[at]))
            best[at[wins]], number[at[wins]] = square[wins], s
            far, reach = np.sqrt(square), np.sqrt(best[at])
            for j in range(len(self.splits)):
                bound = np.maximum(far - self.high[i, j], self.low[i, j] - far)
                out = bound - SLACK * (far + self.high[i, j] + 1) > reach
                alive[j, here[out]] = False
        for j, tree in enumerate(self.below):
            if tree is not None and alive[j].any():
                tree._search(queries, rows[alive[j]], best, number)


@dataclass
class Codebooks:
    """Whole-numbered codebook entries as [part, entry, component]."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all entries, written out in order."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def trees(self) -> list[AccessTree]:
        return [AccessTree(part) for part in self.entries]


def usable(vector_col: str) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    return (F.size(vector_col) > 0) & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vectors: pa.Array, length: int, scale: int) -> np.ndarray:
    """Vectors of one length as scaled whole numbers, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64)


def _batches(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple]:
    """Each Arrow batch with its vectors cut into parts, their entries and squared distances."""
    parts, _, width = books.entries.shape
    trees = books.trees()
    for b in batches:
        if b.num_rows:
            x = whole_numbers(b.column("vector"), parts * width, books.scale).reshape(-1, parts, width)
            found = [tree.nearest(x[:, k]) for k, tree in enumerate(trees)]
            yield b, x, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks | None:
    """Learn one codebook per part position from all vectors; None if there is none.

    The codebooks start as the vectors with the smallest ids.  Each round assigns every part
    to its nearest entry and moves each entry to the mean of its parts, rounded down; an
    entry without parts stays.  Sums are combined in the tasks, so each sends no more than
    one row per entry and round.  Vectors that are not :func:`usable`, or not as long as the
    first one, take no part; a length that ``parts`` does not divide is an error.
    """
    good = vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    first = good.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    if not first:
        return None
    length = len(first[0]["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    alike = good.where(F.size("vector") == length).select("vector")
    start = np.array([r["vector"] for r in first if len(r["vector"]) == length])
    start = np.clip(np.floor(start * scale), -LARGEST, LARGEST).astype(np.int64)
    books = Codebooks(start.reshape(len(start), parts, -1).swapaxes(0, 1).copy(), scale)

    def gather(books: Codebooks):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            k, n, width = books.entries.shape
            total, count = np.zeros((k * n, width), dtype=np.int64), np.zeros(k * n, dtype=np.int64)
            for _, x, number, _ in _batches(batches, books):
                at = (number + np.arange(k) * n).ravel()
                count += np.bincount(at, minlength=k * n)
                order = np.argsort(at, kind="stable")
                cut = np.flatnonzero(np.diff(at[order], prepend=-1))
                total[at[order][cut]] += np.add.reduceat(x.reshape(-1, width)[order], cut, axis=0)
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "entry": np.repeat(used, width), "place": np.tile(np.arange(width), len(used)),
                "total": total[used].ravel(), "n": np.repeat(count[used], width)}), preserve_index=False)
        return sums

    for _ in range(rounds):
        moved = books.entries.reshape(-1, books.entries.shape[2]).copy()
        for r in (alike.mapInArrow(gather(books), "entry long, place long, total long, n long").groupBy("entry", "place")
                  .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()):
            moved[r["entry"], r["place"]] = r["total"] // r["n"]
        books = Codebooks(moved.reshape(books.entries.shape), scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks | None, id_col: str = "vec_id", vector_col: str = "embedding",
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Compress every vector: (id, carried columns, codes, error).

    ``codes`` has one byte per part, the number of its entry, for up to 256 entries;
    ``error`` is the squared distance to the entries, in scaled units.  Vectors that are
    missing, empty, of another length than the codebooks or not finite are left out.
    """
    kinds = dict(vectors.dtypes)
    columns = [id_col, *carry]
    schema = ", ".join(f"c{k} {kinds[c]}" for k, c in enumerate(columns)) + ", codes binary, error long"
    length = 0 if books is None else books.entries.shape[0] * books.entries.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, _, number, square in () if books is None else _batches(batches, books):
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array([row.tobytes() for row in number.astype(np.uint8)], pa.binary()),
                 pa.array(square.sum(axis=1))], [*b.schema.names[:-1], "codes", "error"])

    rows = vectors.where(usable(vector_col) & (F.size(vector_col) == length)).select(
        *[F.col(c).alias(f"c{k}") for k, c in enumerate(columns)], F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.mapInArrow(encode, schema).toDF(*columns, "codes", "error")


def decode_vectors(codes: list[bytes], books: Codebooks) -> np.ndarray:
    """The vectors that codes stand for, in the original units."""
    number = np.frombuffer(b"".join(codes), dtype=np.uint8).reshape(len(codes), -1)
    return books.entries[np.arange(number.shape[1]), number].reshape(len(codes), -1) / books.scale
