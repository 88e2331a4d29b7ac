"""Whitening of embeddings: uncorrelated components of variance one.

Vectors hold whole numbers, so their sums are exact however large the common
offset and however many rows there are.  One scan sums every dimension, the
next adds up products of centred values (the scatter).  A pivoted Cholesky
factor of the scatter is turned by one-sided Jacobi rotations until its columns
are orthogonal: their squared lengths are then the eigenvalues and their
directions the principal components.  Only sums per dimension and per pair of
dimensions reach the driver.

Vectors that are null, empty or hold a null or non-finite component take no
part, nor do those of another length than most.  Directions without variance
cannot be whitened and give no component, so a single row or equal rows have
none.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Directions with a smaller share of the largest variance are rounding errors.
LEAST_SHARE = 1e-11
# Whole-numbered components are held within these bounds, so that a batch of them can be added exactly.
MOST = 1 << 46
SWEEPS = 40


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with sums ``sums``; column ``i`` of ``components`` has variance ``variances[i]``."""

    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean, whose whole part is taken off exactly."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole) - rest

    def whitened(self, x: np.ndarray, k: int) -> np.ndarray:
        """The first ``k`` components of rows, each of variance one."""
        return self.centred(x) @ (self.components[:, :k] / np.sqrt(self.variances[:k]))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sums of ``(n * x - sums) ** 2`` per row; None where one is too large for 64 bits."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        near = x - whole
        largest = (int(np.abs(near).max(initial=0)) + 1) * self.n
        if largest ** 2 * len(self.sums) >= 1 << 63:
            near, rest = near.astype(object), rest.astype(object)
        exact = ((near * self.n - rest) ** 2).sum(axis=1).tolist()
        return [d if d < 1 << 63 else None for d in exact]


def quantise(vectors: DataFrame, scale: int = 64, offset: int = 1_000_000, embedding: str = "embedding") -> DataFrame:
    """``(vec_id, x)`` with whole-numbered components ``floor(scale * c) + offset``."""
    c = F.transform(F.col(embedding), lambda v: v.cast("double"))
    good = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform("_c", lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(float(MOST))), F.lit(-float(MOST)))) + offset)
    return vectors.withColumn("_c", c).where((F.size("_c") > 0) & good).select("vec_id", whole.alias("x"))


def fit(vectors: DataFrame) -> Whitening | None:
    """Learn the whitening of all vectors ``x``; None where there are none."""
    sums = vectors.select("x").mapInArrow(_sums, "size int, place int, n long, total decimal(38,0)")
    sums = sums.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    if not sums:
        return None
    size = max((r.n, -r.size, r.size) for r in sums)[2]
    kept = sorted((r.place, r.n, int(r.total)) for r in sums if r.size == size)
    n, totals = kept[0][1], tuple(t for _, _, t in kept)
    start = Whitening(n, totals, np.empty(0), np.empty((size, 0)), 0.0)
    scatter = _products(vectors.where(F.size("x") == size), start.centred, size)
    turned = _orthogonal(_cholesky(scatter))
    squares = (turned ** 2).sum(axis=0)
    order = np.argsort(-squares, kind="stable")
    squares, turned = squares[order], turned[:, order]
    return Whitening(n, totals, squares / n, turned / np.sqrt(squares), float(np.trace(scatter)) / n)


def apply(vectors: DataFrame, model: Whitening, k: int) -> DataFrame:
    """``(vec_id, deviation, whitened)``: the first ``k`` whitened components of every vector, as a list.

    ``deviation`` is the exact sum over the dimensions of ``(n * x - sums) ** 2``, null beyond 64 bits.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                white = model.whitened(x, k)
                ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(model.deviations(x), pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["vec_id", "deviation", "whitened"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return (vectors.where(F.size("x") == len(model.sums)).select("vec_id", "x")
            .mapInArrow(rows, f"vec_id {id_type}, deviation long, whitened array<double>"))


def identity_error(vectors: DataFrame, model: Whitening, k: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = min(k, len(model.variances))
    kept = vectors.where(F.size("x") == len(model.sums))
    covariance = _products(kept, lambda x: model.whitened(x, k), k) / model.n
    return float(np.abs(covariance - np.eye(k)).max(initial=0))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, tuple[int, list[int]]] = {}
    for batch in batches:
        x = batch.column(0)
        sizes = pc.list_value_length(x)
        for size in pc.unique(sizes).to_pylist():
            part = _matrix(x.filter(pc.equal(sizes, size)))
            n, total = found.get(size, (0, [0] * size))
            found[size] = n + len(part), [a + b for a, b in zip(total, part.sum(axis=0).tolist())]
    for size, (n, total) in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([size] * size, pa.int32()), pa.array(range(size), pa.int32()), pa.array([n] * size, pa.int64()),
             pa.array([Decimal(t) for t in total], pa.decimal128(38, 0))], ["size", "place", "n", "total"])


def _products(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors of the products of every two changed components."""
    low = np.tril_indices(size)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                y = change(_matrix(batch.column(0)))
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(low[0], pa.int32()), pa.array(low[1], pa.int32()), pa.array(total[low])],
                                         ["i", "j", "total"])

    parts = vectors.select("x").mapInArrow(partial, "i int, j int, total double")
    sums = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros((size, size))
    out[sums["i"], sums["j"]] = sums["total"]
    out[sums["j"], sums["i"]] = sums["total"]
    return out


def _cholesky(a: np.ndarray) -> np.ndarray:
    """``f`` with ``f @ f.T == a``: triangular once its rows are put in the order of the pivots.

    The largest variance left is eliminated first; it ends where only rounding errors are left.
    """
    left = a.diagonal().copy()
    least = left.max(initial=0) * LEAST_SHARE
    columns: list[np.ndarray] = []
    done = np.zeros(len(a), bool)
    while not done.all() and left.max() > least:
        p = int(left.argmax())
        f = np.column_stack(columns) if columns else np.empty((len(a), 0))
        column = (a[:, p] - f @ f[p]) / np.sqrt(left[p])
        column[done] = 0
        column[p] = np.sqrt(left[p])
        done[p] = True
        left = np.where(done, 0, left - column ** 2)
        columns.append(column)
    return np.column_stack(columns) if columns else np.empty((len(a), 0))


def _orthogonal(f: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal.

    Every turn of the ring pairs each column with another one, so half of all columns turn at once.
    """
    f, n = f.copy(), f.shape[1]
    ring = np.arange(n + n % 2)
    exact = np.finfo(float).eps * max(n, 8)
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(len(ring) - 1):
            a, b = ring[:len(ring) // 2], ring[len(ring) // 2:][::-1]
            both = (a < n) & (b < n)
            a, b = a[both], b[both]
            x, y = f[:, a], f[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            slant = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, slant.max(initial=0))
            ratio = (yy - xx) / (2 * np.where(xy == 0, 1, xy))
            tangent = np.where(slant > exact, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            f[:, a], f[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            ring = np.concatenate((ring[:1], ring[-1:], ring[1:-1]))
        if worst <= exact:
            break
    return f
