"""Whitening of embedding vectors: leading principal components, each scaled to variance 1.

The covariance is summed in tasks from centred vectors.  Its eigenvectors come
from the tridiagonal form: Householder reflections reduce the matrix, counting
sign changes of its Sturm sequence brackets each of the largest eigenvalues,
and inverse iteration finds their vectors, which are kept orthogonal where
eigenvalues lie close together.  Only matrices as wide as a vector reach the
driver, and only the components are sent back to project all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from textrate.llm.common import materialize

#: Vectors are rounded down to this fraction and moved by this many steps, so that sums over them are exact.
STEPS = 64
SHIFT = 1_000_000
#: Steps beyond which components are cut off, so that they fit a long with room for sums.
FARTHEST = 1 << 40
#: Eigenvalues closer than this part of the largest form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and orthogonal ``q`` with ``q.T @ matrix @ q`` tridiagonal, by Householder reflections."""
    a, n = np.array(matrix, np.float64), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not (length := np.linalg.norm(v)):
            continue
        v /= length
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, side: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each of ``x``: negative terms of the Sturm sequence."""
    tiny = np.finfo(float).tiny
    term = diagonal[0] - x
    below = (term < 0).astype(int)
    for d, e in zip(diagonal[1:], side):
        term = d - x - e * e / np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each bisected until its bracket can't shrink any more."""
    n, reach = len(diagonal), np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    place = n - 1 - np.arange(k)  # eigenvalues below the one wanted
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, side, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, side, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, side, k)
    size = max(np.abs(diagonal).max(initial=0), np.abs(side).max(initial=0)) or 1.0
    t = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    rng, found = np.random.default_rng(0), np.zeros((len(matrix), k))
    for i, value in enumerate(values):
        near = found[:, :i][:, values[:i] - value < CLUSTER * size]
        # A tiny step aside, another one for each member of a cluster, keeps the system solvable.
        shifted = t - (value + (near.shape[1] + 1) * 4 * np.finfo(float).eps * size) * np.eye(len(t))
        v = rng.normal(size=len(t))
        for _ in range(5):
            for _ in range(2):  # once more, for what rounding leaves
                v -= near @ (near.T @ v)
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
        for _ in range(2):
            v -= near @ (near.T @ v)
        found[:, i] = v / np.linalg.norm(v)
    return values, q @ found


class Whitening(NamedTuple):
    """Components as columns, falling by eigenvalue; ``n`` fitted vectors with per-dimension ``sums``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums) @ self.components / np.sqrt(self.values)


def _exact(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums`` as exact integers, in Python's own where 64 bits don't hold them."""
    wide = n * int(np.abs(x).max(initial=0)) >= 1 << 62
    return x.astype(object) * n - sums if wide else x * n - sums.astype(np.int64)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (_exact(x, n, sums) / n).astype(np.float64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _covariance(points: DataFrame, n: int, sums: np.ndarray, project=lambda x: x) -> np.ndarray:
    """Covariance, divisor ``n``, of the centred and then projected ``points``, summed row by row of the matrix."""
    width = len(sums)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), 4096):
                z = project(_centred(_matrix(batch.column(0).slice(at, 4096), width), n, sums))
                total = total + z.T @ z
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[i] = held.get(i, 0) + row.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()), pa.array(list(held.values()), pa.list_(pa.float64()))], ["i", "sums"])

    schema = "i int, sums array<double>"
    rows = points.mapInArrow(part, schema).repartition("i").mapInArrow(add, schema).collect()  # one for each dimension
    return np.array([r.sums for r in sorted(rows)]) / n


def _steps(vectors: DataFrame, embedding: str) -> DataFrame:
    """``row`` and its vector ``x`` in whole steps; rows without a usable vector are left out."""
    rows = vectors.select(F.struct("*").alias("row"), F.col(embedding).cast("array<double>").alias("v"))
    whole = ~F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    step = lambda c: F.greatest(F.lit(-float(FARTHEST)), F.least(F.lit(float(FARTHEST)), F.floor(c * STEPS).cast("double")))
    return rows.where(F.col("v").isNotNull() & whole & (F.size("v") > 0)).select(
        "row", F.transform("v", lambda c: step(c).cast("long") + SHIFT).alias("x")
    )


def fit_whitening(points: DataFrame, k: int) -> Whitening | None:
    """Fit at most ``k`` components to ``points`` (``x``, all of one length); none for an empty table."""
    totals = points.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(
        F.sum(F.col("v").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")
    )
    totals = sorted(totals.collect())  # one row for each dimension
    if not totals:
        return None
    n, sums = totals[0].n, np.array([int(r.s) for r in totals], object)
    covariance = _covariance(points, n, sums)
    values, vectors = leading_eigenvectors(covariance, min(k, len(sums)))
    trace = float(np.trace(covariance))
    real = values > len(sums) * np.finfo(float).eps * 16 * trace  # directions in which the points don't vary have no scale
    model = Whitening(n, sums, vectors[:, real], values[real], values[real] / (trace or 1), 0.0)
    if not real.any():
        return model
    turn = model.components / np.sqrt(model.values)
    error = np.abs(_covariance(points, n, sums, lambda z: z @ turn) - np.eye(turn.shape[1])).max()
    return model._replace(identity_error=float(error))


def whiten_vectors(vectors: DataFrame, k: int = 16, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` leading whitened coordinates of every vector, fitted on each distinct vector once.

    A row per vector and component: ``vec_id``, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (exact sum of the squares of ``n``
    times the vector less the sum of all, decimal), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).
    Vectors that are null, empty or hold a null or non-finite number are left
    out, and so are those of another length than most.  Fewer components are
    returned if the vectors vary in fewer directions, none if all are equal.
    Repeated rows stay; other columns are ignored.
    """
    rows = _steps(vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding")), "embedding")
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("x") == (widths["width"] if widths else 0)).select("row.vec_id", "x")
    model = fit_whitening(materialize(rows.select("x").distinct(), "points"), k)
    shared = vectors.sparkSession.sparkContext.broadcast(model)  # k vectors

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        for batch in batches:
            for at in range(0, len(batch), 4096):
                ids, x = batch.column(0).slice(at, 4096), _matrix(batch.column(1).slice(at, 4096), len(fit.sums))
                found, exact = fit.whiten(x), _exact(x, fit.n, fit.sums)
                if exact.dtype != object and int(np.abs(exact).max(initial=0)) ** 2 * len(fit.sums) >= 1 << 63:
                    exact = exact.astype(object)
                count, width = found.shape
                spread = np.repeat(np.arange(count), width)
                deviation = pa.array([Decimal(int(d)) for d in (exact * exact).sum(axis=1)], pa.decimal128(38, 0))
                same = lambda value, kind: pa.array(np.full(count * width, value), kind)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(spread)), pa.array(np.tile(np.arange(1, width + 1), count), pa.int32()), same(fit.n, pa.int64()),
                        deviation.take(pa.array(spread)), pa.array(found.ravel()), pa.array(np.tile(fit.explained, count)),
                        same(fit.identity_error, pa.float64()),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    fields = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return rows.mapInArrow(project, T.StructType([rows.schema["vec_id"], *T.StructType.fromDDL(fields)]))
