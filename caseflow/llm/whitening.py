"""Whitening of embeddings: projection on the leading principal axes, each scaled to variance one.

The covariance is summed over centred vectors where they lie; only one number for each pair
of dimensions reaches the driver.  There the matrix is made tridiagonal by Householder
reflections, bisection on Sturm counts finds the leading eigenvalues, and inverse iteration
their vectors.  The axes, a few numbers for each dimension, are broadcast to project every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.texts import map_arrow, stored

_EPS = np.finfo(float).eps
#: Eigenvalues nearer to each other than this share of the matrix norm form a cluster.
_CLUSTER = 1e-3
#: Largest value of a long.
_LONG = 2 ** 63 - 1


class Axes(NamedTuple):
    """What projects a vector: counts and sums of the fit list, and its leading axes."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    @property
    def projection(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, next diagonal and Householder vectors of a symmetric matrix made tridiagonal."""
    work, reflections = np.array(matrix, float), []
    beside = np.zeros(max(len(work) - 1, 0))
    for k in range(len(work) - 2):
        normal = work[k + 1:, k].copy()
        length = np.linalg.norm(normal)
        beside[k] = -np.copysign(length, normal[0])
        normal[0] -= beside[k]
        if size := np.linalg.norm(normal):
            normal /= size
        rest = work[k + 1:, k + 1:]
        turned = 2 * rest @ normal
        turned -= (normal @ turned) * normal
        rest -= np.outer(normal, turned) + np.outer(turned, normal)
        reflections.append(normal)
    if len(work) > 1:
        beside[-1] = work[-1, -2]
    return np.diag(work).copy(), beside, reflections


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm counts: for each value of ``at``, how many eigenvalues are smaller."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, count = np.ones_like(at), np.zeros(len(at), int)
    for entry, square in zip(diagonal, np.concatenate([[0.0], beside ** 2])):
        pivot = entry - at - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, largest first, halving an interval around each until it is empty."""
    around = np.concatenate([[0.0], np.abs(beside)]) + np.concatenate([np.abs(beside), [0.0]])
    low = np.full(k, (diagonal - around).min())
    high = np.full(k, (diagonal + around).max() + _EPS)
    rank = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = eigenvalues_below(diagonal, beside, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a tridiagonal system with row exchanges; a vanishing pivot counts as rounding error."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # pivot and the two entries to its right
    right, smallest = right.copy(), _EPS * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), _EPS)
    current = np.array([diagonal[0], beside[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        below = np.array([beside[i], diagonal[i + 1], beside[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
            right[i], right[i + 1] = right[i + 1], right[i]
        if abs(current[0]) < smallest:
            current[0] = smallest
        share = below[0] / current[0]
        rows[i] = current
        right[i + 1] -= share * right[i]
        current = np.array([below[1] - share * current[1], below[2] - share * current[2], 0.0])
    if abs(current[0]) < smallest:
        current[0] = smallest
    rows[-1] = current
    for i in range(n - 1, -1, -1):
        known = rows[i, 1] * right[i + 1] if i + 1 < n else 0.0
        known += rows[i, 2] * right[i + 2] if i + 2 < n else 0.0
        right[i] = (right[i] - known) / rows[i, 0]
    return right


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit vectors, as columns.

    Vectors of a cluster of near eigenvalues are made orthogonal in every iteration.
    The largest entry of each vector is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    diagonal, beside, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, beside, k)
    norm = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    vectors, start = np.zeros((len(matrix), k)), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > _CLUSTER * norm:
            start = i
        vector = np.random.default_rng(i).normal(size=len(matrix))
        for _ in range(5):
            vector = _solve(diagonal - value, beside, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= vectors[:, start:i] @ (vectors[:, start:i].T @ vector)
        vectors[:, i] = vector / np.linalg.norm(vector)
    for place, normal in reversed(list(enumerate(reflections, 1))):
        vectors[place:] -= 2 * np.outer(normal, normal @ vectors[place:])
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), range(k)])
    return values * scale, vectors


def whole_steps(embedding: str, steps: int) -> F.Column:
    """``floor(steps * c)`` of every entry; null for a vector that is null or has an unusable entry.

    Unusable are null, not-a-number, infinite, and what does not fit a long.
    """
    usable = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double") * steps) < 2.0 ** 63, F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pair_means(fit: DataFrame, n: int, centred) -> np.ndarray:
    """Mean of all products of two columns of ``centred(vectors)``, the sums made where the vectors lie."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                values = centred(_matrix(batch.column("x")))
                total = total + values.T @ values
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    found = map_arrow(fit, products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect()
    matrix = np.zeros((max(row[0] for row in found) + 1,) * 2)
    for i, j, total in found:
        matrix[i, j] = matrix[j, i] = total / n
    return matrix


def fit_axes(fit: DataFrame, components: int) -> Axes | None:
    """Leading axes of distinct vectors ``x``; None if they do not vary.

    Only vectors of the commonest length count, the greater length in a tie.
    """
    totals = (fit.select(F.size("x").alias("length"), F.posexplode("x").alias("place", "value"))
                 .groupBy("length", "place").agg(F.count("value").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
                 .collect())
    if not totals:
        return None
    n, length = max((row["n"], row["length"]) for row in totals)
    sums = [int(row["total"]) for row in sorted(totals, key=lambda row: row["place"]) if row["length"] == length]
    mean = np.array([s / n for s in sums])
    covariance = _pair_means(fit.where(F.size("x") == length), n, lambda x: x - mean)
    trace = np.trace(covariance)
    values, vectors = leading_eigenvectors(covariance, min(components, length))
    varies = values > length * _EPS * trace
    if not trace or not varies.any():
        return None
    return Axes(n, sums, vectors[:, varies], values[varies], values[varies] / trace)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """``sum((n * x - sums) ** 2)`` of every row, exactly; None where a long cannot hold it."""
    largest = n * int(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, sums))
    exact = np.int64 if 2 * x.shape[1] * largest ** 2 < _LONG else object
    found = ((n * x.astype(exact) - np.array(sums, exact)) ** 2).sum(axis=1)
    return [int(d) if d <= _LONG else None for d in found]


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Project every vector on the leading axes of all distinct ones, scaled to variance one.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Entries count in
    whole steps of ``1 / steps``.  Vectors that are null, empty, of another length than most, or
    hold an entry that is null, not finite or beyond a long in steps give no rows.  Equal vectors
    shape the axes once, but every row is projected, those with a null or repeated id too.
    Returns a row for each vector and component: ``vec_id``, ``component`` from 1, ``n`` (distinct
    vectors), ``deviation`` (see :func:`_deviations`), ``whitened``, ``explained`` (share of the
    whole variance) and ``identity_error``, the largest distance of an entry of the whitened
    vectors' covariance from the identity.  Directions without variance are no components, so a
    table of equal vectors, or an empty one, gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), whole_steps("embedding", steps).alias("x")).where(F.size("x") > 0)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    axes = fit_axes(fit, components)
    if axes is None:
        return spark.createDataFrame([], schema)
    length = len(axes.sums)
    mean, projection = axes.mean, axes.projection
    whitened = _pair_means(fit.where(F.size("x") == length), axes.n, lambda x: (x - mean) @ projection)
    error = float(np.abs(whitened - np.eye(len(axes.values))).max())
    shared = spark.sparkContext.broadcast(axes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = shared.value
        k, mean, projection = len(axes.values), axes.mean, axes.projection
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            place = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(place)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(place), axes.n)),
                pa.array(_deviations(x, axes.n, axes.sums), pa.int64()).take(pa.array(place)),
                pa.array(((x - mean) @ projection).ravel()),
                pa.array(np.tile(axes.explained, len(x))),
                pa.array(np.full(len(place), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_arrow(rows.where(F.size("x") == length), project, schema)
