"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of a covariance are found without forming it. A block
of trial vectors Q is multiplied by the covariance in one pass over all rows:
each task centres its rows X and returns XᵀXQ of them, and Spark adds these up.
A Chebyshev polynomial of the covariance, built by its three-term recurrence
from such passes, stays small on the part of the spectrum that is not wanted and
grows fast beyond it. Then the block is made orthonormal (QR) and turned to its
best approximations (Rayleigh-Ritz). This is repeated until the residuals of the
wanted eigenvectors show that they are exact up to rounding.

Entries are rounded down to whole steps first, so sums and deviations are exact.
What reaches the driver is one number for each dimension and trial vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdflow.llm.tables import saved

#: Trial vectors beyond the wanted ones. They take in what lies close below and so speed up convergence.
GUARDS = 36
DEGREE = 14
#: One filter multiplies the greatest eigenvector by this at most, so that the others are not lost in its rounding errors.
GROWTH = 1e9
TOLERANCE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with the exact ``sums`` of their dimensions, and the leading eigenvectors as columns."""

    n: int
    sums: tuple[int, ...]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float


def stepped_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", steps: int = 256) -> DataFrame:
    """(key, x): entries in whole steps of 1 / ``steps``, rounded down, without vectors that are null, empty or hold null or non-finite entries."""
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN sorts above infinity
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * steps))
    return vectors.filter((F.size(vector) > 0) & sound).select(F.col(key), x.alias("x"))


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, dims)


def _peak(x: np.ndarray) -> int:
    return max(abs(int(x.min())), abs(int(x.max()))) if x.size else 0


def _wide(x: np.ndarray, factor: int) -> np.ndarray:
    """``x`` as Python numbers if ``factor`` times its entries could leave 64 bits."""
    return x.astype(object) if factor * _peak(x) >= 1 << 62 else x


def exact_sums(fit: DataFrame, dims: int) -> tuple[int, list[int], int]:
    """Number of rows, sum of each dimension, and sum of all squares."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, squares = np.zeros(dims, object), 0
        for batch in batches:
            x = _matrix(batch, dims)
            sums += _wide(x, len(x)).sum(axis=0).astype(object)
            squares += int((_wide(x, x.size * _peak(x)).ravel() ** 2).sum())
        yield pa.RecordBatch.from_pydict({"dim": pa.array([*range(dims), -1], pa.int32()), "total": [str(s) for s in (*sums, squares)]})

    totals = fit.mapInArrow(summed, "dim int, total string").groupBy("dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = {r.dim: int(r.total) for r in totals.collect()}
    return fit.count(), [found.get(d, 0) for d in range(dims)], found.get(-1, 0)


def covariance_times(fit: DataFrame, mean: np.ndarray, n: int, block: np.ndarray) -> np.ndarray:
    """The covariance of ``fit`` times the columns of ``block``, in one pass over its rows."""
    dims, width = block.shape

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, width))
        for batch in batches:
            centred = _matrix(batch, dims) - mean
            total += centred.T @ (centred @ block)
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), *(pa.array(c) for c in total.T)], ["dim", *names])

    names = [f"c{i}" for i in range(width)]
    parts = fit.mapInArrow(multiplied, "dim int, " + ", ".join(f"{c} double" for c in names))
    rows = parts.groupBy("dim").agg(*[F.sum(c) for c in names]).collect()
    return np.array([r[1:] for r in sorted(rows)]) / n


def _filtered(multiply, block: np.ndarray, product: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``, small between 0 and the least of ``values``."""
    half = max(values[-1], values[0] * 1e-9) / 2
    top = values[0] / half - 1
    degree = int(np.clip(np.log(GROWTH) / np.arccosh(max(top, 1.001)), 1, DEGREE))
    before, now = block, product / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (multiply(now) / half - now) - before
    return now


def fit_whitening(x: DataFrame, dims: int, components: int = 4, seed: int = 42) -> Whitening:
    """Mean and leading eigenvectors of the distinct vectors of ``x``, a table with the column x.

    Directions in which the vectors do not vary are no components, so there may be fewer than ``components``.
    """
    fit = saved(x.select("x").distinct(), "whitening-vectors")
    n, sums, squares = exact_sums(fit, dims)
    trace = (n * squares - sum(s * s for s in sums)) / (n * n) if n else 0.0
    if not trace:
        return Whitening(n, tuple(sums), np.empty((dims, 0)), np.empty(0), np.empty(0), 0.0)
    mean = np.array([s / n for s in sums])
    multiply = lambda block: covariance_times(fit, mean, n, block)
    block, last = np.random.default_rng(seed).normal(size=(dims, min(dims, components + GUARDS))), np.inf
    while True:
        block = np.linalg.qr(block)[0]
        product = multiply(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        wanted = min(components, len(values))
        residual = np.linalg.norm(product[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max() / values[0]
        # Rounding sets a floor: no filter gets below it, and close to it a step back ends the work.
        if residual <= TOLERANCE or (residual <= 1e3 * TOLERANCE and residual >= last / 2):
            break
        last, block = residual, _filtered(multiply, block, product, values)
        block /= np.linalg.norm(block, axis=0)
    kept = np.flatnonzero(values[:wanted] > 1e-12 * trace)
    vectors, values = block[:, kept], values[kept]
    spread = (vectors.T @ product[:, kept]) / np.sqrt(np.outer(values, values))
    return Whitening(n, tuple(sums), vectors, values, values / trace, float(np.abs(spread - np.eye(len(kept))).max(initial=0.0)))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """One row for each vector and component, by falling eigenvalue from 1.

    Columns: key, component, n (fitted vectors), deviation (squared distance from
    the mean, times n squared; null where it leaves 64 bits), whitened, explained
    and identity_error. Vectors of another length than most, of equals the
    greatest, and those that :func:`stepped_vectors` leaves out have no rows;
    neither has a table whose vectors are all equal. Repeated rows repeat.
    """
    rows = saved(stepped_vectors(vectors, key, vector, steps), "whitening-rows")
    common = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common.dims if common else 1
    rows = rows.filter(F.size("x") == dims)
    fitted = fit_whitening(rows, dims, components)
    n, sums, width = fitted.n, np.array(fitted.sums, object), len(fitted.values)
    mean, scaled = np.array([s / max(1, n) for s in fitted.sums]), fitted.vectors / np.sqrt(fitted.values)
    widest = max(map(abs, fitted.sums), default=0)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, dims)
            far = n * _peak(x) + widest
            exact = dims * far * far < 1 << 63
            apart = n * x - sums.astype(np.int64) if exact else n * x.astype(object) - sums
            deviation = [int(d) if d < 1 << 63 else None for d in (apart * apart).sum(axis=1)]
            each = np.repeat(np.arange(len(x)), width)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n, np.int64)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(fitted.explained, len(x))),
                pa.array(np.full(len(each), fitted.identity_error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(projected, f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
