"""Whitening of vectors: their leading principal components, each scaled to variance 1.

The covariance matrix is never formed. Every product with it is one pass over the vectors, centred first;
tasks add up their part, and only a matrix of (vector length x components) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgledger.llm.jacobi_davidson import leading_eigenvectors

COMPONENTS = 32
#: Variance, as a share of the largest, from which a direction is more than rounding.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``centre`` and ``centre_rest`` add up to the mean, in more digits than one double holds."""

    n: int
    centre: np.ndarray
    centre_rest: np.ndarray
    #: One unit vector per column, and its variance, falling.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) - self.centre_rest

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def usable_vectors(rows: DataFrame, column: str = "vector") -> DataFrame:
    """Rows whose vector has entries, all of them finite, and the commonest length (of equals, the longest)."""
    finite = rows.where(F.size(column) > 0).where(F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))))
    commonest = (finite.groupBy(F.size(column).alias("length")).count()
                 .orderBy(F.desc("count"), F.desc("length")).select("length").first())
    return finite.where(F.size(column) == (commonest.length if commonest else 0))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    flat = batch[column].flatten().to_numpy(zero_copy_only=False)
    return flat.astype(float, copy=False).reshape(batch.num_rows, -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all vectors of the matrix that ``part`` gives for some of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch, "vector"))
                total = found.astype(np.longdouble) if total is None else total + found
        if total is not None:
            values = pa.array(list(total.astype(float)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), values],
                                             names=["place", "found"])

    sums = (vectors.select("vector").mapInArrow(add, "place int, found array<double>").groupBy("place")
            .agg(F.array(*[F.sum(F.get("found", F.lit(i))) for i in range(width)]).alias("found")))
    return np.array([row.found for row in sorted(sums.collect(), key=lambda row: row.place)])


def fit(vectors: DataFrame, n_components: int = COMPONENTS) -> Whitening | None:
    """Components of all ``vectors`` (column ``vector``, as :func:`usable_vectors` gives them); None without rows.

    Directions in which the vectors don't vary are no components, so there may be fewer than ``n_components``.
    """
    first = vectors.select(F.size("vector")).first()
    if first is None:
        return None
    size, n = first[0], vectors.count()
    centre = _total(vectors, lambda x: x.sum(axis=0)[None], size)[0] / n
    rest = _total(vectors, lambda x: (x - centre).sum(axis=0)[None], size)[0] / n
    plain = Whitening(n, centre, rest, np.eye(size), np.ones(size), 0.0)
    total = float(_total(vectors, lambda x: (plain.centred(x) ** 2).sum(axis=0)[None], size).sum()) / n
    if total == 0:
        return Whitening(n, centre, rest, np.zeros((size, 0)), np.zeros(0), 0.0)

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = plain.centred(x)
            return x.T @ (x @ block)

        return _total(vectors, part, block.shape[1]) / n

    variances, components = leading_eigenvectors(product, size, n_components)
    real = variances > LEAST_VARIANCE * variances[0]
    return Whitening(n, centre, rest, components[:, real], variances[real], total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``vectors`` and the identity matrix."""
    def part(x: np.ndarray) -> np.ndarray:
        white = np.hstack([np.ones((len(x), 1)), model.whiten(x)])
        return white.T @ white

    k = len(model.variances)
    moments = _total(vectors, part, k + 1) / model.n
    return float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, an array with one value per component, in place of a column of that name."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    vectors = vectors.drop("whitened")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = shared.value.whiten(_matrix(batch, "vector")) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(white), pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, "whitened"])

    return vectors.mapInArrow(run, vectors.select("*", F.array(F.lit(0.0)).alias("whitened")).schema)
