"""Whiten embeddings: uncorrelated components of equal variance.

The components are not taken from the covariance matrix, which squares the
spread of the data and loses the small ones. Instead the centred rows A are
brought into the form Q R by Cholesky steps: a pass over the data adds up the
Gram matrix of the rows, its triangular factor turns them into nearly
orthonormal ones, and further passes remove what rounding left. The first
factorisation adds a small shift, so it succeeds on nearly dependent columns
too. R is the product of the factors; its singular values and vectors are the
spread and the directions of the components.

Vectors lie on a grid of whole numbers, so sums and deviations are exact
and do not depend on the order in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitat.llm.frames import summed_over_tasks

MAX_PASSES = 5
_LARGEST = 2.0**40
_BLOCK = 1 << 18
_PRECISION = np.finfo(float).eps


def on_grid(vectors: DataFrame, column: str, steps: int = 64, offset: int = 0) -> DataFrame:
    """``vectors`` with whole numbers ``floor(steps * entry) + offset`` for entries.

    Rows are left out where the vector is null or has entries that are null, not
    finite or too large for the grid (2**40), and so are rows that are not as
    long as most (of equally frequent lengths the longest counts).
    """

    def entry(c: Column) -> Column:
        return c.cast("double") * steps

    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(entry(c)) & (F.abs(entry(c)) < _LARGEST))
    kept = vectors.where(F.col(column).isNotNull() & usable & (F.size(column) > 0))
    lengths = kept.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kept = kept.where(F.size(column) == (lengths["length"] if lengths else 0))
    return kept.withColumn(column, F.transform(column, lambda c: F.floor(entry(c)).cast("bigint") + offset))


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows of a column of equally long vectors, some at a time."""
    if len(column):
        rows = column.flatten().to_numpy().reshape(len(column), -1)
        step = max(_BLOCK // rows.shape[1], 1)
        yield from (rows[i : i + step] for i in range(0, len(rows), step))


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, by substitution."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def triangular_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = ``gram``; the diagonal is raised as far as that takes, ``shift`` at least."""
    step = _PRECISION * len(gram) * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, step)


@dataclass(frozen=True)
class Whitening:
    """Means of the vectors, and directions and variances of their components, the largest variance first."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``rows`` times the distance from the mean, in whole numbers."""
        return self.rows * vectors - self.sums

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) / self.rows @ (self.directions / np.sqrt(self.variances))


def fit_whitening(vectors: DataFrame, column: str, components: int | None = None) -> Whitening:
    """Components of all ``vectors``, whole numbers of one length; ``components`` of them at most.

    Directions in which the vectors do not vary are no components, so there may
    be fewer, and none at all for an empty table or equal vectors.
    """
    data = vectors.select(F.col(column).alias("vector"))
    first = data.first()
    width = len(first["vector"]) if first else 0

    def add_up(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(width + 1, np.int64)
        for batch in batches:
            for rows in _blocks(batch.column(0)):
                totals += np.append(rows.sum(0), len(rows))
        return totals

    *sums, n = summed_over_tasks(data, add_up, width + 1).tolist() if width else [0]
    mean = Whitening(n, np.array(sums, np.int64), np.zeros((width, 0)), np.zeros(0), 0.0)
    if not n:
        return mean
    factors: list[np.ndarray] = []

    def gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((width, width))
        for batch in batches:
            for rows in _blocks(batch.column(0)):
                rows = mean.centred(rows) / n
                for factor in factors:
                    rows = solve_rows(rows, factor)
                total += rows.T @ rows
        return total.ravel()

    combined = np.eye(width)
    for turn in range(MAX_PASSES):
        found = summed_over_tasks(data, gram, width * width).reshape(width, width)
        if not found.any():
            return mean
        if turn and np.abs(found - np.eye(width)).max() < width * _PRECISION:
            break
        factor = triangular_factor(found, 0.0 if turn else 10 * _PRECISION * width * np.trace(found))
        factors.append(factor)
        combined = factor @ combined
    _, spread, directions = np.linalg.svd(combined)
    # Directions without variance have a spread far below this after the last pass.
    varied = spread > 1e-9 * spread[:1]
    directions = directions[varied].T
    # Either sign is right; the largest entry of each direction is positive.
    directions *= np.sign(directions[np.abs(directions).argmax(0), np.arange(directions.shape[1])])
    variances = spread**2 / n
    return Whitening(n, mean.sums, directions[:, :components], variances[varied][:components], float(variances.sum()))


def whitened(model: Whitening, column: str | Column) -> Column:
    """Struct of the whitened components of a vector and of its exact ``deviation``.

    The deviation is the squared length of ``rows`` times the distance from the
    mean; null where it exceeds a long.
    """
    @F.arrow_udf("components array<double>, deviation bigint")
    def transform(vectors: pa.Array) -> pa.Array:
        found, deviations = [np.zeros((0, len(model.variances)))], [np.zeros(0)]
        fits = [np.zeros(0, bool)]
        for rows in _blocks(vectors):
            apart = model.centred(rows)
            found.append(model.whitened(rows))
            deviations.append((apart * apart).sum(1))
            fits.append((apart.astype(float) ** 2).sum(1) < 2.0**63)
        values = np.concatenate(found)
        offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
        exact = pa.array(np.concatenate(deviations).astype(np.int64), mask=~np.concatenate(fits))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(values.ravel())), exact], ["components", "deviation"])

    return transform(column)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """Largest entry of the difference between the covariance of the whitened ``vectors`` and the identity."""
    width = len(model.variances) + 1

    def gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((width, width))
        for batch in batches:
            for rows in _blocks(batch.column(0)):
                found = np.column_stack([model.whitened(rows), np.ones(len(rows))])
                total += found.T @ found
        return total.ravel()

    if width == 1:
        return 0.0
    total = summed_over_tasks(vectors.select(column), gram, width * width).reshape(width, width) / model.rows
    means = total[:-1, -1]
    return float(np.abs(total[:-1, :-1] - np.outer(means, means) - np.eye(width - 1)).max())
