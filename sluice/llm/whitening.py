"""Whitening of embeddings: uncorrelated components of equal variance.

Tasks add up the sums and then the products of centred vectors, so that only
one matrix of the vectors' own width reaches the driver. Its eigenvectors,
scaled by their spread, go to all executors and turn every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sluice.llm.spectral import EPS, eigenvectors
from sluice.llm.words import one_by_one


def _rows(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def _total(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of ``of(rows)`` over all rows of the table, as a flat list; ``of`` reduces a matrix of rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in one_by_one(batches):
            total = total + of(_rows(batch.column(0), width)).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = vectors.mapInArrow(partial, f"at bigint, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return [row["value"] for row in sorted(sums.collect())]


@dataclass
class Whitening:
    """What was learnt from ``count`` vectors: their exact sums, and the components with the largest variance."""

    count: int
    sums: list[int]
    #: Unit eigenvectors of the covariance (columns), their variance, and its share of the whole.
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        centred = rows - np.array(self.sums, np.float64) / max(self.count, 1)
        return centred @ (self.components / np.sqrt(self.variances))


def usual_width(vectors: DataFrame, vector_col: str) -> int:
    """The most common length of the vectors, the greater one of equals; 0 without any."""
    sizes = vectors.groupBy(F.size(vector_col).alias("size")).count().where("size > 0")
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", most_components: int = 32) -> Whitening:
    """Learn the whitening of vectors of whole numbers (``array<bigint>``, without nulls).

    All vectors must have the same length and none may be null, see
    ``usual_width``. The covariance (divisor: their number) is taken of centred
    vectors. Components come by falling variance; those without any variance
    can't be scaled and are left out, so there may be fewer than
    ``most_components``, and none at all for an empty table.
    """
    own = vectors.select(vector_col)
    width = usual_width(own, vector_col)
    if not width:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0))
    *sums, count = _total(own, width, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    mean = np.array(sums, np.float64) / count

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return centred.T @ centred

    covariance = np.array(_total(own, width, products, "double")).reshape(width, width) / count
    variances, components = eigenvectors(covariance)
    kept = np.flatnonzero(variances > 16 * EPS * width * max(variances[0], 0))[:most_components]
    return Whitening(count, sums, components[:, kept], variances[kept], variances[kept] / np.trace(covariance))


def whiten(vector: Column | str, whitening: Whitening) -> Column:
    """Column ``array<double>`` with the whitened components of each vector, largest variance first."""

    @arrow_udf("array<double>")
    def turn(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in one_by_one(batches):
            turned = whitening.apply(_rows(batch, len(whitening.sums)))
            ends = np.arange(len(turned) + 1, dtype=np.int32) * turned.shape[1]
            yield pa.ListArray.from_arrays(ends, turned.ravel())

    return turn(vector)


def identity_error(vectors: DataFrame, whitening: Whitening, vector_col: str = "vector") -> float:
    """Largest absolute difference between the covariance of the whitened vectors, as measured, and the identity."""
    size = len(whitening.variances)
    if not size:
        return 0.0

    def products(rows: np.ndarray) -> np.ndarray:
        turned = whitening.apply(rows)  # has mean zero
        return turned.T @ turned

    found = np.array(_total(vectors.select(vector_col), len(whitening.sums), products, "double"))
    return float(np.abs(found.reshape(size, size) / whitening.count - np.eye(size)).max())
