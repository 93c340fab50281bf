"""Turn embeddings into uncorrelated components of unit variance.

Counts, sums and the covariance are computed where the vectors are; only one number for each pair of
dimensions is gathered. The eigenvectors of that small matrix are then applied to every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.eigen import eigenvectors
from starmart.session import free_name


class Moments(NamedTuple):
    """Count, sum and covariance (divisor: the count) of vectors of one length."""

    count: int
    sums: np.ndarray  # Python integers for vectors of integers
    covariance: np.ndarray

    @property
    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean in two parts, whole numbers and the rest, so that subtracting them one after the
        other loses no digits of vectors far from zero."""
        return _centre(self.count, self.sums)


class Whitening(NamedTuple):
    moments: Moments
    variances: np.ndarray  # of the components, falling
    axes: np.ndarray  # their unit vectors, as columns

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / np.trace(self.moments.covariance)


def _centre(count: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    whole = [round(s / count) for s in sums]
    return np.array(whole, np.float64), np.array([(s - count * w) / count for s, w in zip(sums, whole)], np.float64)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector isn't null or empty, holds only finite numbers and has the most frequent
    length of such vectors (of equally frequent ones, the longest)."""
    odd = F.exists(F.col(vector_col), lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    fit = vectors.where(F.size(vector_col) > 0).where(~odd)
    lengths = fit.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return fit.where(F.size(vector_col) == F.lit(lengths.length if lengths else 0))


def moments(vectors: DataFrame, vector_col: str) -> Moments | None:
    """The moments of usable vectors; None if there are none. Sums of integers are exact."""
    column, first = vectors.select(F.col(vector_col).alias("v")), vectors.select(F.size(vector_col)).first()
    if first is None:
        return None
    size = first[0]
    whole = vectors.schema[vector_col].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    kind, sum_type = ("long", pa.int64()) if whole else ("double", pa.float64())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _matrix(batch.column(0), size).sum(axis=0)
            yield pa.record_batch([pa.array(np.arange(-1, size)), pa.array(np.append(batch.num_rows, total), sum_type)],
                                  ["place", "total"])

    totals = column.mapInArrow(add_up, f"place long, total {kind}").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)") if whole else "total").alias("total"))
    count, *sums = [int(r.total) if whole else r.total for r in totals.orderBy("place").collect()]
    count, upper = int(count), np.triu_indices(size)
    near, rest = _centre(count, sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0), size) - near - rest
            products += centred.T @ centred
        yield pa.record_batch([pa.array(np.arange(len(upper[0]))), pa.array(products[upper])], ["pair", "total"])

    pairs = column.mapInArrow(multiply, "pair long, total double").groupBy("pair").agg(F.sum("total").alias("total"))
    covariance = np.zeros((size, size))
    covariance[upper] = [r.total / count for r in pairs.orderBy("pair").collect()]
    return Moments(count, np.array(sums, object if whole else float), covariance + np.triu(covariance, 1).T)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening | None:
    """The ``components`` directions of largest variance of usable vectors (see ``usable_vectors``),
    or None if there are no vectors. Directions in which the vectors don't vary are left out, so there may be fewer."""
    found = moments(vectors, vector_col)
    if found is None:
        return None
    variances, axes = eigenvectors(found.covariance)
    kept = np.flatnonzero(variances > variances.max(initial=0) * len(variances) * np.finfo(float).eps)[:components]
    return Whitening(found, variances[kept], axes[:, kept])


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding", whitened_col: str = "whitened") -> DataFrame:
    """``vectors`` (usable ones of the length fitted) with their components in ``whitened_col``, each
    divided by its standard deviation. A column of that name is replaced."""
    fields = [f for f in vectors.schema if f.name != whitened_col]
    names = [f.name for f in fields]
    (near, rest), size = fitted.moments.centre, len(fitted.axes)
    scaled = fitted.axes / np.sqrt(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = (_matrix(batch.column(len(names)), size) - near - rest) @ scaled
            ends = np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]
            yield pa.record_batch([*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(parts.ravel()))],
                                  [*names, whitened_col])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), f"`{whitened_col}` array<double>"])
    return vectors.select(*(F.col(f"`{n}`") for n in names), F.col(vector_col).alias(free_name(names, "vector"))).mapInArrow(run, schema)
