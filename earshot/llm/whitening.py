"""Whitening embeddings: centring them, and scaling their leading principal components to variance 1.

Two scans give the mean and then the covariance of the centred vectors, so a large common offset costs no
precision. Only sums are shuffled, and the driver sees nothing larger than the covariance matrix, whose
components it finds by spectrum slicing.

    whitened = fit_whitening(embeddings, components=128).apply(embeddings)

A vector is *usable* if it is not null and all its entries are finite numbers. If usable vectors differ in
length, only those of the commonest length count, or of the greatest among equally common ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    forall,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from earshot.llm.arrays import sizes_to_bounds
from earshot.llm.corpus import limit_arrow_batch_bytes
from earshot.llm.spectrum import find_leading_eigenpairs

_PRODUCTS_SCHEMA = "place bigint, products array<double>"


@dataclass(frozen=True)
class Moments:
    """How many vectors there are, their sum, and their covariance with the divisor `count`."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.count)


@dataclass(frozen=True)
class WhiteningModel:
    """Each row of `components` is a unit eigenvector of the covariance; `variances` fall from the first."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(
        self, rows: DataFrame, column: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """All rows and columns, with the whitened vector as `output`, which replaces a column of that name.

        It is null for a vector that is not usable or has another length than the fitted ones.
        """
        mean = self.moments.mean
        weights = self.components.T / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            projected = (_matrix(vectors, len(mean)) - mean) @ weights
            sizes = vectors.is_valid().to_numpy(zero_copy_only=False) * weights.shape[1]
            return pa.ListArray.from_arrays(
                sizes_to_bounds(sizes), projected.ravel(), mask=vectors.is_null()
            )

        limit_arrow_batch_bytes(rows.sparkSession)
        vector = when(F.size(column) == len(mean), _finite_vector_or_null(column))
        return rows.withColumn(output, arrow_udf(project, "array<double>")(vector))


def fit_whitening(
    rows: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit on every usable vector, repeated ones each time, keeping all components or so many leading ones.

    A direction in which the vectors do not vary is never a component. So an empty table, one vector, or
    copies of one give none, and whiten to empty vectors. Tied components come in a fixed, arbitrary basis.
    """
    moments = compute_moments(rows, column)
    wanted = len(moments.sums) if components is None else components
    variances, vectors = find_leading_eigenpairs(moments.covariance, wanted)
    # The rounding of the mean shows as a little variance, even among equal vectors.
    real = np.sqrt(variances) > 1e-13 * np.abs(moments.mean).max(initial=0)
    return WhiteningModel(moments, variances[real], vectors[real])


def compute_moments(rows: DataFrame, column: str = "embedding") -> Moments:
    """The moments of the usable vectors. Without any that has entries, they have no dimension."""
    vectors = rows.select(_finite_vector_or_null(column).alias("vector"))
    totals = (
        vectors.select(F.size("vector").alias("size"), posexplode_outer("vector"))
        .groupBy("size", "pos")
        .agg(F.count("col").alias("vectors"), F.sum("col").alias("sum"))
        .where("vectors > 0")
        .groupBy("vectors", "size")
        .agg(sort_array(collect_list(struct("pos", "sum")))["sum"].alias("sums"))
    )
    commonest = totals.orderBy(desc("vectors"), desc("size")).first()
    if commonest is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    count, size, sums = commonest
    products = _compute_scatter_matrix(
        vectors.where(F.size("vector") == size), np.array(sums) / count
    )
    return Moments(count, np.array(sums), (products + products.T) / (2 * count))


def _finite_vector_or_null(column: str) -> Column:
    vector = col(column).cast("array<double>")
    # NaN sorts above infinity, so this also rules it out.
    return when(forall(vector, lambda entry: F.abs(entry) < float("inf")), vector)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors that are not null, as rows."""
    return vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, size)


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The sum of the centred vectors' outer products. Each task sends one matrix, added up row by row."""
    size = len(mean)

    def as_batch(places: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
        products = pa.ListArray.from_arrays(
            np.arange(len(places) + 1) * size, matrix.ravel()
        )
        return pa.record_batch({"place": places, "products": products})

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch["vector"], size) - mean
            total += centred.T @ centred
        yield as_batch(np.arange(size), total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(size))
        for batch in batches:
            for place, row in zip(
                batch["place"].to_pylist(),
                _matrix(batch["products"], size),
                strict=True,
            ):
                totals[place] += row
        if totals:
            yield as_batch(np.array(list(totals)), np.array(list(totals.values())))

    limit_arrow_batch_bytes(vectors.sparkSession)
    summed = (
        vectors.mapInArrow(multiply, _PRODUCTS_SCHEMA)
        .repartition("place")
        .mapInArrow(add, _PRODUCTS_SCHEMA)
    )
    return _matrix(summed.toArrow().sort_by("place")["products"].combine_chunks(), size)
