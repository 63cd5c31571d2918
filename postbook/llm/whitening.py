"""Whitening of embeddings with distributed block matrices.

Centred vectors become the rows of an MLlib block matrix A.  The product of its transpose with A
is the scatter matrix, small enough for a local eigendecomposition; a second product, A times the
scaled eigenvectors, turns all rows into components without correlation and with variance 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window, functions as F

from postbook.llm.columns import unused_name
from postbook.llm.vectors import group_sums, is_finite, matrix, whole_numbers
from postbook.session import Scratch

SCALE = 256
BITS = 31
BLOCK = 4096  # rows of a block
_POSITION = (1 << 33) - 1  # monotonically_increasing_id() keeps the place within a partition in 33 bits


@dataclass
class Whitening:
    """How vectors of one length are whitened, learned from `n` different ones.

    Column i of `axes` is the unit eigenvector of the i-th largest variance; `explained` are shares
    of the total variance.  `identity_error` is the largest deviation of the covariance of the whitened
    vectors from the identity, null without any component that varies.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: list[float]
    identity_error: float | None = None


def _numbered(rows: DataFrame, into: str, scratch: Scratch) -> DataFrame:
    """`rows`, stored, with the gapless row number `into` from 0: place in the partition plus the sizes of those before."""
    part, place = unused_name(rows, "part"), unused_name(rows, "place")
    stored = scratch.save(rows.withColumn(part, F.spark_partition_id()).withColumn(place, F.monotonically_increasing_id().bitwiseAND(_POSITION)))
    before = F.sum("size").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    starts = stored.groupBy(part).agg(F.count("*").alias("size")).select(part, F.coalesce(before, F.lit(0)).alias(into))
    return stored.join(F.broadcast(starts), part).withColumn(into, F.col(into) + F.col(place)).drop(part, place)


def _block_matrix(rows: DataFrame, index: str, x: str, fit: Whitening) -> BlockMatrix:
    """The centred vectors as blocks of up to 4096 rows."""
    mean = F.array(*[F.lit(total / fit.n) for total in fit.sums])
    centred = rows.select(F.col(index).alias("index"), array_to_vector(F.zip_with(x, mean, lambda a, m: a - m)).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector")).toBlockMatrix(BLOCK, len(fit.sums))


def _scatter(a: BlockMatrix) -> np.ndarray:
    """The transpose of `a` times `a`.

    Each block of rows is multiplied in a task of its own, and the small products are added;
    without the number of splits one task would get all blocks.
    """
    splits = max(1, -(-a.numRows() // a.rowsPerBlock))
    product = a.transpose()._java_matrix_wrapper.call("multiply", a._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, a.colsPerBlock, a.colsPerBlock).toLocalMatrix().toArray()


def _projected(a: BlockMatrix, fit: Whitening) -> BlockMatrix:
    """The whitened rows of `a`.  A component without variance is 0 for every row."""
    size, count = fit.axes.shape
    weights = np.divide(fit.axes, np.sqrt(fit.variances), out=np.zeros_like(fit.axes), where=fit.variances > 0)
    block = Matrices.dense(size, count, weights.ravel(order="F").tolist())
    context = a.blocks.context
    return a.multiply(BlockMatrix(context.parallelize([((0, 0), block)], 1), size, count))


def _learned(distinct: DataFrame, components: int, scratch: Scratch) -> Whitening:
    """Fit on `distinct` (x: different vectors of one length)."""
    stored = _numbered(distinct, "index", scratch)
    n, sums = group_sums(stored.select(F.lit(0).alias("group"), "x"))[0]
    fit = Whitening(n, sums, np.empty((0, 0)), np.empty(0), [])
    centred = _block_matrix(stored, "index", "x", fit)
    covariance = _scatter(centred) / n
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    total = float(np.trace(covariance))
    # What rounding leaves of a direction in which nothing varies is no variance.
    fit.variances = np.where(values[order] > 1e-12 * max(total, 0), values[order], 0.0)
    fit.axes = np.ascontiguousarray(axes[:, order])
    fit.explained = [float(v) / total if total else 0.0 for v in fit.variances]
    varied = int((fit.variances > 0).sum())
    if varied:
        identity = _scatter(_projected(centred, fit))[:varied, :varied] / n
        fit.identity_error = float(np.abs(identity - np.eye(varied)).max())
    return fit


def _deviation(x: str, fit: Whitening) -> Column:
    """The squared distance of `n` times the vector from the sums, exact; null beyond 64 bits."""
    n, sums = fit.n, fit.sums

    def measure(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.int64())
        rows = matrix(vectors)
        farthest = n * int(np.abs(rows).max()) + max(map(abs, sums))
        if len(sums) * farthest**2 < 2**63:
            apart = n * rows - np.array(sums, np.int64)
            return pa.array(np.einsum("ij,ij->i", apart, apart), pa.int64())
        exact = ((n * rows.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
        return pa.array([d if d < 2**63 else None for d in exact], pa.int64())

    return F.arrow_udf(measure, "long")(x)


def whitened_vectors(vectors: DataFrame, components: int = 4, vector: str = "embedding", into: str = "whitening") -> DataFrame:
    """All rows with a usable vector, with the struct `into` added.

    Vectors count in whole steps of 1/256 (held within 2**31 steps).  Mean and covariance are those of the different
    vectors, so copies have no weight.  `into` holds `n` (their number), `deviation` (squared distance of n * x from
    the sums of x), `whitened` (up to `components` values, largest variance first), `explained` and `identity_error`
    as in `Whitening`.

    Rows whose vector is null or holds null or non-finite components are left out; repeated rows stay.  Vectors
    of each length are whitened among themselves, and empty ones have no components.  Components without variance,
    such as those of a single vector, are null.  An empty table gives an empty result.
    """
    if into in vectors.columns:
        raise ValueError(f"the table already has a column {into}")
    x, index = unused_name(vectors, "x"), unused_name(vectors, "row_number")
    form = "struct<n: bigint, deviation: bigint, whitened: array<double>, explained: array<double>, identity_error: double>"
    with Scratch(vectors.sparkSession, "whitening") as scratch:
        rows = _numbered(vectors.where(is_finite(vector)).withColumn(x, whole_numbers(vector, SCALE, BITS)), index, scratch)
        sizes = [row[0] for row in rows.groupBy(F.size(x)).count().collect()]
        done = rows.where(F.size(x) == 0).withColumn(into, F.lit(None).cast(form)).drop(x, index)
        for size in sorted(set(sizes) - {0}):
            own = rows.where(F.size(x) == size)
            fit = _learned(own.select(F.col(x).alias("x")).distinct(), components, scratch)
            if len(sizes) > 1:
                own = _numbered(own.drop(index), index, scratch)
            projected = callMLlibFunc("getIndexedRows", _projected(_block_matrix(own, index, x, fit), fit).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
            projected = projected.select(F.col("index").alias(index), vector_to_array("vector", "float64").alias(into))
            varies = F.array(*[F.lit(bool(v > 0)) for v in fit.variances])
            found = F.struct(
                F.lit(fit.n).cast("long").alias("n"), _deviation(x, fit).alias("deviation"),
                F.zip_with(into, varies, lambda value, real: F.when(real, value)).alias("whitened"),
                F.array(*[F.lit(share) for share in fit.explained]).alias("explained"),
                F.lit(fit.identity_error).cast("double").alias("identity_error"),
            )
            done = done.unionByName(own.join(projected, index).withColumn(into, found.cast(form)).drop(x, index))
        return done.checkpoint()
