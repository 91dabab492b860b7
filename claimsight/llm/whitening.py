"""Whitening embeddings: turned onto their principal components and scaled to equal variances.

Components are read as whole multiples of a small step, so that all sums over the rows are exact. The
covariances come from variances alone: the variance of the sum of two dimensions exceeds the sum of their
variances by twice their covariance. Squares are taken of distances from the rounded mean, which keeps
them small; what the rounding adds is taken off exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.texts import small_batches, stored

# A component c becomes the whole number floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 64, 1_000_000


@dataclass
class Whitening:
    """What whitening needs: the number of distinct vectors, the sums of their dimensions, and by falling
    variance the components (in rows), their variances, and these as shares of the total variance.
    ``error`` is the largest entry by which the whitened vectors' covariance differs from the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    error: float = 0.0

    def whitened(self, x: np.ndarray) -> np.ndarray:
        # Distances from the mean are taken in whole numbers, so nothing is lost before the product.
        return (self.n * x - self.sums) / self.n @ (self.components / np.sqrt(self.variances)[:, None]).T


def _usable(v: Column) -> Column:
    bad = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(~bad, F.lit(False)) & (F.size(v) > 0)


def whole(v: Column) -> Column:
    """The vector in whole steps; NULL if it is NULL, empty, or holds NULL or a number that isn't finite."""
    return F.when(_usable(v), F.transform(v, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, of) -> dict[int, list[int]]:
    """Exact sums over all vectors of the rows of whole numbers that ``of`` makes of each batch.

    ``of`` gives (number of the row, its values) for a batch as a matrix. Each task sends one row
    of each number, so what is merged grows with the tasks and the dimensions, not with the vectors."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if len(batch):
                for i, values in of(_matrix(batch.column(0))):
                    sums[i] = sums.get(i, 0) + values.astype(object)
        for i, values in sums.items():
            numbers = pa.array([[Decimal(int(v)) for v in values]], pa.list_(pa.decimal128(38)))
            yield pa.RecordBatch.from_arrays([pa.array([i]), numbers], ["i", "sums"])

    parts = vectors.mapInArrow(task, "i long, sums array<decimal(38,0)>").select("i", F.posexplode("sums").alias("j", "s"))
    found: dict[int, list[int]] = {}
    for i, j, s in parts.groupBy("i", "j").agg(F.sum("s")).sort("i", "j").collect():
        found.setdefault(i, []).append(int(s))
    return found


def _polarised(mean: np.ndarray):
    """For each dimension, the squares of its sums with each dimension, and of it alone."""
    def of(x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        y = x - mean
        yield -1, y.sum(axis=0)
        yield -2, (y * y).sum(axis=0)
        for i in range(y.shape[1] - 1):
            pair = y[:, i:i + 1] + y[:, i + 1:]
            yield i, (pair * pair).sum(axis=0)

    return of


def covariance(n: int, sums: dict[int, list[int]]) -> np.ndarray:
    """The covariance matrix from the sums of ``_polarised``; only the last step rounds."""
    shift, own = sums[-1], sums[-2]
    d = len(own)
    spread = [n * own[i] - shift[i] ** 2 for i in range(d)]  # n * n times the variance
    found = np.zeros((d, d))
    for i in range(d):
        found[i, i] = Fraction(spread[i], n * n)
        for j in range(i + 1, d):
            both = n * sums[i][j - i - 1] - (shift[i] + shift[j]) ** 2
            found[i, j] = found[j, i] = Fraction(both - spread[i] - spread[j], 2 * n * n)
    return found


def fit(rows: DataFrame, vector: str = "embedding", components: int = 16) -> Whitening | None:
    """Learn to whiten from each distinct vector, once brought to whole steps. None without any.

    The usual length of the vectors is that of most distinct ones; others take no part. At most
    ``components`` are learned, and none along which the vectors don't vary, as these can't be scaled.
    """
    small_batches(rows.sparkSession)
    distinct = stored(rows.select(whole(F.col(vector)).alias("x")).where("x is not null").distinct())
    usual = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if usual is None:
        return None
    d, n = usual
    distinct = distinct.where(F.size("x") == d)
    sums = np.array(_summed(distinct, lambda x: [(0, x.sum(axis=0))])[0])
    found = covariance(n, _summed(distinct, _polarised((2 * sums + n) // (2 * n))))
    variances, vectors = np.linalg.eigh(found)
    total = max(float(np.trace(found)), np.finfo(float).tiny)
    order = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > total * d * np.finfo(float).eps]
    vectors = vectors[:, order].T
    # Either sign is right; the largest entry is made positive, so that reruns agree.
    vectors *= np.sign(vectors[np.arange(len(order)), np.abs(vectors).argmax(axis=1)])[:, None]
    model = Whitening(n, sums, vectors, variances[order], variances[order] / total)
    model.error = _identity_error(distinct, model)
    return model


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, from the vectors themselves."""
    k = len(model.variances)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((k, k))
        for batch in batches:
            if len(batch):
                y = model.whitened(_matrix(batch.column(0)))
                products += y.T @ y
        yield pa.RecordBatch.from_pydict({"products": [products.ravel()]}, pa.schema([("products", pa.list_(pa.float64()))]))

    parts = distinct.mapInArrow(task, "products array<double>").select(F.posexplode("products").alias("i", "p"))
    products = [p for _, p in parts.groupBy("i").agg(F.sum("p").alias("p")).sort("i").collect()]
    return float(np.abs(np.reshape(products, (k, k)) / model.n - np.eye(k)).max(initial=0))


def whiten(rows: DataFrame, model: Whitening | None, vector: str = "embedding", output: str = "whitened") -> DataFrame:
    """Add ``output``: each row's values along the model's components, and its deviation.

    ``deviation`` is the exact sum over dimensions of the squared distances from the mean, all multiplied by the
    number of vectors learned from. Vectors that are NULL or empty, hold NULL or a number that isn't
    finite, or are of another length than those learned from give NULL.
    """
    small_batches(rows.sparkSession)
    kind = "struct<deviation:long,values:array<double>>"
    if model is None:
        return rows.withColumn(output, F.lit(None).cast(kind))

    def turned(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors) if len(vectors) else np.zeros((0, len(model.sums)), np.int64)
        distance = model.n * x - model.sums
        values = model.whitened(x)
        steps = np.arange(len(x) + 1) * values.shape[1]
        return pa.StructArray.from_arrays([pa.array((distance * distance).sum(axis=1)),
                                           pa.ListArray.from_arrays(pa.array(steps, pa.int32()), pa.array(values.ravel()))],
                                          ["deviation", "values"])

    x = whole(F.col(vector))
    fits = F.coalesce(F.size(x) == len(model.sums), F.lit(False))
    # The function sees vectors of one length only; the mean stands in for the others.
    mean = F.array(*[F.lit(int(s) // model.n) for s in model.sums])
    return rows.withColumn(output, F.when(fits, F.arrow_udf(turned, kind)(F.when(fits, x).otherwise(mean))))
