"""Whitening of embeddings by their leading principal components.

The components come from a Chebyshev-filtered subspace iteration. The covariance
matrix V is never formed: one pass over the table multiplies a few columns by it,
as Xᵀ(XQ) with the mean taken off first. A polynomial in V, built by its
three-term recurrence from such passes, damps the unwanted part of the spectrum;
QR and a Rayleigh-Ritz step then turn the columns into components. This goes on
until every component's residual certifies it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meterline.llm.arrays import lists, matrix, table_total
from meterline.llm.tables import read, saved, with_columns

DEGREE = 8
TOLERANCE = 1e-13
ROUNDING = 1e-10

Product = Callable[[np.ndarray], np.ndarray]


def least_eigenvalue(product: Product, dims: int, steps: int = 10) -> float:
    """An estimate from below of a covariance's least eigenvalue, by Lanczos steps."""
    basis = [np.random.default_rng(0).standard_normal(dims)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, beside = [], []
    for _ in range(min(steps, dims)):
        ahead = product(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ ahead)
        known = np.array(basis)
        for _ in range(2):
            ahead = ahead - known.T @ (known @ ahead)
        beside.append(np.linalg.norm(ahead))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(ahead / beside[-1])
    values = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:len(diagonal) - 1], 1) + np.diag(beside[:len(diagonal) - 1], -1))
    return max(0.0, values[0] - beside[-1])


def damped(product: Product, block: np.ndarray, image: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``block``. It is small where
    eigenvalues lie from ``low`` to ``high`` and grows fast above; ``image`` is
    the matrix times ``block``, and ``top`` the largest eigenvalue, which scales it."""
    centre, half = (low + high) / 2, (high - low) / 2
    first = scale = half / (top - centre)
    before, now = block, (image - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (product(now) - centre * now) * (2 * after / half) - before * (scale * after)
        scale = after
    return now


def leading_components(product: Product, dims: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix and their unit
    eigenvectors (columns), given the matrix as ``product(columns)``."""
    width = min(dims, 2 * count + 16)
    block = np.linalg.qr(np.random.default_rng(1).standard_normal((dims, width)))[0]
    low = least_eigenvalue(product, dims) if width < dims else 0.0
    error = np.inf
    while True:
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)[:count]
        before, error = error, residuals.max() / max(values[0], np.finfo(float).tiny)
        settled = error <= ROUNDING and error > before / 2
        if error <= TOLERANCE or settled or width == dims or values[0] <= 0:
            return values[:count], block[:, :count]
        high = max(values[-1], low + 1e-9 * values[0])
        if high >= values[0]:
            high = (low + values[0]) / 2
        block = np.linalg.qr(damped(product, block, image, low, high, values[0]))[0]


@dataclass
class Whitening:
    """What whitening needs to know of the vectors that it was fitted to."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.components / np.sqrt(self.variances)


def usable(df: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``vector`` holds finite numbers only and has the
    commonest length (of equally common ones the smallest)."""
    whole = df.where(F.size("vector") > 0).where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return whole.where(F.size("vector") == (length["length"] if length else 0))


def fit_whitening(vectors: DataFrame, count: int = 8) -> Whitening:
    """Fit a whitening to ``count`` components to the column ``vector`` (array of
    numbers) of all usable rows.

    Components along which the vectors do not differ cannot be scaled to
    variance 1 and are left out, so there are fewer for few or equal vectors,
    and none for an empty table. Whole numbers are summed exactly up to 2**53.
    """
    table = saved(usable(vectors).select(F.col("vector").cast("array<double>").alias("vector")), "vectors")
    first = table.first()
    dims = len(first[0]) if first else 0

    def rows(batch: pa.RecordBatch) -> np.ndarray:
        return matrix(batch.column(0))

    found = table_total(table, lambda b: np.append(rows(b).sum(axis=0), b.num_rows), (dims + 1,))
    n, sums = int(found[-1]), found[:-1]
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = sums / n
    total = table_total(table, lambda b: ((rows(b) - mean) ** 2).sum(axis=0), (dims,)).sum() / n

    def product(columns: np.ndarray) -> np.ndarray:
        def share(batch: pa.RecordBatch) -> np.ndarray:
            centred = rows(batch) - mean
            return centred.T @ (centred @ columns)
        return table_total(table, share, columns.shape) / n

    values, components = leading_components(product, dims, min(count, dims))
    kept = values > 1e-12 * max(total, np.finfo(float).tiny)
    return Whitening(n, sums, components[:, kept], values[kept], float(total))


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """The usable rows of ``vectors`` with the column ``whitened``: one number for
    each component, of mean 0 and variance 1 over the rows of the fit."""

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        return lists(model.project(matrix(column)))

    return with_columns(usable(vectors), {"whitened": project(F.col("vector").cast("array<double>"))})


def identity_error(white: DataFrame, n: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity: the largest difference of an entry."""
    first = white.select("whitened").first()
    if not first or not first[0]:
        return 0.0
    size = len(first[0])
    found = table_total(white.select("whitened"),
                        lambda b: np.vstack([(w := matrix(b.column(0))).T @ w, w.sum(axis=0)]), (size + 1, size)) / n
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(size)).max())


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """The squared distance of whole-number vectors from the mean, times n²: a
    whole number too, exact; null if it needs more than 64 bits."""
    parts = F.zip_with(vector, F.array(*[F.lit(int(s)) for s in model.sums]),
                       lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    return F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` along their eight leading components, in steps of
    1/1024 and one row per component, with each component's share of the variance."""
    finite = read(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    steps = usable(finite).select("vec_id", F.transform("vector", lambda x: F.floor(x * 1024) + 100_000).alias("vector"))
    model = fit_whitening(steps)
    white = saved(whitened(steps.withColumn("deviation", squared_deviation(F.col("vector"), model)), model), "whitened")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(white, model.n)).alias("identity_error")))
