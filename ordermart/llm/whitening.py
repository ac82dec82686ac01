"""Whitening of embeddings: uncorrelated components of variance one, by shifted Cholesky QR.

The centred rows are orthogonalised in a few passes. Each sums one Gram matrix over
all rows, takes its Cholesky factor R and divides the rows by it in the next pass. The
first factor is shifted, so that rounding can't make it fail, and the later ones remove
what the shift left. The product of the factors has the singular values and the right
singular vectors of all rows, to the precision of the rows themselves; those of a
covariance matrix would lose half the digits.

Only matrices as wide as one vector reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 3
# Singular values below this share of the largest are rounding errors of dependent dimensions.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Sizes and matrices found for a set of vectors.

    ``variances`` fall; ``projection`` has one column per component and turns
    centred vectors into whitened ones. Dimensions that depend on others add no component.
    """

    rows: int = 0
    sums: np.ndarray = field(default_factory=lambda: np.zeros(0))
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    projection: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither null nor empty, holds only finite numbers, and has the most common length.

    Of two equally common lengths the larger one counts.
    """
    finite = vectors.where(F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))) & (F.size(vector_col) > 0))
    common = finite.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return finite.where(F.size(vector_col) == (common["size"] if common else 0))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _total(vectors: DataFrame, vector_col: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all rows; it maps a matrix of some rows to a matrix of fixed size."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [measure(_matrix(batch.column(0))).ravel() for batch in batches if batch.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0)], pa.list_(pa.float64()))], names=["part"])

    parts = vectors.select(vector_col).mapInArrow(partial, "part array<double>").select(F.posexplode("part").alias("at", "part"))
    return np.array([row[1] for row in sorted(parts.groupBy("at").agg(F.sum("part")).collect())])


def divide(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, column by column."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def fit_whitening(vectors: DataFrame, vector_col: str) -> Whitening:
    """The whitening of usable vectors (see ``usable_vectors``)."""
    first = _total(vectors, vector_col, lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(first):
        return Whitening()
    sums, rows, width = first[:-1], int(first[-1]), len(first) - 1
    mean, factors, product = sums / rows, [], np.eye(width)

    def gram(x: np.ndarray) -> np.ndarray:
        x = x - mean
        for factor in factors:
            x = divide(x, factor)
        return x.T @ x

    for step in range(PASSES):
        square = _total(vectors, vector_col, gram).reshape(width, width)
        if step == 0:  # above the rounding errors of the sums, so that the factor exists
            square += np.eye(width) * 11 * (rows * width + width * (width + 1)) * np.finfo(float).eps * max(np.trace(square), 1e-300)
        try:
            factors.append(np.linalg.cholesky(square).T)
            product = factors[-1] @ product
        except np.linalg.LinAlgError:  # dependent dimensions: any root of the matrix serves, and nothing is left to divide by
            values, basis = np.linalg.eigh(square)
            product = np.sqrt(np.maximum(values, 0))[:, None] * basis.T @ product
            break
    _, sizes, directions = np.linalg.svd(product)
    kept = sizes > LEAST_SHARE * max(sizes[0], 1e-140)
    signs = np.sign(directions[np.arange(width), np.abs(directions).argmax(axis=1)])
    return Whitening(rows, sums, sizes[kept] ** 2 / rows, (directions * signs[:, None])[kept].T / sizes[kept] * np.sqrt(rows))


def whiten(vectors: DataFrame, vector_col: str, fitted: Whitening, components: int) -> DataFrame:
    """Add ``whitened``, the first ``components`` components of each usable vector, or as many as there are."""
    mean, projection = fitted.sums / max(fitted.rows, 1), fitted.projection[:, :components]
    at = vectors.columns.index(vector_col)
    schema = vectors.withColumn("whitened", F.lit(None).cast("array<double>")).schema

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = (_matrix(batch.column(at)) - mean) @ projection if batch.num_rows else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(made), pa.list_(pa.float64()))], names=schema.names)

    return vectors.mapInArrow(project, schema)


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance, with measures of the fit.

    ``n``: vectors fitted. ``deviation``: for whole-number vectors the sum over
    dimensions of (n * x - sum of all x) squared; null beyond a long. ``explained``:
    the component's share of the total variance. ``identity_error``: the largest
    difference between the covariance of the result and the identity. Vectors that
    aren't usable get no row, repeated ids one set each. Other columns are not read.
    """
    usable = usable_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    fitted = fit_whitening(usable, "vector")
    done = whiten(usable, "vector", fitted, components)
    count = min(components, len(fitted.variances))
    error = None
    if count:
        covariance = _total(done, "whitened", lambda w: w.T @ w).reshape(count, count) / fitted.rows
        error = float(np.abs(covariance - np.eye(count)).max())
    total = float(fitted.variances.sum())
    explained = F.array(*[F.lit(float(v / total)) for v in fitted.variances[:count]]).cast("array<double>")
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<long>")
    off = F.zip_with(F.col("vector").cast("array<long>"), sums, lambda x, s: (x * F.lit(fitted.rows) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda d, x: (d + x * x).cast("decimal(38,0)"))
    rows = done.withColumn("deviation", deviation).select(
        "id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
