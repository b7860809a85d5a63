"""Whitening of whole-number vectors: uncorrelated components of variance one.

The largest principal components come from a subspace iteration whose every product with the
covariance is a pass over the vectors: each task centres its rows, multiplies them with the current basis and back,
and Spark adds up the small results.  Between two orthonormalisations a Chebyshev polynomial of the
covariance, built by its recurrence, damps all that lies below the basis.  The iteration ends
when the residual of each component certifies it.  The covariance itself is never built.

Each different vector counts once in the fit, so copies don't pull the components towards themselves.  Vectors
that are null or empty, or have a null entry or another length than most, take no part.  Components without variance
are left out; without vectors there are none.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep.llm.staging import remove, staged

#: Further directions that the iteration carries along, and factors of V in the polynomial.
GUARDS, DEGREE = 16, 10
#: A component is certified once |V q - e q| is at most this share of the largest variance.
RESIDUAL, MOST_ROUNDS = 2e-13, 100
#: Variances below this share of the largest are rounding errors.
NO_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """What the fit has learned: different vectors, exact sums of their entries, unit components as columns with their
    variances, the variance of all directions together, and how far whitened vectors are from unit covariance."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def _rows(column: pa.Array, kind=np.int64) -> np.ndarray:
    """A list column, without nulls and with lists of one length, as a matrix."""
    return np.asarray(column.flatten()).astype(kind, copy=False).reshape(len(column), -1)


def _added(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over all batches of rows, added up in each task and then by Spark."""
    def run(batches):
        total = sum(measure(_rows(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "value"])

    parts = vectors.select("vector").mapInArrow(run, f"place int, value {kind}")
    return parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()["value"].to_numpy()


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` is complete and as long as most."""
    whole = vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
    usual = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return whole.where(F.size("vector") == F.lit(usual["length"] if usual else 0))


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from the different values of ``vector`` (whole numbers); None if there are none."""
    different = staged(usable(vectors).select(F.col("vector").cast("array<bigint>").alias("vector")).distinct(), "different-vectors")
    n = different.count()
    if not n:
        return None
    sums = _added(different, lambda x: x.sum(0), "bigint")

    def covariance(basis: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            x = (n * x - sums) / n
            return x.T @ (x @ basis)
        return _added(different, product).reshape(basis.shape) / n

    total = float(_added(different, lambda x: np.square((n * x - sums) / n).sum(0)).sum() / n)
    width = min(len(sums), components + GUARDS)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(len(sums), width)))[0]
    for _ in range(MOST_ROUNDS):
        image = covariance(basis)
        variances, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = np.linalg.norm(image - basis * variances, axis=0)[:components]
        if width == len(sums) or residuals.max() <= RESIDUAL * variances[0]:
            break
        basis = np.linalg.qr(_damped(basis, image, covariance, max(variances[-1], 1e-6 * variances[0])))[0]
    else:
        raise ArithmeticError(f"no certified components after {MOST_ROUNDS} rounds; residuals {residuals}")

    kept = variances[:components] > NO_VARIANCE * max(variances[0], 0)
    basis, variances = basis[:, :components][:, kept], variances[:components][kept]
    scaled = basis / np.sqrt(variances)

    def products(x: np.ndarray) -> np.ndarray:
        x = (n * x - sums) / n @ scaled
        return x.T @ x

    error = float(np.abs(_added(different, products).reshape(scaled.shape[1], -1) / n - np.eye(scaled.shape[1])).max()) if len(variances) else 0.0
    remove([different], vectors.sparkSession)
    return Whitening(n, sums, basis, variances, total, error)


def _damped(basis: np.ndarray, image: np.ndarray, covariance: Callable[[np.ndarray], np.ndarray], cut: float) -> np.ndarray:
    """The Chebyshev polynomial of the covariance that stays within 1 on [0, cut], applied to ``basis``; ``image`` is its product."""
    before, now = basis, 2 * image / cut - basis
    for _ in range(DEGREE - 1):
        size = np.abs(now).max()  # scaled alike, the two terms keep their recurrence
        before, now = now / size, 2 * (2 * covariance(now / size) / cut - now / size) - before / size
    return now


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """The usable rows of ``vectors`` with ``deviation``, the exact sum of (n x - S)² over all entries (null beyond 64 bits), and the
    list ``whitened``, one number for each component.  Columns of these names are replaced; without a model there are no rows."""
    vectors = vectors.drop("deviation", "whitened")
    if model is None:
        return vectors.limit(0).withColumns({"deviation": F.lit(None).cast("bigint"), "whitened": F.array().cast("array<double>")})
    n, sums, scaled, at = model.n, model.sums, model.components / np.sqrt(model.variances), vectors.columns.index("vector")

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                apart = n * _rows(batch.column(at)) - sums
                squares = np.square(apart.astype(float)).sum(1)
                deviation = pa.array(np.square(apart).sum(1), mask=squares > 2.0 ** 62.99)
                values = apart / n @ scaled
                ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
                whitened = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, deviation, whitened], [*batch.schema.names, "deviation", "whitened"])

    rows = vectors.where(F.col("vector").isNotNull() & (F.size("vector") == len(sums)) & F.forall("vector", lambda x: x.isNotNull()))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema), "deviation bigint, whitened array<double>"])
    return rows.mapInArrow(run, schema)
