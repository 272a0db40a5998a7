"""Whitening of vectors: uncorrelated components of variance 1, strongest first.

Every task keeps the eigenvalues and eigenvectors of its own vectors' scatter matrix.  A vector changes
them by a rank-one update: the new eigenvalues are the roots of a secular equation, and directions that the
vector doesn't touch are left out of it (deflation).  The tasks' results are merged in groups, each as a row
of further rank-one updates.  A last pass over all vectors computes their covariance within the axes found,
and its eigenvectors turn the axes into the exact ones (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from streamtherm.llm.stored import stored
from streamtherm.llm.vectors import finite_vector, matrix

EPS = np.finfo(float).eps
MERGED_AT_ONCE = 16
VECTORS_PER_TASK = 10_000  # learning from a vector of 64 numbers takes about a millisecond
#: Components whose variance is below this share of the largest are rounding errors.
LEAST_VARIANCE = 1e-10
FEW_STEPS = 80


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots x of 1 + sum(weights / (poles - x)), and every difference pole - root.

    Poles ascend and weights are positive, so one root lies above each pole and below the next.  Roots are
    kept as distances from the nearest pole, which keeps the differences exact.
    """
    count = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    gap = upper - poles
    middle = poles[:, None] - (poles + gap / 2)
    from_left = (weights @ (1 / middle) > -1) | (np.arange(count) == count - 1)
    origin = np.where(from_left, poles, upper)
    to_pole = poles[:, None] - origin
    low, high = np.where(from_left, 0, -gap / 2), np.where(from_left, gap / 2, 0)
    high[-1] = gap[-1]
    x = (low + high) / 2
    below = np.tri(count).T * weights[:, None]  # weights of the poles below each root
    open_ = np.arange(count)
    for _ in range(FEW_STEPS):
        at = x[open_]
        inverse = 1 / (to_pole[:, open_] - at)
        value = 1 + weights @ inverse
        size = 1 + weights @ np.abs(inverse)
        inverse *= inverse
        slope = weights @ inverse
        far = np.abs(value) > EPS * (8 * size + np.abs(at) * slope)
        if not far.any():
            break
        open_, at, value, slope = open_[far], at[far], value[far], slope[far]
        slope_left = np.einsum("ij,ij->j", below[:, open_], inverse[:, far])
        low[open_] = np.where(value <= 0, at, low[open_])
        high[open_] = np.where(value > 0, at, high[open_])
        # a function with the two neighbouring poles that has the same value and slopes here
        left, right = (poles - origin)[open_] - at, (upper - origin)[open_] - at
        c = value - left * slope_left - right * (slope - slope_left)
        a = (left + right) * value - left * right * slope
        b = left * right * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        inside = (new > low[open_]) & (new < high[open_])
        x[open_] = np.where(inside, new, (low[open_] + high[open_]) / 2)
    return origin + x, to_pole - x


def updated(values: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``axes diag(values) axes' + vector vector'``."""
    part = axes.T @ vector
    rest = vector - axes @ part
    again = axes.T @ rest
    part, rest = part + again, rest - axes @ again
    size = np.linalg.norm(rest)
    if len(values) < len(vector) and size > 1e-13 * np.linalg.norm(vector):
        values, part = np.append(0.0, values), np.append(size, part)
        axes = np.column_stack([rest / size, axes])
    length = np.sqrt(part @ part)
    if not length:
        return values, axes
    least = 8 * EPS * max(values[-1], length * length)
    for i in np.flatnonzero(np.diff(values) <= least):  # equal eigenvalues: one axis takes the whole part
        both = np.hypot(part[i], part[i + 1])
        if both:
            c, s = part[i + 1] / both, part[i] / both
            axes[:, [i, i + 1]] = axes[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            part[i], part[i + 1] = 0, both
    touched = np.abs(part) * length > least
    if not touched.any():
        return values, axes
    poles, part = values[touched], part[touched]
    roots, apart = secular_roots(poles, part * part)
    # the vector for which these roots are exact gives orthogonal eigenvectors
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    turned = np.sqrt(np.abs(np.prod(apart / between, axis=1)))[:, None] / apart
    turned *= np.where(part < 0, -1, 1)[:, None]
    turned /= np.linalg.norm(turned, axis=0)
    values, axes = values.copy(), axes.copy()
    values[touched], axes[:, touched] = roots, axes[:, touched] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


class Spectrum:
    """Number, mean and scatter matrix of some vectors; the matrix as eigenvalues and eigenvectors."""

    def __init__(self, width: int):
        self.n, self.mean = 0, np.zeros(width)
        self.values, self.axes = np.zeros(0), np.zeros((width, 0))

    def add(self, vector: np.ndarray) -> None:
        apart = vector - self.mean
        self.n += 1
        self.values, self.axes = updated(self.values, self.axes, apart * np.sqrt((self.n - 1) / self.n))
        self.mean = self.mean + apart / self.n

    def merge(self, other: Spectrum) -> None:
        n = self.n + other.n
        apart = other.mean - self.mean
        for vector in [apart * np.sqrt(self.n / n * other.n), *(other.axes * np.sqrt(np.maximum(other.values, 0))).T]:
            self.values, self.axes = updated(self.values, self.axes, vector)
        self.n, self.mean = n, self.mean + apart * (other.n / n)

    SCHEMA = "part long, n long, mean array<double>, eigenvalues array<double>, axes array<double>"

    def row(self) -> list:
        return [self.n, self.mean.tolist(), self.values.tolist(), self.axes.ravel().tolist()]

    @classmethod
    def of(cls, row: list) -> Spectrum:
        self = cls(len(row[1]))
        self.n, self.mean, self.values = row[0], np.array(row[1]), np.array(row[2])
        self.axes = np.array(row[3]).reshape(len(self.mean), len(self.values))
        return self


class Moments:
    """Number of rows, sums of their columns and sums of the columns' products."""

    def __init__(self, width: int):
        self.n, self.sums, self.products = 0, np.zeros(width), np.zeros((width, width))

    def merge(self, other: Moments) -> None:
        self.n, self.sums, self.products = self.n + other.n, self.sums + other.sums, self.products + other.products

    SCHEMA = "part long, n long, sums array<double>, products array<double>"

    def row(self) -> list:
        return [self.n, self.sums.tolist(), self.products.ravel().tolist()]

    @classmethod
    def of(cls, row: list) -> Moments:
        self = cls(len(row[1]))
        self.n, self.sums, self.products = row[0], np.array(row[1]), np.array(row[2]).reshape(self.products.shape)
        return self

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def covariance(self) -> np.ndarray:
        return self.products / max(self.n, 1) - np.outer(self.mean, self.mean)


class Whitening(NamedTuple):
    """``(vector - centre) @ axes - shift`` gives the components, which ``explained`` of the variance belongs to."""

    centre: np.ndarray
    axes: np.ndarray
    shift: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.axes - self.shift


def gathered(vectors: DataFrame, start: Callable, work: Callable[[object, pa.Array], None]):
    """What ``start()`` holds after ``work`` has taken in every ``vector``.

    Each task fills one of its own.  These small rows are merged in groups, so neither a task nor the
    driver ever meets all of them.
    """
    kind = type(start())
    names = [part.split()[0] for part in kind.SCHEMA.split(", ")]

    def table(part: int, found) -> pa.Table:
        return pa.table([pa.array([value], pa.list_(pa.float64()) if isinstance(value, list) else pa.int64())
                         for value in (part, *found.row())], names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = start()
        for batch in batches:
            work(found, batch.column("vector"))
        if found.n:
            yield from table(0, found).to_batches()

    def merge(rows: pa.Table) -> pa.Table:
        part, found = rows.column("part")[0].as_py(), None
        for row in rows.drop_columns(["part"]).to_pylist():
            other = kind.of(list(row.values()))
            found = found.merge(other) or found if found else other
        return table(part, found)

    rows = stored(vectors.select("vector").mapInArrow(fill, kind.SCHEMA).withColumn("part", F.spark_partition_id().cast("long")),
                  "partial_results")
    last = rows.agg(F.max("part")).first()[0]
    while last:
        last //= MERGED_AT_ONCE
        rows = rows.withColumn("part", F.floor(F.col("part") / MERGED_AT_ONCE)).groupBy("part").applyInArrow(merge, kind.SCHEMA)
    row: Row | None = rows.first()
    return kind.of(list(row)[1:]) if row else start()


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """The centre, axes and scales that whiten the array column ``vector``.

    Vectors that are null or hold a null, NaN or infinite entry take no part, and shorter ones count as
    ending in zeros.  There are fewer components than asked for if the vectors vary in fewer directions, and
    none for an empty table.  Learning from a vector takes time with the cube of its width.
    """
    vectors = vectors.select(finite_vector("vector").alias("vector")).where("vector is not null")
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()

    def learn(found: Spectrum, column: pa.Array) -> None:
        for vector in matrix(column, width):
            found.add(vector)

    learned = gathered(vectors.repartition(1 + n // VECTORS_PER_TASK), lambda: Spectrum(width), learn)
    basis = np.linalg.qr(learned.axes)[0]
    within = moments_of(vectors, Whitening(learned.mean, basis, np.zeros(basis.shape[1]), np.zeros(0)))
    variance, turn = np.linalg.eigh(within.covariance)
    kept = np.flatnonzero(variance > LEAST_VARIANCE * variance.max(initial=0))[::-1][:components]
    turn = turn[:, kept] / np.sqrt(variance[kept])
    return Whitening(learned.mean, basis @ turn, within.mean @ turn, variance[kept] / max(variance.sum(), EPS))


def moments_of(vectors: DataFrame, whitening: Whitening) -> Moments:
    """Moments of the components that a whitening gives."""
    def add(found: Moments, column: pa.Array) -> None:
        parts = whitening.apply(matrix(column, len(whitening.centre)))
        found.n += len(parts)
        found.sums += parts.sum(axis=0)
        found.products += parts.T @ parts

    return gathered(vectors, lambda: Moments(whitening.axes.shape[1]), add)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest entry by which the whitened vectors' covariance differs from the identity matrix."""
    usable = vectors.select(finite_vector("vector").alias("vector")).where("vector is not null")
    found = moments_of(usable, whitening)
    return float(np.abs(found.covariance - np.eye(len(found.sums))).max(initial=0)) if found.n else 0.0


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``vectors`` with a last column ``whitened``, an array of the components, in place of any of that name.

    It is null for vectors that take no part in the fit.  Repeated rows stay.
    """
    kept = vectors.drop("whitened")
    names = [*kept.columns, "whitened"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("_finite")
            known = column.is_valid().to_numpy(zero_copy_only=False)
            parts = whitening.apply(matrix(column.drop_null(), len(whitening.centre)))
            offsets = pa.array(np.append(0, np.cumsum(known)) * parts.shape[1], pa.int32(), mask=np.append(~known, False))
            yield pa.record_batch([*batch.columns[:-1], pa.ListArray.from_arrays(offsets, pa.array(parts.ravel()))], names)

    schema = StructType([*kept.schema.fields, StructField("whitened", ArrayType(DoubleType()))])
    return kept.withColumn("_finite", finite_vector("vector")).mapInArrow(project, schema)
