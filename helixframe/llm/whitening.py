"""Whitening of embeddings: uncorrelated components of equal variance.

The scatter of all vectors is summed as whole numbers, centred before they are
multiplied, so neither an offset nor the order of tasks changes a digit. Its
pivoted Cholesky factor is small and triangular; one-sided Jacobi rotations make
the factor's columns orthogonal, after which their squared norms are the
eigenvalues and the columns themselves, at unit length, the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.storage import row_slices
from helixframe.llm.vectors import common_length, scaled_vectors

#: Scaled entries this far from zero are no longer exact once summed over a slice of rows.
LARGEST = 2.0**50
SLICE_ROWS = 4096
#: Variance, as a share of the largest, below which a component is rounding noise.
NOISE = 1e-14
WHOLE = pa.decimal128(38)


class Whitening(NamedTuple):
    """A fitted whitening: of ``count`` vectors, their ``totals`` by dimension, and unit ``components`` as columns."""

    count: int
    totals: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    scale: int
    offset: int

    @property
    def length(self) -> int:
        return len(self.totals)

    def centred(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors less the whole part of the mean, and the rest of the mean times ``count``."""
        whole = [total // self.count for total in self.totals]
        rest = [total - self.count * part for total, part in zip(self.totals, whole)]
        return vectors - np.array(whole, np.int64), np.array(rest, np.int64)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        near, rest = self.centred(vectors)
        return (near - rest / self.count) @ (self.components / np.sqrt(self.variances))


def _vectors(batches: Iterable[pa.RecordBatch], length: int, scale: int, offset: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Short slices of the rows, whose last column holds vectors, with the numbers and entries of the usable ones."""
    for batch in row_slices(batches, SLICE_ROWS):
        rows, found = scaled_vectors(batch.column(batch.num_columns - 1), length, scale, LARGEST)
        if len(rows):
            yield batch, rows, found + offset


def _summed(vectors: DataFrame, parts: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]], dtype: pa.DataType, sql_type: str) -> DataFrame:
    """Every entry of the matrices that tasks return, added up: ``i, j, total``."""

    def entries(batches):
        total = sum(parts(batches))
        if not np.isscalar(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel().tolist(), dtype)], names=["i", "j", "total"])

    return vectors.mapInArrow(entries, f"i int, j int, total {sql_type}").groupBy("i", "j").agg(F.sum("total").alias("total"))


def whole_products(vectors: np.ndarray) -> np.ndarray:
    """``vectorsᵀ vectors`` as exact Python integers, by floating point where that is exact too."""
    largest = int(np.abs(vectors).max(initial=0))
    if largest * largest * len(vectors) < 2**53:
        floats = vectors.astype(np.float64)
        return (floats.T @ floats).astype(np.int64).astype(object)
    whole = vectors.astype(object)
    return whole.T @ whole


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns ``F`` with ``F Fᵀ = matrix``, largest remaining variance first; triangular in that order of rows."""
    left, columns = matrix.copy(), []
    least = NOISE * max(np.diag(left).max(initial=0), 0)
    while len(columns) < len(left):
        at = int(np.argmax(np.diag(left)))
        if left[at, at] <= least:
            break
        column = left[:, at] / np.sqrt(left[at, at])
        left -= np.outer(column, column)
        left[at, :] = left[:, at] = 0
        columns.append(column)
    return np.array(columns, matrix.dtype).reshape(-1, len(left)).T


def rotate_orthogonal(factor: np.ndarray) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are orthogonal.

    In every step all columns are paired, so a sweep over all pairs takes as many steps as there are columns.
    """
    size = factor.shape[1] + factor.shape[1] % 2
    columns = np.zeros((factor.shape[0], size), factor.dtype)
    columns[:, : factor.shape[1]] = factor
    order, close = np.arange(size), len(factor) * np.finfo(factor.dtype).eps
    turned = size > 0
    while turned:
        turned = False
        for _ in range(size - 1):
            one, two = order[: size // 2], order[size // 2 :][::-1]
            a, b = columns[:, one], columns[:, two]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > close * np.sqrt(aa * bb)
            turned |= bool(turn.any())
            ratio = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.sqrt(1 + ratio * ratio)), 0)
            cosine = 1 / np.sqrt(1 + tangent * tangent)
            columns[:, one], columns[:, two] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
    return columns[:, : factor.shape[1]]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors as columns and their eigenvalues, largest first; none for variance that is noise."""
    rotated = rotate_orthogonal(pivoted_cholesky(covariance))
    variances = (rotated * rotated).sum(0)
    order = [at for at in np.argsort(-variances, kind="stable") if variances[at] > NOISE * variances.max()]
    return (rotated[:, order] / np.sqrt(variances[order])).astype(float), variances[order].astype(float)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32, scale: int = 64, offset: int = 0) -> Whitening:
    """Fit a whitening to all vectors of ``vector_col``, taken as whole numbers ``floor(scale * entry) + offset``.

    Vectors that are null, hold a null, infinite or undefined entry or one beyond
    ``LARGEST``, or have another length than most take no part. There are fewer ``components``
    if the vectors vary in fewer directions, and none if all are equal or there is no vector.
    Only sums by dimension and by pair of dimensions come to the driver.
    """
    length = common_length(vectors, vector_col)
    column = vectors.select(F.col(vector_col).alias("vector"))

    def add(batches):
        for _, _, found in _vectors(batches, length, scale, offset):
            yield np.array([[len(found), *found.sum(axis=0).tolist()]], object)

    sums = {row.j: int(row.total) for row in _summed(column, add, WHOLE, "decimal(38,0)").collect()} if length else {}
    count, totals = sums.get(0, 0), [sums.get(at + 1, 0) for at in range(length if sums else 0)]
    fitted = Whitening(count, totals, np.zeros((len(totals), 0)), np.zeros(0), 0.0, scale, offset)
    if not count:
        return fitted

    def multiply(batches):
        for _, _, found in _vectors(batches, length, scale, offset):
            yield whole_products(fitted.centred(found)[0])

    covariance = np.zeros((length, length), np.longdouble)
    rest = fitted.centred(np.zeros((1, length), np.int64))[1].tolist()
    for i, j, total in _summed(column, multiply, WHOLE, "decimal(38,0)").collect():
        covariance[i, j] = np.longdouble(str(count * int(total) - rest[i] * rest[j])) / np.longdouble(str(count * count))
    found, variances = principal_components(covariance)
    return fitted._replace(components=found[:, :components], variances=variances[:components], total_variance=float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, deviation, whitened`` of every usable vector (see :func:`fit_whitening`); repeated rows stay.

    ``whitened`` is the centred vector on every component, in standard deviations.
    ``deviation`` is its exact squared distance from the mean, times the squared count.
    """
    dtype = vectors.schema[id_col].dataType.simpleString()

    def project(batches):
        for batch, rows, found in _vectors(batches, fitted.length, fitted.scale, fitted.offset) if fitted.count else ():
            near, rest = fitted.centred(found)
            bound = fitted.count * (int(np.abs(near).max()) + 1)
            apart = near * fitted.count - rest if bound * bound * fitted.length < 2**63 else near.astype(object) * fitted.count - rest
            whitened = fitted.project(found)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * whitened.shape[1], pa.int32()), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array((apart * apart).sum(axis=1).tolist(), WHOLE), lists], names=[id_col, "deviation", "whitened"]
            )

    return vectors.select(id_col, vector_col).mapInArrow(project, f"`{id_col}` {dtype}, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> float:
    """How far the covariance of all whitened vectors is from the identity, by its worst entry; 0 without components."""

    def multiply(batches):
        for _, _, found in _vectors(batches, fitted.length, fitted.scale, fitted.offset):
            whitened = fitted.project(found)
            yield whitened.T @ whitened

    if not len(fitted.variances):
        return 0.0
    entries = _summed(vectors.select(F.col(vector_col).alias("vector")), multiply, pa.float64(), "double")
    return entries.agg(F.max(F.abs(F.col("total") / fitted.count - F.when(F.col("i") == F.col("j"), 1).otherwise(0)))).first()[0]
