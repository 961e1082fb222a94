"""Vectors of whole numbers from array columns, shared by the jobs on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """The length of most vectors, the smallest on ties; 0 if none has entries."""
    size = F.size(vector_col)
    return vectors.filter(size > 0).agg(F.mode(size, True)).first()[0] or 0


def scaled_vectors(column: pa.Array, length: int, scale: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and its entries as ``floor(scale * entry)``.

    A vector is usable if it has ``length`` entries and none is null, not finite,
    or ``limit`` or more from zero once scaled.
    """
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == length)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.floor(entries.reshape(len(rows), length) * scale)
    usable = (np.abs(scaled) < limit).all(axis=1)
    return rows[usable], scaled[usable].astype(np.int64)
