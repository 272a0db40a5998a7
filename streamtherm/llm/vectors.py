"""Array columns of numbers as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_vector(name: str) -> Column:
    """The array column with doubles; null where it is null or holds a null, NaN or infinite entry."""
    vector = F.col(name).cast("array<double>")
    return F.when(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), vector)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros, and null ones have nothing else."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
