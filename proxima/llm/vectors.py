"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether an array column is there, not empty and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def commonest_length(df: DataFrame, vector: str) -> int:
    """The length that most vectors have (the smaller one of a tie); 0 without rows."""
    row = df.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), "d").first()
    return row["d"] if row else 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)
