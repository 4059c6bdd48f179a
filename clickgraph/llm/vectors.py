"""Vectors stored as arrays of numbers: which can be used, and how tasks read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for a vector with components, none of them missing or infinite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def padded(vector: str, size: int, zero: Column) -> Column:
    """The vector with zeros added up to a size, so that all have the same."""
    return F.concat(F.col(vector), F.array_repeat(zero, F.lit(size) - F.size(vector)))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A row for each vector of a column; all have one size."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
