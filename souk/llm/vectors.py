"""Whole-number vectors from a column of embeddings, for exact arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return vector.isNotNull() & finite


def in_steps(vector: Column, steps: int, largest: int) -> Column:
    """floor(steps * x) of each component x, held between -largest and largest."""
    def whole(x: Column) -> Column:
        return F.floor(F.least(F.greatest(x.cast("double") * steps, F.lit(-float(largest))), F.lit(float(largest))))
    return F.transform(vector, whole)


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of number lists as rows of ``size`` numbers; zeros fill up shorter ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return values.reshape(-1, size)
    filled = np.zeros((len(lengths), size), values.dtype)
    filled[np.arange(size) < lengths[:, None]] = values
    return filled
