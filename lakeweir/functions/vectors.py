"""Vector column validation and conversions between Arrow list arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    lit,
)


def is_finite(vector: Column) -> Column:
    """Check that the vector has no null, NaN or infinite elements."""
    infinity = float("inf")
    # array_contains returns null instead of false when there is no match and the array contains a null.
    has_no_nan = ~array_contains(vector, lit(float("nan")).cast("float"))
    is_bounded = (array_min(vector) > -infinity) & (array_max(vector) < infinity)
    return coalesce(has_no_nan & is_bounded, lit(False))


def is_zero(vector: Column) -> Column:
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that the vector has exactly `dimensions` elements, all finite."""
    return (array_size(vector) == dimensions) & is_finite(vector)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow array of float32 vectors."""
    num_rows, dimensions = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * dimensions
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())
