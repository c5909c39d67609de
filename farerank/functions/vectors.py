"""Convert numeric columns between Spark arrays and NumPy matrices."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble_vector(names: Iterable[str]) -> Column:
    """Pack numeric or boolean columns into an array of doubles, which Spark transfers to Python faster."""
    elements_sql = ", ".join(f"CAST(`{name}` AS double)" for name in names)
    return F.expr(f"CAST(array({elements_sql}) AS array<double>)")


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert :func:`assemble_vector` values to an (n_columns, n_rows) array, mapping nulls and infinities to NaN."""
    flat_values = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = flat_values.reshape(
        len(vectors), len(flat_values) // max(len(vectors), 1)
    ).T.copy()
    matrix[np.isinf(matrix)] = np.nan
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert an (n_columns, n_rows) array to an Arrow list array with one list per row."""
    offsets = np.arange(matrix.shape[1] + 1, dtype=np.int32) * np.int32(len(matrix))
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())
