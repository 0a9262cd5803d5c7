"""Arrow-batched LAPACK calls for matrix operations that have no simple closed form.

Each function maps a column of row-major square matrices, which may differ in size, to a column of
arrays. They run once per model, after Spark has aggregated the log into sums.
"""

from collections.abc import Callable
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

_DOUBLE_ARRAY_TYPE = pa.list_(pa.float64())
_NUMBERS_AT_ONCE = 2**16


def inverse(matrix: str) -> Column:
    """Return the row-major inverse, or null if the matrix is null or singular."""
    return _apply_matrix_udf(np.linalg.inv, matrix)


def eigenvalues(matrix: str) -> Column:
    """Return the eigenvalues of a symmetric matrix in ascending order."""
    return _apply_matrix_udf(np.linalg.eigvalsh, matrix)


def make_batch_inverter() -> Callable[[pa.Array], pa.Array]:
    """Return an Arrow-level :func:`inverse` for tasks whose matrices are already in Python."""
    return _make_batched_kernel(np.linalg.inv)


def _apply_matrix_udf(
    kernel: Callable[[np.ndarray], np.ndarray], matrix: str
) -> Column:
    return F.arrow_udf(_make_batched_kernel(kernel), ArrayType(DoubleType()))(matrix)


def _make_batched_kernel(
    kernel: Callable[[np.ndarray], np.ndarray],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``kernel`` to process batches in small chunks, as matrices are copied several times."""
    max_chunk_elements = _NUMBERS_AT_ONCE

    # Everything the task runs is nested here, so executors need NumPy but not this package.
    def apply_to_stack(stack: np.ndarray) -> list[pa.Array]:
        try:
            results = kernel(stack).reshape(len(stack), -1)
        except np.linalg.LinAlgError:
            if len(stack) == 1:
                return [pa.nulls(1, _DOUBLE_ARRAY_TYPE)]
            return [
                part
                for half in np.array_split(stack, 2)
                for part in apply_to_stack(half)
            ]
        return [
            pa.FixedSizeListArray.from_arrays(results.ravel(), results.shape[1]).cast(
                _DOUBLE_ARRAY_TYPE
            )
        ]

    def apply_to_chunk(matrices: pa.Array) -> pa.Array:
        sizes = matrices.value_lengths().fill_null(0).to_numpy()
        parts = [pa.nulls(np.count_nonzero(sizes == 0), _DOUBLE_ARRAY_TYPE)]
        for size in np.unique(sizes[sizes > 0]):
            entries = (
                matrices.filter(sizes == size).flatten().to_numpy(zero_copy_only=False)
            )
            parts += apply_to_stack(entries.reshape(-1, isqrt(size), isqrt(size)))
        size_order = np.argsort(sizes, kind="stable")
        return pa.concat_arrays(parts).take(np.argsort(size_order))

    def apply_to_batch(matrices: pa.Array) -> pa.Array:
        max_size = matrices.value_lengths().fill_null(0).to_numpy().max(initial=1)
        chunk_rows = max(max_chunk_elements // int(max_size), 1)
        starts = range(0, max(len(matrices), 1), chunk_rows)
        return pa.concat_arrays(
            [apply_to_chunk(matrices.slice(start, chunk_rows)) for start in starts]
        )

    return apply_to_batch
