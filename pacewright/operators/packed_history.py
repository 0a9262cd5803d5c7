"""Cumulative sums for high-dimensional models over any number of runs, using a single shuffle.

One window expression per matrix entry would make the query plan grow quadratically with the
dimension. Instead, each model's steps are sorted by run and streamed through a task in bounded
chunks, with updates vectorized across the models in a chunk. The same function also inverts the
matrices, because a second Python operator in the task would need another worker process with its
own copy of every batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pacewright.functions.linalg import make_batch_inverter
from pacewright.functions.packed import triangle_size

_SUMS_SCHEMA = (
    "template_id string, run int, param_a array<double>, param_b array<double>, "
    "param_ani array<double>"
)
_NUMBERS_AT_ONCE = 2**16


def compute_cumulative_sums(steps: DataFrame, dim: int) -> DataFrame:
    """Compute ``param_a`` and ``param_b`` per ``template_id`` after each ``run`` that lists it.

    Each step holds its increment in the nullable ``terms`` column, and run 0 holds the stored sums.
    If a model was not listed in the previous run, or its A is still the identity, it is reset to
    the identity and the step's ``pooled_theta``. ``param_ani`` is the inverse of A.
    """
    triangle_len = triangle_size(dim)
    chunk_size = max(_NUMBERS_AT_ONCE // dim**2, 1)
    invert = make_batch_inverter()

    # These functions are nested so that executors need NumPy but not this package installed.
    def to_dense(arrays: pa.Array, width: int) -> np.ndarray:
        matrix = np.zeros((len(arrays), width))
        is_valid = np.asarray(arrays.is_valid())
        matrix[is_valid] = np.asarray(arrays.flatten()).reshape(-1, width)
        return matrix

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        upper_indices = np.triu_indices(dim)
        packed_indices = np.zeros((dim, dim), int)
        packed_indices[upper_indices] = packed_indices.T[upper_indices] = np.arange(
            triangle_len
        )
        packed_identity = np.eye(dim)[upper_indices]
        # Row 0 of these three arrays carries over the last step of the previous chunk.
        arms = np.array([None])
        runs = np.zeros(1, int)
        sums = np.zeros((1, triangle_len + dim))
        for chunk in (
            b.slice(offset, chunk_size)
            for b in batches
            for offset in range(0, len(b), chunk_size)
        ):
            arms = np.append(arms[-1:], chunk["template_id"])
            runs = np.append(runs[-1], chunk["run"])
            sums = np.vstack([sums[-1], to_dense(chunk["terms"], triangle_len + dim)])
            priors = np.hstack(
                [
                    np.tile(packed_identity, (len(chunk), 1)),
                    to_dense(chunk["pooled_theta"], dim),
                ]
            )
            is_consecutive = (arms[1:] == arms[:-1]) & (np.diff(runs) == 1)
            for run in np.setdiff1d(runs[1:], [0]):
                indices = np.flatnonzero(runs[1:] == run)
                can_resume = is_consecutive[indices] & (
                    sums[indices, :triangle_len] != packed_identity
                ).any(axis=1)
                sums[indices + 1] += np.where(
                    can_resume[:, None], sums[indices], priors[indices]
                )
            is_new = runs[1:] > 0
            if is_new.any():
                keys = chunk.select(["template_id", "run"]).filter(is_new)
                totals = sums[1:][is_new]
                a, b = to_list_array(totals[:, packed_indices.ravel()]), to_list_array(
                    totals[:, triangle_len:]
                )
                models = keys.append_column("param_a", a).append_column("param_b", b)
                yield models.append_column("param_ani", invert(a))

    input_df = steps.select("template_id", "run", "terms", "pooled_theta")
    sorted_df = input_df.repartition("template_id").sortWithinPartitions(
        "template_id", "run"
    )
    return sorted_df.mapInArrow(accumulate_partition, _SUMS_SCHEMA)
