"""Aggregate the update terms of high-dimensional contexts into one vector per model.

A message's ``terms`` are the upper triangle of ``xx'`` followed by its reward vector. At 100
features that is fifty times the size of ``x``, so per-message terms are never shuffled. A task with
many messages for a key pre-aggregates them with one matrix product. If that product would be larger
than the contexts themselves, the task emits the contexts, which are expanded after the shuffle. The
shuffle is therefore no larger than the input, whether the arms are heavily skewed or mostly unique.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.functions import packed

# Expects a message's context in column ``x`` and its reward in column ``r``.
TERMS_EXPR = f"concat({packed.outer_product('x')}, transform(x, entry -> r * entry))"

# Keep chunks small: a Python worker uses several times this much memory, and an executor runs one
# worker per core.
_SLAB_BYTES = 2 * 2**20


def sum_terms(messages: DataFrame, keys: Sequence[str], dim: int) -> DataFrame:
    """Sum the ``terms`` of all messages per key."""
    partial = partial_aggregate(messages, keys, dim)
    return _final_aggregate(
        partial.repartition(*keys).sortWithinPartitions(*keys), keys, dim
    )


def sum_vectors(
    rows: DataFrame, keys: Sequence[str], array_expr: str = "terms"
) -> DataFrame:
    """Sum equal-length arrays element-wise per key into a ``terms`` column."""
    total = Summarizer.sum(array_to_vector(F.expr(array_expr)))
    return rows.groupBy(*keys).agg(vector_to_array(total).alias("terms"))


def partial_aggregate(messages: DataFrame, keys: Sequence[str], dim: int) -> DataFrame:
    """Pre-aggregate messages on the map side.

    Each output row holds either the summed ``terms`` of many messages or one ``x`` and ``r``.
    """
    keys, n_terms, chunk_bytes = (
        list(keys),
        packed.triangle_size(dim) + dim,
        _SLAB_BYTES,
    )

    # Task code is nested so that it is pickled by value: executors need NumPy but not this package.
    def aggregate_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        x = chunk["x"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        r = chunk["r"].to_numpy()
        upper_indices = np.triu_indices(dim)
        indexed = chunk.select(keys).append_column(
            "row", pa.array(np.arange(len(chunk)))
        )
        groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
        group_indices = groups["row_list"].combine_chunks()
        is_hot = group_indices.value_lengths().to_numpy() * dim > n_terms
        terms = [
            np.concatenate([(x[rows].T @ x[rows])[upper_indices], r[rows] @ x[rows]])
            for rows in (
                group.values.to_numpy() for group in group_indices.filter(is_hot)
            )
        ]
        hot_keys = groups.select(keys).filter(is_hot)
        aggregated = hot_keys.append_column("terms", pa.array(terms, chunk["x"].type))
        passthrough = chunk.take(group_indices.filter(~is_hot).flatten())
        return pa.concat_tables(
            [passthrough, aggregated], promote_options="default"
        ).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(b.nbytes for b in buffer) >= chunk_bytes:
                yield from aggregate_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from aggregate_chunk(pa.Table.from_batches(buffer))

    rows = messages.select(*keys, "x", "r")
    input_ddl = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
    return rows.mapInArrow(aggregate_partition, f"{input_ddl}, terms array<double>")


def _final_aggregate(partial: DataFrame, keys: Sequence[str], dim: int) -> DataFrame:
    """Merge :func:`partial_aggregate` output, partitioned and sorted by key, to one row per key."""
    keys, n_terms = list(keys), packed.triangle_size(dim) + dim
    chunk_rows = max(_SLAB_BYTES // (8 * n_terms), 1)

    # Nested so that executors do not need this package, as in partial_aggregate.
    def to_matrix(arrays: pa.Array, n_cols: int) -> np.ndarray:
        return np.asarray(arrays.flatten()).reshape(-1, n_cols)

    def expand_terms(chunk: pa.RecordBatch) -> np.ndarray:
        terms = np.empty((len(chunk), n_terms))
        is_raw = np.asarray(chunk["terms"].is_null())
        x = to_matrix(chunk["x"], dim)
        r = np.asarray(chunk["r"].filter(is_raw))
        i, j = np.triu_indices(dim)
        terms[is_raw] = np.hstack([x[:, i] * x[:, j], r[:, None] * x])
        terms[~is_raw] = to_matrix(chunk["terms"], n_terms)
        return terms

    def to_record_batches(
        group_keys: pa.Table, totals: np.ndarray
    ) -> list[pa.RecordBatch]:
        offsets = np.arange(len(totals) + 1, dtype=np.int32) * n_terms
        # Add 0.0 to normalize -0.0, which a single product can yield but a sum from zero cannot.
        terms = pa.ListArray.from_arrays(offsets, 0.0 + totals.ravel())
        return (
            group_keys.append_column("terms", terms).to_batches() if len(totals) else []
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A chunk's last key may continue in the next chunk, so carry its sum over.
        pending_key = []
        pending_sum = np.empty((0, n_terms))
        for chunk in (
            b.slice(start, chunk_rows)
            for b in batches
            for start in range(0, len(b), chunk_rows)
        ):
            rows = pa.concat_tables(
                [*pending_key, pa.Table.from_batches([chunk.select(keys)])]
            )
            indexed = rows.append_column("row", pa.array(np.arange(len(rows))))
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            group_starts = np.sort(groups["row_min"].to_numpy())
            group_keys = rows.take(group_starts)
            totals = np.add.reduceat(
                np.vstack([pending_sum, expand_terms(chunk)]), group_starts
            )
            yield from to_record_batches(group_keys[:-1], totals[:-1])
            pending_key = [group_keys[-1:]]
            pending_sum = totals[-1:]
        if pending_key:
            yield from to_record_batches(*pending_key, pending_sum)

    return partial.mapInArrow(
        aggregate_partition, partial.select(*keys, "terms").schema
    )
