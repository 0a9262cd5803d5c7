"""Run NumPy kernels over the Arrow batches of a DataFrame with bounded memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacewright.sources.folders import create_scratch_folder

Columns = Sequence[pa.Array | np.ndarray | list]

SLICE_BYTES = 2 * 2**20

_PACKAGE_NAME = "pacewright"
_contexts_with_package = WeakSet()
_package_lock = Lock()


def sanitize_text(column: str | Column) -> Column:
    """Prepare text for kernels: convert null to an empty string and replace malformed UTF-8."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices of total size at most ``limit``, excluding each slice's last row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def make_arrow_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps a string or array column to a struct matching ``schema``.

    The kernel receives about ``slice_size`` bytes or elements per call. Values are never split.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slice_by_size(_get_value_sizes(values), slice_size):
                yield _to_record_batch(
                    kernel(values[row_slice]), arrow_schema
                ).to_struct_array()
                _release_memory()

    _ship_package(spark)
    return F.arrow_udf(apply, spark_schema)


def make_scalar_udf(
    spark: SparkSession, func: Callable[..., tuple], schema: str
) -> Callable[..., Column]:
    """Create a row-at-a-time :func:`make_arrow_udf`, for sequential searches on small values."""
    spark_schema = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(spark_schema))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    _ship_package(spark)
    return F.arrow_udf(apply, spark_schema)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields plain columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in kernel(batches)
        )
        _release_memory()

    _ship_package(df.sparkSession)
    return df.mapInArrow(apply, spark_schema)


def apply_per_group(
    dfs: Sequence[DataFrame], key: str, kernel: Callable[..., Columns], schema: str
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by ``key`` and run ``kernel`` via ``applyInArrow``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*tables: pa.Table) -> pa.Table:
        batch = _to_record_batch(kernel(*tables), arrow_schema)
        _release_memory()
        return pa.Table.from_batches([batch])

    _ship_package(dfs[0].sparkSession)
    grouped, *others = (df.groupBy(key) for df in dfs)
    if others:
        return grouped.cogroup(*others).applyInArrow(
            lambda left, right: apply(left, right), spark_schema
        )
    return grouped.applyInArrow(lambda table: apply(table), spark_schema)


def split_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``slice_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(_get_value_sizes(batch["text"]), slice_bytes):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like :func:`to_list_array`, but pack rows as binary to avoid per-element work in Spark."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data_buffer = pa.py_buffer(values.view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_blobs(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Unpack a column produced by :func:`pack_blobs` into one flat array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def to_struct_list_array(
    row_indices: np.ndarray, n_rows: int, **fields: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build one list of structs per row from flat fields and their ascending row indices."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(structs, np.searchsorted(row_indices, np.arange(n_rows + 1)))


def _get_value_sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(arrow_type)
            if isinstance(column, pa.Array)
            else pa.array(column, arrow_type)
        )
        for column, arrow_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_package(spark: SparkSession) -> None:
    """Make the kernels importable on executors via the shared directory, once per application."""
    context = spark.sparkContext
    with _package_lock:
        if context in _contexts_with_package:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, files(_PACKAGE_NAME), _PACKAGE_NAME)
        zip_path = create_scratch_folder(spark) / f"{_PACKAGE_NAME}-kernels.zip"
        zip_path.write(zip_buffer.getvalue())
        context.addPyFile(zip_path.uri())
        _contexts_with_package.add(context)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
