"""Input tables: declared schemas, location resolution and partition-pruned reads.

An input is a Parquet file, a Parquet directory or a catalog table. If it is partitioned by
timestamp or date, functions that take a time bound list and read only the matching partitions, so
the cost of a tick does not grow with the length of the history.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacewright.operators.frames import in_predicate
from pacewright.operators.timeline import (
    get_distinct_timestamps,
    get_latest_timestamp,
    within,
)
from pacewright.session import run_together
from pacewright.sources.folders import Folder
from pacewright.sources.partitioned import READY_MARKER
from pacewright.sources.snapshots import read_expiry_cutoff
from pacewright.sources.warehouse import Named, describe_table, list_partitions

_CANDIDATES_SCHEMA = (
    "candidate_id bigint, user_id bigint, job_id bigint, iscons bigint, feature string, "
    "queued_at timestamp_ntz"
)

SCHEMAS = {
    "bucket_config": "config string",
    "consumption": (
        "job_id bigint, iscons bigint, ds string, hh int, mm int, consumed_uv_num bigint, "
        "reported_at timestamp_ntz"
    ),
    "delivery_plan": "job_id bigint, num bigint, target_num bigint, ds string, hh int, mm int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "feedback": (
        "impression_id bigint, template_id string, feature string, is_clicked bigint, "
        "job_id bigint, iscons bigint, user_id bigint, sent_at timestamp_ntz, ts string"
    ),
    "knapsack_state": (
        "job_id bigint, iscons bigint, need_sent_cnt bigint, theta double, epsilon double, "
        "dual double, ts string"
    ),
    "linucb_state": (
        "template_id string, param_a string, param_ani string, param_b string, "
        "param_theta string, ts string"
    ),
    "live_candidates": _CANDIDATES_SCHEMA,
    "model_terms": "template_id string, dim int, dot string, b_x string",
    "pid_state": "job_id bigint, iscons bigint, dual double, p_t bigint, d_t bigint, ts string",
    "send_candidates": _CANDIDATES_SCHEMA,
    "template_catalog": (
        "job_id bigint, id bigint, main_template_infor string, sub_template_infor string, ts string"
    ),
    "wide_feedback": (
        "impression_id bigint, template_id string, feature string, is_clicked bigint, "
        "job_id bigint, propensity double, ts string"
    ),
    "wide_state": (
        "template_id string, param_a string, param_b string, param_theta string, ts string"
    ),
}

# Columns used by reports and allocation but not required for controller and model updates.
TRACKING_COLUMNS = {
    "consumption": ("reported_at",),
    "feedback": ("impression_id", "job_id", "iscons", "user_id", "sent_at"),
    "template_catalog": ("job_id",),
    "wide_feedback": ("impression_id", "job_id", "propensity"),
}

# Catalog tables for these inputs are updated in place and created if missing.
STATE_TABLES = ("pid_state", "knapsack_state", "linucb_state", "wide_state")

# Inputs with a configurable location.
INPUTS = (*SCHEMAS, "pid_plan", "knapsack_plan")


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


@dataclass(frozen=True)
class TableLocations:
    """A default folder or database with per-table overrides. Every job accepts it as ``data_dir``.

    ``pid_plan`` and ``knapsack_plan`` override the delivery plan for the respective controller.
    """

    folder: str | Named
    tables: Mapping[str, str | Named]


DataDir = str | Named | TableLocations


def resolve_table_path(data_dir: DataDir, name: str) -> str | Named:
    """Return a table's location: a Parquet file or directory path, or a catalog name."""
    if isinstance(data_dir, TableLocations):
        return data_dir.tables.get(name) or resolve_table_path(data_dir.folder, name)
    return (
        data_dir / name if isinstance(data_dir, Named) else f"{data_dir}/{name}.parquet"
    )


def resolve_table_name(data_dir: DataDir, name: str) -> Named | None:
    """Return a table's catalog name, or ``None`` if it is path-based."""
    location = resolve_table_path(data_dir, name)
    return location if isinstance(location, Named) else None


def get_time_column(name: str) -> str:
    """Return the date or timestamp column that an input should be partitioned by."""
    return "ds" if name in ("consumption", "delivery_plan") else "ts"


def resolve_controller_inputs(data_dir: DataDir, controller: str) -> DataDir:
    """Return the input locations, using the controller's plan as ``delivery_plan`` if set."""
    if isinstance(data_dir, TableLocations) and (
        plan := data_dir.tables.get(f"{controller}_plan")
    ):
        return TableLocations(
            data_dir.folder, {**data_dir.tables, "delivery_plan": plan}
        )
    return data_dir


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read an input with its declared schema."""
    return _open(spark, data_dir, name).read()


def read_span(
    spark: SparkSession, data_dir: DataDir, name: str, first: str | None, last: str
) -> DataFrame:
    """Read an inclusive date or timestamp range, with no lower bound if ``first`` is ``None``."""
    source = _open(spark, data_dir, name)
    partitions = source.partitions()
    selected = (
        None
        if partitions is None
        else [p for p in partitions if (first or "") <= p <= last]
    )
    return source.read(selected).filter(
        f"{source.column} BETWEEN '{first or ''}' AND '{last}'"
    )


def list_table_timestamps(
    spark: SparkSession, data_dir: DataDir, name: str
) -> list[str]:
    """List an input's timestamps or dates from its partitions, falling back to a full scan."""
    source = _open(spark, data_dir, name)
    return source.partitions() or get_distinct_timestamps(source.read(), source.column)


def read_latest(
    spark: SparkSession,
    data_dir: DataDir,
    name: str,
    *,
    before: str | None = None,
    through: str | None = None,
) -> tuple[str | None, DataFrame]:
    """Return the timestamp and rows of the latest batch, version or snapshot within the bounds."""
    source = _open(spark, data_dir, name)
    partitions = source.partitions()
    if partitions is None:
        df = source.read()
        latest_ts = get_latest_timestamp(df, before=before, through=through)
        return latest_ts, df.filter(in_predicate("ts", filter(None, [latest_ts])))
    for ts in reversed(within(partitions, before=before, through=through)):
        if not (df := source.read([ts])).isEmpty():
            return ts, df
    return None, source.read([])


def read_effective_between(
    spark: SparkSession, data_dir: DataDir, name: str, first: str, last: str
) -> DataFrame:
    """Read the versions or snapshots in effect at any point from ``first`` through ``last``.

    The file listing is refreshed so that a long-running reader sees writes from other sessions.
    """
    _open(spark, data_dir, name).reload()
    start_ts, _ = read_latest(spark, data_dir, name, through=first)
    return read_span(spark, data_dir, name, start_ts or first, last)


def get_table_expiry_cutoff(spark: SparkSession, data_dir: DataDir, name: str) -> str:
    """Return the timestamp before which a table's snapshots have expired, or "" if none have."""
    path = _open(spark, data_dir, name).reload()
    return read_expiry_cutoff(Folder(spark, path)) if path else ""


def get_table_signature(
    spark: SparkSession, data_dir: DataDir, name: str
) -> tuple | None:
    """Fingerprint an input from file metadata only. Return ``None`` for a view or missing path."""
    source = _open(spark, data_dir, name)
    path = source.reload()
    if not path or not Folder(spark, path).exists():
        return None
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return digest, source.partitions()


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast catalog rows to an input's schema. Missing columns become null, as in file reads."""
    existing_cols = {column.lower() for column in df.columns}
    schema = StructType.fromDDL(SCHEMAS[name])
    casts = (
        F.expr(f.name if f.name in existing_cols else "NULL").cast(f.dataType)
        for f in schema
    )
    return df.select(*casts).toDF(*schema.names)


def read_validated(
    spark: SparkSession, data_dir: DataDir, *names: str, tracking: bool = False
) -> list[DataFrame]:
    """Validate inputs with :func:`check_schemas`, then read them."""
    check_schemas(spark, data_dir, *names, tracking=tracking)
    return [read_table(spark, data_dir, name) for name in names]


def check_schemas(
    spark: SparkSession, data_dir: DataDir, *names: str, tracking: bool = False
) -> None:
    """Raise on missing or mistyped columns, which a declared schema would silently read as null.

    Jobs that persist their output call this first. It costs one file footer read per table, from
    the latest partition. ``TRACKING_COLUMNS`` are optional unless ``tracking`` is set.
    """
    run_together(
        spark,
        *(
            partial(_check_table_schema, spark, data_dir, name, tracking)
            for name in names
        ),
    )


class _InputSource(ABC):
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.column = get_time_column(name)

    @abstractmethod
    def partitions(self) -> list[str] | None:
        """List sorted partition values without reading data; ``None`` if not time-partitioned."""

    @abstractmethod
    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions with the declared schema."""

    @abstractmethod
    def stored_types(self) -> dict[str, str]:
        """Return a mapping of column names to their stored data types."""

    @abstractmethod
    def reload(self) -> str | None:
        """Invalidate any cached file listing and return the storage location."""


class _FileSource(_InputSource):
    def __init__(self, spark: SparkSession, name: str, path: str):
        super().__init__(spark, name)
        self._folder = Folder(spark, path)

    def partitions(self) -> list[str] | None:
        """List partition values, excluding expired snapshots of tables written by pacewright."""
        names = self._folder.names()
        if READY_MARKER in names:
            return (self._folder / READY_MARKER).lines()
        specs = (entry.partition("=") for entry in names)
        return [
            value for key, _, value in specs if key == self.column and value.isdigit()
        ] or None

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        if partitions is None and (self._folder / READY_MARKER).exists():
            partitions = self.partitions()
        return self._load(self.spark.read.schema(SCHEMAS[self.name]), partitions)

    def stored_types(self) -> dict[str, str]:
        non_empty = (
            [p]
            for p in reversed(self.partitions() or [])
            if self.read([p]).inputFiles()
        )
        return dict(self._load(self.spark.read, next(non_empty, None)).dtypes)

    def reload(self) -> str:
        return self._folder.path

    def _load(
        self, reader: DataFrameReader, partitions: Iterable[str] | None
    ) -> DataFrame:
        path = self._folder.path
        if partitions is None:
            return reader.parquet(path)
        partition_paths = (f"{path}/{self.column}={value}" for value in partitions)
        return reader.option("basePath", path).parquet(*partition_paths)


class _CatalogSource(_InputSource):
    def __init__(self, spark: SparkSession, name: str, table: Named):
        super().__init__(spark, name)
        if not spark.catalog.tableExists(str(table)):
            raise SchemaError(f"table {name}: the warehouse has no {table.name}")
        self._table = table

    def partitions(self) -> list[str] | None:
        return list_partitions(self.spark, self._table, self.column)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        df = self.spark.table(str(self._table))
        filtered_df = (
            df
            if partitions is None
            else df.filter(in_predicate(self.column, partitions))
        )
        return conform_to_schema(filtered_df, self.name)

    def stored_types(self) -> dict[str, str]:
        return {
            name.lower(): dtype
            for name, dtype in self.spark.table(str(self._table)).dtypes
        }

    def reload(self) -> str | None:
        self.spark.catalog.refreshTable(str(self._table))
        return describe_table(self.spark, self._table).location


def _open(spark: SparkSession, data_dir: DataDir, name: str) -> _InputSource:
    location = resolve_table_path(data_dir, name)
    return (_CatalogSource if isinstance(location, Named) else _FileSource)(
        spark, name, location
    )


def _check_table_schema(
    spark: SparkSession, data_dir: DataDir, name: str, tracking: bool
) -> None:
    catalog_table = resolve_table_name(data_dir, name)
    if (
        catalog_table
        and name in STATE_TABLES
        and not spark.catalog.tableExists(str(catalog_table))
    ):
        return
    stored_types = _open(spark, data_dir, name).stored_types()
    optional_cols = () if tracking else TRACKING_COLUMNS.get(name, ())
    errors = []
    for field in StructType.fromDDL(SCHEMAS[name]):
        expected = field.dataType.simpleString()
        actual = stored_types.get(
            field.name, expected if field.name in optional_cols else None
        )
        if not actual:
            errors.append(f"{field.name} is missing")
        elif not _is_type_compatible(actual, expected, field.name):
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")


def _is_type_compatible(actual: str, expected: str, column: str) -> bool:
    if column in ("ds", "ts"):
        # Partition discovery infers these as integers, but they read correctly as strings.
        return actual in ("string", "int", "bigint")
    return expected in (
        actual,
        {"int": "bigint", "timestamp": "timestamp_ntz"}.get(actual),
    )
