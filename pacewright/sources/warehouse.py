"""Tables registered in the session catalog and queryable with plain SQL."""

import hashlib
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import dropwhile, takewhile
from threading import Lock
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacewright.operators.frames import in_predicate
from pacewright.operators.timeline import get_distinct_timestamps
from pacewright.session import configured
from pacewright.sources.folders import Folder, materialize_with_metrics
from pacewright.sources.partitioned import claim_folder
from pacewright.sources.snapshots import ExpiringSnapshots

_OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"
_BUCKETS = "_buckets"

# The overwrite mode is session-wide. Resetting it during a concurrent write would truncate a table.
_overwrite_lock = Lock()


@dataclass(frozen=True)
class Named:
    """A catalog table or database identifier, used in place of a table path or data folder."""

    name: str

    def __post_init__(self):
        if not re.fullmatch(r"\w+(\.\w+)*", self.name, re.ASCII):
            raise ValueError(f"malformed table or database name {self.name!r}")

    def __str__(self) -> str:
        """Return the backtick-quoted SQL identifier."""
        return ".".join(f"`{part}`" for part in self.name.split("."))

    def __truediv__(self, table: str) -> "Named":
        return Named(f"{self.name}.{table}")


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table. ``location`` is ``None`` for views."""

    partitioned_by: list[str]
    location: str | None
    managed: bool


def describe_table(spark: SparkSession, table: Named) -> TableMetadata:
    lines = [
        (row[0], row[1])
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    ]

    def parse_section(heading: str) -> dict[str, str]:
        remaining = list(dropwhile(lambda line: line[0] != heading, lines))[1:]
        return dict(takewhile(lambda line: line[0], remaining))

    details = parse_section("# Detailed Table Information")
    location = unquote(details.get("Location", "")) or None
    return TableMetadata(
        list(parse_section("# col_name")), location, details.get("Type") == "MANAGED"
    )


def list_partitions(spark: SparkSession, table: Named, column: str) -> list[str] | None:
    """List a partition column's values from catalog metadata, or return ``None`` if unavailable."""
    if column not in describe_table(spark, table).partitioned_by:
        return None
    try:
        partition_rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    except AnalysisException:
        return None
    specs = (
        dict(part.split("=", 1) for part in row[0].split("/")) for row in partition_rows
    )
    return sorted({spec[column] for spec in specs if spec[column].isdigit()})


def create_external_table(
    table: Named,
    schema: str,
    folder: Folder,
    partition_cols: Sequence[str],
    bucket_spec: str = "",
) -> None:
    """Register Parquet files as an external table if needed, and pick up newly added files.

    Dropping the table or a partition does not delete any files.
    """
    spark = folder.spark
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    storage_clause = (
        f"USING parquet {partition_clause} {bucket_spec} {_location_clause(folder)}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) {storage_clause}")
    location = describe_table(spark, table).location
    if not location or not folder.is_same(Folder(spark, location)):
        raise ValueError(f"table {table.name} exists and does not lie at {folder.path}")
    if partition_cols:
        spark.catalog.recoverPartitions(str(table))
    spark.catalog.refreshTable(str(table))


def create_database(database: Named, folder: Folder) -> None:
    folder.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} {_location_clause(folder)}"
    )


def get_database_name(folder: Folder) -> Named:
    """Derive a state folder's database name from a hash of its URI."""
    return Named(f"pacewright_{hashlib.sha256(folder.uri().encode()).hexdigest()[:16]}")


def overwrite_partitions(rows: DataFrame, table: Named) -> None:
    """Overwrite the partitions present in ``rows``, committing each only once fully written."""
    with _overwrite_lock, configured(
        rows.sparkSession, _OVERWRITE_MODE_SETTING, "dynamic"
    ):
        rows.sparkSession.sql(
            f"INSERT OVERWRITE {table} BY NAME SELECT * FROM {{rows}}", rows=rows
        )


class BucketedJournal:
    """A state table appended to by load ID and bucketed by ``keys``, so joins do not shuffle it.

    Spark only honors bucketing for catalog tables, so the table is registered in the state folder's
    database. The bucket count is fixed when the table is created.
    """

    def __init__(
        self, folder: Folder, name: str, schema: str, column: str, keys: Sequence[str]
    ):
        self.spark = folder.spark
        table_dir = claim_folder(folder / name)
        if not (table_dir / _BUCKETS).names():
            table_dir.mark(
                f"{_BUCKETS}/{self.spark.conf.get('spark.sql.shuffle.partitions')}"
            )
        self._n_buckets = int((table_dir / _BUCKETS).names()[0])
        self._table = get_database_name(folder) / name
        self._keys = keys
        create_database(get_database_name(folder), folder / "warehouse")
        bucket_spec = f"CLUSTERED BY ({', '.join(keys)}) INTO {self._n_buckets} BUCKETS"
        create_external_table(
            self._table,
            f"{schema}, load string",
            table_dir,
            [column, "load"],
            bucket_spec,
        )

    def read(self) -> DataFrame:
        return self.spark.table(str(self._table))

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the buckets, so a join on the keys shuffles only them."""
        return rows.repartition(self._n_buckets, *self._keys)

    def add(self, rows: DataFrame, load_id: str | int) -> None:
        """Write a load. Re-adding the same load ID overwrites it."""
        overwrite_partitions(
            self.laid_out(rows).withColumn("load", F.lit(str(load_id))), self._table
        )


class CatalogSnapshotTable(ExpiringSnapshots):
    """A catalog table that stores one snapshot per ``ts`` partition and is accessed by name.

    A missing table is created under its database location. If an earlier session left files there,
    as happens with Spark's in-memory catalog, the unexpired snapshots are recovered.
    """

    def __init__(self, spark: SparkSession, table: Named, schema: str):
        self.spark = spark
        self.table = table
        self.schema = StructType.fromDDL(schema)
        if is_new := not spark.catalog.tableExists(str(table)):
            db_name, _, table_name = table.name.rpartition(".")
            database = spark.catalog.getDatabase(
                db_name or spark.catalog.currentDatabase()
            )
            table_dir = claim_folder(
                Folder(spark, unquote(database.locationUri)) / table_name
            )
            create_external_table(table, schema, table_dir, ["ts"])
        self._description = describe_table(spark, table)
        if self._description.partitioned_by != ["ts"]:
            raise ValueError(f"table {table.name} has to be partitioned by ts alone")
        self.folder = Folder(spark, self._description.location)
        if is_new:
            self._withdraw()

    def partitions(self) -> list[str]:
        return self._unexpired(self._registered())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        df = self._unexpired_rows(self.spark.table(str(self.table)))
        filtered_df = (
            df if partitions is None else df.filter(in_predicate("ts", partitions))
        )
        return self._decode(filtered_df.select(*self.schema.names).to(self.schema))

    def replace(self, rows: DataFrame, covering: Collection[str] = ()) -> None:
        encoded_df = self._encode(self._unexpired_rows(rows)).select(*self.schema.names)
        # Materialize first: the rows usually derive from this table, and a failure while computing
        # them must leave it unchanged.
        materialized_df, metrics = materialize_with_metrics(
            encoded_df, "collect_set(ts) AS stamps"
        )
        if metrics["stamps"]:
            overwrite_partitions(materialized_df.hint("rebalance", "ts"), self.table)
        self.clear({*covering} - {*metrics["stamps"]})

    def write_snapshot(self, rows: DataFrame, ts: str) -> None:
        self._refuse_expired(ts)
        self.replace(rows.withColumn("ts", F.lit(ts)), [ts])

    def clear(self, partitions: Iterable[str]) -> None:
        if timestamps := set(partitions):
            null_cols = ", ".join(
                f"NULL AS {name}" for name in self.schema.names if name != "ts"
            )
            for ts in sorted(timestamps & {*self.partitions()}):
                target = f"{self.table} PARTITION (ts = '{ts}')"
                self.spark.sql(
                    f"INSERT OVERWRITE {target} BY NAME SELECT {null_cols} LIMIT 0"
                )

    def check_expirable(self) -> None:
        if self._description.managed:
            raise ValueError(
                f"table {self.table.name} is managed, so expiry would delete its files; "
                "make it external"
            )

    def _withdraw(self) -> None:
        cutoff = self.horizon()
        if expired := [
            f"PARTITION (ts = '{ts}')" for ts in self._registered() if ts < cutoff
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.table} DROP IF EXISTS {', '.join(expired)}"
            )

    def _filled(self, timestamps: list[str]) -> list[str]:
        return get_distinct_timestamps(
            self.spark.table(str(self.table)).filter(in_predicate("ts", timestamps))
        )

    def _registered(self) -> list[str]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()
        return sorted(
            filter(str.isdigit, (row[0].removeprefix("ts=") for row in partition_rows))
        )

    def _encode(self, rows: DataFrame) -> DataFrame:
        """Convert rows to the table's storage format."""
        return rows

    def _decode(self, stored_df: DataFrame) -> DataFrame:
        """Convert stored rows to the format that jobs use."""
        return stored_df


def _location_clause(folder: Folder) -> str:
    escaped = re.sub(r"['\\]", r"\\\g<0>", unquote(folder.uri()))
    return f"LOCATION '{escaped}'"
