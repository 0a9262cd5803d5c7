"""Partitioned Parquet tables that jobs overwrite one partition at a time.

Writes use Spark's dynamic partition overwrite. Tasks write to a hidden staging directory, and each
partition is committed with a single rename after all tasks have succeeded. An interrupted run
therefore never leaves a partially written partition for the next run to read.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacewright.session import unless_configured
from pacewright.sources.folders import Folder
from pacewright.sources.snapshots import ExpiringSnapshots

# Manifest of the snapshot timestamps that external systems may read, one per line.
READY_MARKER = "_READY"

_OWNER_MARKER = "_PACEWRIGHT"
_COMPLETE_MARKER = "_WRITTEN"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def claim_folder(folder: Folder) -> Folder:
    """Mark a folder as a pacewright table.

    A non-empty folder without the marker is rejected, so a mistyped path cannot cause data loss.
    """
    if not PartitionedTable.exists_in(folder):
        if folder.names():
            raise FileExistsError(
                f"{folder.path} is in use and is not a pacewright table"
            )
        folder.mark(_OWNER_MARKER)
    return folder


class PartitionedTable:
    """A table partitioned by one timestamp, date or numeric column, created on open if missing."""

    def __init__(self, folder: Folder, schema: str, column: str):
        self.spark = folder.spark
        self.folder = claim_folder(folder)
        self.schema = StructType.fromDDL(schema)
        self.column = column

    @staticmethod
    def exists_in(folder: Folder) -> bool:
        """Return whether the folder contains a table, without creating one."""
        return (folder / _OWNER_MARKER).exists()

    def partitions(self) -> list[str]:
        """Return the sorted values of the readable partitions."""
        return self.folders()

    def folders(self, holding: str | None = None) -> list[str]:
        """List partition values, optionally only for folders containing the entry ``holding``."""
        names = (
            self.folder.children_holding(holding) if holding else self.folder.names()
        )
        prefix = f"{self.column}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, skipping any that do not exist."""
        existing = set(self.partitions())
        return self._scan(
            existing if partitions is None else existing & set(partitions)
        )

    def replace(
        self, rows: DataFrame, covering: Collection[str] = (), *, cluster: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows`` and leave all others unchanged.

        Partitions listed in ``covering`` are truncated if ``rows`` has no data for them.
        Disable ``cluster`` if the input is already grouped by partition.
        """
        files_before = self._files({*covering} & {*self.folders()} if covering else ())
        self._write(rows, [self.column], cluster)
        self.clear(self._not_rewritten(files_before))

    def clear(self, partitions: Iterable[str]) -> None:
        """Truncate partitions, for a rerun that no longer produces rows for them."""
        for value in sorted(partitions):
            self._scan([]).drop(self.column).write.mode("overwrite").parquet(
                self._path(value)
            )

    def _path(self, value: str) -> str:
        return f"{self.folder.path}/{self.column}={value}"

    def _scan(self, values: Iterable[str]) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        # Cap listing parallelism; by default Spark launches one task per directory.
        with unless_configured(self.spark, _LISTING_PARALLELISM_SETTING, parallelism):
            return reader.parquet(*map(self._path, sorted(values))).select(
                *self.schema.names
            )

    def _files(self, values: Iterable[str]) -> dict[str, list[str]]:
        return {
            value: Folder(self.spark, self._path(value)).names() for value in values
        }

    def _not_rewritten(self, before: dict[str, list[str]]) -> set[str]:
        """Return the partitions whose file listing is unchanged.

        Every write generates new file names, so these partitions received no rows.
        """
        return {
            value
            for value, names in self._files(before).items()
            if names == before[value]
        }

    def _write(self, rows: DataFrame, partition_cols: list[str], cluster: bool) -> None:
        def overwrite(df: DataFrame) -> None:
            writer = df.write.partitionBy(*partition_cols).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.mode("overwrite").parquet(self.folder.path)

        rows = rows.select(*self.schema.names)
        if not cluster:
            overwrite(rows)
            return
        # Unlike repartition, rebalance splits a skewed partition across tasks. Per-file overhead
        # dominates for small partitions, so lower the minimum size to spread them across cores too.
        with unless_configured(rows.sparkSession, _MIN_PARTITION_SIZE_SETTING, "64k"):
            overwrite(rows.hint("rebalance", self.column))


class SnapshotTable(PartitionedTable, ExpiringSnapshots):
    """A Parquet table that stores one snapshot per ``ts`` partition.

    A snapshot is visible only once it has a completion marker, which also covers storage without
    atomic directory renames. Revoking that marker would require deleting a file, so external
    systems use the ``READY_MARKER`` manifest instead, from which expired snapshots are removed.
    """

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, schema, "ts")

    def partitions(self) -> list[str]:
        return self._unexpired(self.folders(holding=_COMPLETE_MARKER))

    def snapshot(self, ts: str | None) -> DataFrame:
        return self._scan(self._unexpired([ts] if ts and self._is_complete(ts) else []))

    def write_snapshot(self, rows: DataFrame, ts: str) -> None:
        """Overwrite a single snapshot without reading any other."""
        self._refuse_expired(ts)
        files_before = self._files([ts])
        super()._write(rows.withColumn("ts", F.lit(ts)), ["ts"], cluster=False)
        if not self._not_rewritten(files_before):
            self._complete([ts])
        elif files_before[ts]:
            self.clear([ts])

    def clear(self, partitions: Iterable[str]) -> None:
        if timestamps := set(self._unexpired(partitions)):
            manifest = self.folder / READY_MARKER
            manifest.write_lines(
                [ts for ts in manifest.lines() if ts not in timestamps]
            )
            super().clear(timestamps)

    def _write(self, rows: DataFrame, partition_cols: list[str], cluster: bool) -> None:
        uncommitted_files = self._files(self._unmarked())
        super()._write(self._unexpired_rows(rows), partition_cols, cluster)
        self._complete(self._unmarked() - self._not_rewritten(uncommitted_files))

    def _complete(self, timestamps: Collection[str]) -> None:
        """Mark snapshots complete and add them to the manifest.

        Also adds any complete snapshots that an interrupted run left unlisted.
        """
        self.folder.mark(*(f"ts={ts}/{_COMPLETE_MARKER}" for ts in timestamps))
        manifest = self.folder / READY_MARKER
        known = {*manifest.lines(), *timestamps}
        manifest.write_lines(
            [ts for ts in self._candidates() if ts in known or self._is_complete(ts)]
        )

    def _is_complete(self, ts: str) -> bool:
        return (self.folder / f"ts={ts}/{_COMPLETE_MARKER}").exists()

    def _withdraw(self) -> None:
        (self.folder / READY_MARKER).write_lines(self.partitions())

    def _candidates(self) -> list[str]:
        return self._unexpired(self.folders())

    def _unmarked(self) -> set[str]:
        return {*self.folders()} - {*self.folders(holding=_COMPLETE_MARKER)}


class Journal(PartitionedTable):
    """A table appended to by load ID. Re-adding a load overwrites it, so retries are idempotent."""

    def __init__(self, folder: Folder, schema: str, column: str):
        super().__init__(folder, f"{schema}, load string", column)

    def add(
        self, rows: DataFrame, load_id: str | int, *, cluster: bool = True
    ) -> list[str]:
        """Write a load and return the partitions that contain its rows."""
        self._write(
            rows.withColumn("load", F.lit(str(load_id))), [self.column, "load"], cluster
        )
        return self.partitions_of(load_id)

    def read_load(self, partitions: Iterable[str], load_id: str | int) -> DataFrame:
        """Read one load's rows from the given partitions without scanning other loads."""
        subdirs = (f"{partition}/load={load_id}" for partition in partitions)
        return self._scan(
            subdir
            for subdir in subdirs
            if Folder(self.spark, self._path(subdir)).exists()
        )

    def partitions_of(self, load_id: str | int) -> list[str]:
        return self.folders(holding=f"load={load_id}")
