"""Read-only access to the state tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pacewright.operators.feedback import DIM
from pacewright.operators.models import MODEL_SCHEMA, import_models
from pacewright.operators.timeline import get_distinct_timestamps
from pacewright.sources.changing import TableChanges
from pacewright.sources.folders import Folder
from pacewright.sources.partitioned import SnapshotTable
from pacewright.sources.snapshots import SnapshotExpiredError
from pacewright.sources.tables import (
    SCHEMAS,
    DataDir,
    read_effective_between,
    read_latest,
    read_table,
    get_table_expiry_cutoff,
    resolve_table_name,
)

# Maps each model table to the feedback log it is trained on.
MODEL_LOGS = {"linucb_state": "feedback", "wide_state": "wide_feedback"}


@dataclass(frozen=True)
class StateView:
    """Reads each state table from its write location, or from the inputs until it is first updated.

    Reads never create tables. Models are always returned with numeric parameters of dimension
    ``dim``.
    """

    spark: SparkSession
    data_dir: DataDir
    state_dir: str | None = None
    dim: int = DIM

    def own_table(self, name: str) -> SnapshotTable | None:
        """Return the state folder's table, or None if it has no snapshots or is in the warehouse."""
        folder = self.state_dir and Folder(self.spark, self.state_dir) / name
        if (
            not folder
            or resolve_table_name(self.data_dir, name)
            or not SnapshotTable.exists_in(folder)
        ):
            return None
        table = SnapshotTable(
            folder, MODEL_SCHEMA if name in MODEL_LOGS else SCHEMAS[name]
        )
        return table if table.folders() else None

    def is_live(self, name: str) -> bool:
        """Return whether the table that updates write to exists, rather than just its seed data."""
        if warehouse_table := resolve_table_name(self.data_dir, name):
            return self.spark.catalog.tableExists(str(warehouse_table))
        return bool(self.own_table(name))

    def stamps(self, name: str) -> list[str]:
        """Return the timestamps of all snapshots."""
        if table := self.own_table(name):
            return table.partitions()
        return get_distinct_timestamps(read_table(self.spark, self.data_dir, name))

    def history(self, name: str) -> DataFrame:
        """Return the rows of all snapshots."""
        if table := self.own_table(name):
            return table.read()
        return self._typed(name, read_table(self.spark, self.data_dir, name))

    def in_force(
        self, name: str, *, before: str | None = None, through: str | None = None
    ) -> tuple[str | None, DataFrame]:
        """Return the timestamp and rows of the latest snapshot within the given bound.

        ``before`` is exclusive and ``through`` is inclusive. Raises ``SnapshotExpiredError`` if the
        snapshot has expired, since a job would otherwise silently score, price or publish as if it
        had never existed. As in updates, a fully expired table is treated as empty after its expiry
        cutoff.
        """
        ts, snapshot_df = self._newest_left(name, before, through)
        upper_bound = before or through
        if not ts and upper_bound and (expiry_cutoff := self._horizon(name)):
            if upper_bound <= min(self.stamps(name), default=expiry_cutoff):
                raise SnapshotExpiredError(
                    f"cannot read {name} at {upper_bound}: the snapshots before {expiry_cutoff} expired"
                )
        return ts, snapshot_df

    def newest(
        self, name: str, *, before: str | None = None, through: str | None = None
    ) -> DataFrame:
        """Like :meth:`in_force`, but return only the rows."""
        return self.in_force(name, before=before, through=through)[1]

    def models_of(self, name: str, tick: str) -> DataFrame:
        """Return the snapshot at exactly ``tick``. Raises ``ValueError`` if missing or expired."""
        ts, snapshot_df = self._newest_left(name, None, tick)
        if ts != tick:
            raise ValueError(f"the state holds no models for tick {tick}")
        return snapshot_df

    def during(self, name: str, first_ts: str, last_ts: str) -> TableChanges:
        """Return the unexpired snapshots or input versions in effect at any time in a range."""
        if table := self.own_table(name):
            timestamps = table.during(first_ts, last_ts)
            return TableChanges(table.read(timestamps), timestamps)
        effective_df = read_effective_between(
            self.spark, self.data_dir, name, first_ts, last_ts
        )
        return TableChanges(
            self._typed(name, effective_df), get_distinct_timestamps(effective_df)
        )

    def _newest_left(
        self, name: str, before: str | None, through: str | None
    ) -> tuple[str | None, DataFrame]:
        if table := self.own_table(name):
            ts = table.newest(before, through=through)
            return ts, table.snapshot(ts)
        ts, snapshot_df = read_latest(
            self.spark, self.data_dir, name, before=before, through=through
        )
        return ts, self._typed(name, snapshot_df)

    def _horizon(self, name: str) -> str:
        table = self.own_table(name)
        return (
            table.horizon()
            if table
            else get_table_expiry_cutoff(self.spark, self.data_dir, name)
        )

    def _typed(self, name: str, df: DataFrame) -> DataFrame:
        return import_models(df, self.dim) if name in MODEL_LOGS else df
