"""Storage-agnostic state snapshots: each run writes its full state under its own ``ts``."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pacewright.functions.clock import subtract_days
from pacewright.operators.frames import in_predicate
from pacewright.operators.timeline import within
from pacewright.sources.folders import Folder

_EXPIRY_MARKER = "_EXPIRED_BEFORE"
_SEEDED = "_SEEDED"


class SnapshotExpiredError(ValueError):
    """Raised when a run requires an expired snapshot."""


def read_expiry_cutoff(folder: Folder) -> str:
    """Return the timestamp before which a table's snapshots have expired, or "" if none have."""
    return max((folder / _EXPIRY_MARKER).names(), default="")


class ExpiringSnapshots(ABC):
    """Base class for snapshot tables in which snapshots older than a cutoff expire.

    Expired snapshots are excluded from reads, cannot be rewritten, and are hidden from external
    systems. Their files are left in place for the storage lifecycle policy to clean up.
    """

    spark: SparkSession
    folder: Folder
    schema: StructType

    @abstractmethod
    def partitions(self) -> list[str]:
        """Return the timestamps of complete, unexpired snapshots in ascending order."""

    @abstractmethod
    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all snapshots or the given ones, skipping any that do not exist."""

    @abstractmethod
    def replace(self, rows: DataFrame, covering: Collection[str] = ()) -> None:
        """Overwrite the snapshots present in ``rows`` and truncate any others in ``covering``."""

    @abstractmethod
    def write_snapshot(self, rows: DataFrame, ts: str) -> None:
        """Overwrite a single snapshot."""

    @abstractmethod
    def clear(self, partitions: Iterable[str]) -> None:
        """Truncate the given snapshots."""

    @abstractmethod
    def _withdraw(self) -> None:
        """Hide expired snapshots from external systems."""

    def seed(self, source: DataFrame | Callable[[], DataFrame]) -> None:
        """Run a one-time backfill of missing snapshots from an existing table.

        If ``source`` is a callable, it is not invoked once the table has been seeded.
        """
        if not (self.folder / _SEEDED).exists():
            source_df = source if isinstance(source, DataFrame) else source()
            self.replace(
                source_df.filter(f"NOT {in_predicate('ts', self.partitions())}")
            )
            self.folder.mark(_SEEDED)

    def snapshot(self, ts: str | None) -> DataFrame:
        """Read one snapshot, or return an empty DataFrame if ``ts`` is ``None``."""
        return self.read([ts] if ts else [])

    def newest(
        self, before: str | None = None, *, through: str | None = None
    ) -> str | None:
        """Return the timestamp of the latest non-empty snapshot.

        ``before`` is an exclusive upper bound and ``through`` is an inclusive one.
        """
        timestamps = reversed(
            within(self._candidates(), before=before, through=through)
        )
        return next((ts for ts in timestamps if not self.snapshot(ts).isEmpty()), None)

    def during(self, start_ts: str, end_ts: str) -> list[str]:
        """Return the timestamps of non-empty snapshots in effect at any point in a time range."""
        subsequent = self._filled(
            within(self.partitions(), after=start_ts, through=end_ts)
        )
        return [*filter(None, [self.newest(through=start_ts)]), *subsequent]

    def history(self, timestamps: Iterable[str] | None = None) -> DataFrame:
        """Read all snapshots or the given ones, with ``ts`` as the first column."""
        return self.read(timestamps).selectExpr("ts", "* EXCEPT (ts)")

    def predecessor(self, ts: str) -> str | None:
        """Return the timestamp of the snapshot that a run at ``ts`` starts from, if any.

        Raises if that snapshot has expired, since the run would silently start from empty state.
        """
        previous_ts = self.newest(before=ts)
        if not previous_ts and ts <= self.settled_through():
            raise SnapshotExpiredError(
                f"cannot run {ts}: the snapshots before {self.horizon()} expired"
            )
        return previous_ts

    def horizon(self) -> str:
        """Return the timestamp before which snapshots have expired, or "" if none have."""
        return read_expiry_cutoff(self.folder)

    def settled_through(self) -> str:
        """Return the latest timestamp that cannot be rerun because its predecessor has expired."""
        cutoff = self.horizon()
        return cutoff and min(self.partitions(), default=cutoff)

    def expire(self, cutoff: str, *, keep_newest: bool = True) -> str:
        """Expire snapshots older than ``cutoff`` and return the effective cutoff.

        The cutoff is persisted first, so the next run can finish an interrupted expiry.
        """
        self.check_expirable()
        if keep_newest:
            cutoff = min(cutoff, self.newest() or cutoff)
        if within(self.partitions(), before=cutoff):
            self.record(_EXPIRY_MARKER, cutoff)
        self._withdraw()
        return cutoff

    def check_expirable(self) -> None:
        """Raise if expiring a snapshot would delete its files."""

    def progress(self, name: str) -> str:
        """Return the latest timestamp recorded for a named checkpoint, or "" if there is none."""
        return max((self.folder / name).names(), default="")

    def record(self, name: str, ts: str) -> None:
        """Record a checkpoint in the table's folder. ``name`` must start with ``_``."""
        self.folder.mark(f"{name}/{ts}")

    def _candidates(self) -> list[str]:
        """Return timestamps that may have a snapshot. Override if a superset is cheaper to list."""
        return self.partitions()

    def _filled(self, timestamps: list[str]) -> list[str]:
        """Filter to non-empty snapshots. Override if ``partitions`` includes truncated ones."""
        return timestamps

    def _unexpired(self, timestamps: Iterable[str]) -> list[str]:
        cutoff = self.horizon()
        return [ts for ts in timestamps if ts >= cutoff]

    def _unexpired_rows(self, df: DataFrame) -> DataFrame:
        cutoff = self.horizon()
        return df.filter(f"ts >= '{cutoff}'") if cutoff else df

    def _refuse_expired(self, ts: str) -> None:
        if ts < (cutoff := self.horizon()):
            raise SnapshotExpiredError(
                f"cannot write {ts}: the snapshots before {cutoff} expired"
            )


class RollingRetention:
    """Rolling snapshot retention for a long-running writer. Setting ``days`` to 0 disables expiry.

    The snapshot in effect at the start of the retention window is also kept, so late-arriving data
    can still correct every snapshot in the window. Fails fast if the table does not support expiry.
    """

    def __init__(self, table: ExpiringSnapshots, days: int):
        if days < 0:
            raise ValueError(f"cannot keep snapshots for {days} days")
        if days:
            table.check_expirable()
        self._table = table
        self._days = days

    def move_to(self, ts: str) -> None:
        """Expire snapshots superseded before the retention window that ends at ``ts``."""
        if self._days and (
            cutoff := self._table.newest(before=subtract_days(ts, self._days))
        ):
            self._table.expire(cutoff, keep_newest=False)

    def follow_reader(self, ts: str) -> None:
        """Advance the window to the snapshot a reader at ``ts`` uses, however far ahead it is."""
        if self._days and (snapshot_ts := self._table.newest(through=ts)):
            self.move_to(snapshot_ts)
