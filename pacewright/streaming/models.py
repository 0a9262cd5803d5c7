"""Incrementally update the click models as feedback and new catalog versions arrive.

Each micro-batch is aggregated into sums per feedback batch and arm. The sums are journaled under
the micro-batch ID, so a retry overwrites them. Snapshots for the affected catalog versions are then
rebuilt from those sums, so results do not depend on micro-batch boundaries or arrival order.
"""

from collections.abc import Sequence
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pacewright.functions.clock import MAX_TIMESTAMP
from pacewright.operators.feedback import (
    DIM,
    BatchSums,
    aggregate_batches_with_rejects,
    sum_schema,
)
from pacewright.operators.linucb import linucb_history
from pacewright.operators.timeline import filter_time_range, first_at_or_after, within
from pacewright.session import run_together, small_arrow_batches
from pacewright.sources.changing import ChangingTable, TableChanges
from pacewright.sources.folders import Folder
from pacewright.sources.partitioned import Journal
from pacewright.sources.snapshots import RollingRetention
from pacewright.state.models import ModelState, ModelTable, rejected_schema
from pacewright.streaming.sink import StateUpdateCoordinator, build_foreach_batch_writer


class ModelStream:
    """Runs one model update per catalog version, starting from the snapshot at ``start``.

    The catalog is checked for changes on every micro-batch. A late or restated version is computed
    from the journaled sums, along with all later versions.

    Snapshots are written to the ``state`` table if given, otherwise to ``folder``. Feedback uses
    the schema of the ``log`` table. If ``keep_days`` is set, a snapshot expires only once both the
    catalog and the feedback are that many days past it, so neither input can expire snapshots that
    the other may still correct.
    """

    def __init__(
        self,
        catalog: ChangingTable,
        folder: Folder,
        start: str | None,
        dim: int = DIM,
        *,
        state: ModelTable | None = None,
        log: str = "feedback",
        keep_days: int = 0,
    ):
        sums_schema = f"ts string, template_id string, {sum_schema(dim)}"
        self.state = state or ModelState(folder, dim, log=log)
        self._expiry = RollingRetention(self.state, keep_days)
        self.rejected = Journal(
            folder / "rejected_arrivals", rejected_schema(log), "ts"
        )
        self._sums = Journal(folder / "arm_sums", sums_schema, "ts")
        self._catalog = catalog
        self._folder = folder
        self._start = start
        # Feedback and catalog rows may arrive from two concurrent queries.
        self._turns = StateUpdateCoordinator()
        self._new_batches: set[str] = set()
        self._due_through = ""

    def query(self, feedback_df: DataFrame) -> DataStreamWriter:
        new_feedback_df = filter_time_range(feedback_df, after=self._start)
        return build_foreach_batch_writer(
            new_feedback_df, self._folder, "linucb_stream", self._take_feedback
        )

    def catalog_query(self, catalog_df: DataFrame) -> DataStreamWriter:
        """Build the query that ingests a ``StreamedTable`` catalog and processes each version."""
        return build_foreach_batch_writer(
            catalog_df, self._folder, "linucb_catalog", self._take_catalog
        )

    def runs(self) -> list[str]:
        """Return the timestamps of the snapshots written by this stream."""
        return within(self.state.partitions(), after=self._start)

    def newest_run(self) -> DataFrame:
        """Return the latest snapshot written by this stream, or an empty DataFrame if none."""
        latest_ts = self.state.newest()
        return self.state.snapshot(latest_ts if latest_ts in self.runs() else None)

    def advance(self, through: str = "", changed: Sequence[str] = ()) -> TableChanges:
        """Process the catalog versions that feedback has reached, and at least up to ``through``.

        ``changed`` lists the feedback batches that have new rows. Returns the catalog as used in
        this update.
        """
        with self._turns.update(), self._catalog.look() as catalog:
            through, changed = max(through, self._due_through), [
                *changed,
                *self._new_batches,
            ]
            settled_ts = max(self._start or "", self.state.settled_through())
            versions = within(catalog.stamps, after=settled_ts)
            restated_versions = within(catalog.changed, after=settled_ts)
            self.state.clear(
                set(restated_versions).intersection(self.runs()) - {*versions}
            )

            stored_versions = self.runs()
            batch_timestamps = self._sums.partitions()
            latest_feedback_version = (
                (first_at_or_after(versions, batch_timestamps[-1]) or MAX_TIMESTAMP)
                if batch_timestamps
                else ""
            )
            end_ts = max([through, latest_feedback_version, *stored_versions])
            valid_versions = within(
                stored_versions,
                before=min([*changed, *restated_versions], default=None),
            )
            due_versions = (ts for ts in versions if ts <= end_ts)
            self._rebuild(
                catalog.rows,
                list(dropwhile(lambda ts: ts in valid_versions, due_versions)),
            )
            if batch_timestamps and versions:
                self._expiry.move_to(min(batch_timestamps[-1], versions[-1]))
            self._new_batches, self._due_through = set(), ""
            return catalog

    def _take_feedback(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._turns.arrival():
            batches, rejected_df = aggregate_batches_with_rejects(
                batch_df, self.state.dim
            )
            written_partitions, _ = run_together(
                batch_df.sparkSession,
                lambda: self._sums.add(batches.sums, batch_id, cluster=False),
                lambda: self.rejected.add(rejected_df, batch_id),
            )
            self._new_batches.update(written_partitions)
        self.advance()

    def _take_catalog(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._turns.arrival():
            self._catalog.add(batch_df, batch_id)
            self._due_through = MAX_TIMESTAMP
        self.advance()

    def _rebuild(self, catalog_df: DataFrame, versions: list[str]) -> None:
        if not versions:
            return
        previous_df, watermark = self.state.start_for(versions[0])
        timestamps = within(
            self._sums.partitions(), after=watermark, through=versions[-1]
        )
        batches = BatchSums(self._sums.read(timestamps), timestamps)
        history_df = linucb_history(
            catalog_df, batches, previous_df, versions, watermark, self.state.dim
        )
        with small_arrow_batches(history_df.sparkSession):
            self.state.replace(history_df)
