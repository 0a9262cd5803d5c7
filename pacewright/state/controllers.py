"""Pacing controller state tables, with one snapshot per tick."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from pacewright.functions.clock import SLOT_TIMESTAMP_SQL, Tick, count_resets
from pacewright.operators.controllers import Controller
from pacewright.operators.frames import in_predicate
from pacewright.operators.pacing import PACING_KEY, PacingInputs
from pacewright.operators.skew import Lookup, spread
from pacewright.operators.timeline import get_distinct_timestamps
from pacewright.session import run_together
from pacewright.sources.folders import Folder, materialize_with_metrics
from pacewright.sources.partitioned import SnapshotTable
from pacewright.sources.snapshots import ExpiringSnapshots
from pacewright.sources.tables import SCHEMAS
from pacewright.sources.warehouse import Named, CatalogSnapshotTable

_ROW_KEY = ["ts", *PACING_KEY]
_FINISHED = "finished"


class ControllerTable(ExpiringSnapshots):
    """Base class for a controller's snapshot table and its update operations.

    Updates are idempotent: each starts from the snapshot strictly before its first tick, never from
    its own output, so a rerun does not apply a step twice.
    """

    controller: Controller

    def advance(self, inputs: PacingInputs, tick: Tick) -> None:
        """Compute and overwrite the snapshot for one tick."""
        self.write_snapshot(
            self.controller.step(inputs, tick, self._start_for(tick)), tick.ts
        )

    def rebuild(self, inputs: PacingInputs, ticks: Sequence[Tick]) -> None:
        """Recompute and overwrite the snapshots for multiple ticks in a single query."""
        if ticks:
            self.replace(
                self.controller.history(inputs, ticks, self._start_for(ticks[0]))
            )

    def run_through(
        self, inputs: PacingInputs, first_tick: Tick, last_tick: Tick
    ) -> None:
        """Overwrite the snapshots in an inclusive range, clearing ticks that have no plan rows."""
        plan_df = inputs.plan.filter(
            f"ds BETWEEN '{first_tick.plan_day}' AND '{last_tick.plan_day}'"
        )
        inputs = replace(inputs, plan=plan_df)
        ticks = [
            tick
            for tick in self.controller.ticks(inputs)
            if first_tick.ts <= tick.ts <= last_tick.ts
        ]
        timestamps_in_range = {
            ts for ts in self._candidates() if first_tick.ts <= ts <= last_tick.ts
        }
        self.clear(timestamps_in_range - {tick.ts for tick in ticks})
        self.rebuild(inputs, ticks)

    def backfill(self, inputs: PacingInputs) -> DataFrame:
        """Compute every planned tick from empty state and return the stored snapshots."""
        ticks = self.controller.ticks(inputs)
        timestamps = [tick.ts for tick in ticks]
        if ticks:
            self.replace(self.controller.history(inputs, ticks, None))
            self.clear(
                {ts for ts in self.partitions() if timestamps[0] < ts < timestamps[-1]}
                - {*timestamps}
            )
        return self.history(timestamps)

    def restart(
        self, inputs: PacingInputs, first_tick: Tick, ticks_per_commit: int
    ) -> DataFrame:
        """Invalidate and recompute the snapshots from ``first_tick`` on, and return them as stored.

        Progress is checkpointed after each commit, so an interrupted restart resumes where it
        stopped. Once :meth:`finish_restart` is called, the next restart recomputes all ticks.
        """
        due_ticks = [
            tick for tick in self.controller.ticks(inputs) if tick.ts >= first_tick.ts
        ]
        timestamps = {tick.ts for tick in due_ticks}
        checkpoint = self._attempt(first_tick)
        last_committed_ts = max(checkpoint.names(), default="")
        if not last_committed_ts:
            self.distrust(first_tick.ts, replaced=timestamps)
        for ticks in batched(
            (tick for tick in due_ticks if tick.ts > last_committed_ts),
            ticks_per_commit,
        ):
            self.rebuild(inputs, ticks)
            checkpoint.mark(ticks[-1].ts)
        return self.history(timestamps)

    def distrust(self, first_ts: str, replaced: Collection[str] = ()) -> None:
        """Clear the snapshots from ``first_ts`` on, except those about to be ``replaced``.

        Nothing is modified if the preceding snapshot, which is needed to resume, has expired.
        """
        self.predecessor(first_ts)
        self.clear({ts for ts in self._candidates() if ts >= first_ts} - {*replaced})

    def finish_restart(self, first_tick: Tick) -> None:
        """Mark the current attempt as finished so that :meth:`restart` does not resume it."""
        self._attempt(first_tick).mark(_FINISHED)

    def outdated(
        self, ticks: Sequence[Tick], changed: Collection[str] = ()
    ) -> list[Tick]:
        """Return the ticks to rebuild because a snapshot is missing or its reports ``changed``.

        A change never propagates to an earlier tick or past a daily reset, so other days are
        skipped. Ticks that have expired, or whose starting snapshot has, are skipped too.
        """
        settled_ts = self.settled_through()
        ticks = [tick for tick in ticks if tick.ts > settled_ts]
        valid_timestamps = {*self.partitions()} - {*changed}
        period_by_tick = dict(zip(ticks, count_resets(ticks), strict=True))
        stale_ticks = [tick for tick in ticks if tick.ts not in valid_timestamps]
        affected_periods = {period_by_tick[tick] for tick in stale_ticks}
        return [
            tick
            for tick in ticks
            if period_by_tick[tick] in affected_periods and tick.ts >= stale_ticks[0].ts
        ]

    def repair(self, inputs: PacingInputs, late_reports_df: DataFrame) -> DataFrame:
        """Correct the history for late-arriving reports, which ``inputs`` must already include.

        Only the affected campaigns and days are recomputed, and only snapshots that differ are
        rewritten. Returns the changed rows with their old values, and new ones in ``new_<column>``.
        """
        planned_ticks, late_slots, late_campaigns = run_together(
            self.spark,
            lambda: self.controller.ticks(inputs),
            lambda: get_distinct_timestamps(
                late_reports_df.selectExpr(f"{SLOT_TIMESTAMP_SQL} AS ts")
            ),
            lambda: Lookup(late_reports_df.select("job_id").distinct()),
        )
        ticks = self.outdated(planned_ticks, late_slots)
        affected_inputs = replace(
            inputs,
            plan=late_campaigns.join(inputs.plan, ["job_id"]),
            consumption=late_campaigns.join(inputs.consumption, ["job_id"]),
        )
        initial_state_df = self._start_for(ticks[0]) if ticks else None
        value_cols = [name for name in self.schema.names if name not in _ROW_KEY]
        corrected_df = self.controller.history(
            affected_inputs, ticks, initial_state_df
        ).selectExpr(*_ROW_KEY, *(f"{name} AS new_{name}" for name in value_cols))
        stored_df = self.read(tick.ts for tick in ticks)
        repartition_by_key = partial(spread, keys=_ROW_KEY, n_rows=stored_df.count())
        change_predicate = " OR ".join(
            f"NOT ({name} <=> new_{name})" for name in value_cols
        )
        changes_df, metrics = materialize_with_metrics(
            repartition_by_key(stored_df)
            .join(repartition_by_key(corrected_df), _ROW_KEY)
            .filter(change_predicate),
            "collect_set(ts) AS stamps",
        )
        updates_df = changes_df.selectExpr(
            *_ROW_KEY, *(f"new_{name} AS {name}" for name in value_cols)
        )
        affected_df = stored_df.filter(in_predicate("ts", metrics["stamps"]))
        unchanged_df = repartition_by_key(affected_df).join(
            repartition_by_key(updates_df), _ROW_KEY, "left_anti"
        )
        self.replace(unchanged_df.unionByName(updates_df))
        return changes_df

    def _attempt(self, first_tick: Tick) -> Folder:
        attempts_folder = self.folder / f"_restart-{first_tick.ts}"
        return attempts_folder / str(len(attempts_folder.children_holding(_FINISHED)))

    def _start_for(self, tick: Tick) -> DataFrame | None:
        ts = self.predecessor(tick.ts)
        return self.snapshot(ts) if ts else None


class ControllerState(SnapshotTable, ControllerTable):
    """A controller's snapshot table stored in a state folder."""

    def __init__(self, controller: Controller, folder: Folder):
        super().__init__(
            folder / controller.state_table, SCHEMAS[controller.state_table]
        )
        self.controller = controller


class CatalogControllerState(CatalogSnapshotTable, ControllerTable):
    """A controller's snapshot table stored in the warehouse."""

    def __init__(self, controller: Controller, spark: SparkSession, table: Named):
        super().__init__(spark, table, SCHEMAS[controller.state_table])
        self.controller = controller
