"""Incrementally update pacing controller histories as reports arrive and the plan changes.

Campaigns and entire ticks without reports must still advance, and a late report affects every later
tick of its day. A per-key state store handles neither case, so reports are journaled and each
micro-batch recomputes the snapshots that are new or that it invalidates.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pacewright.functions.clock import (
    DEFAULT_CLOCK,
    TICK_ALIGNED_SQL,
    SLOT_TIMESTAMP_SQL,
    Clock,
)
from pacewright.operators.controllers import Controller
from pacewright.operators.frames import in_predicate
from pacewright.operators.pacing import (
    SLOT_COLUMNS,
    PacingInputs,
    PlanDaySummary,
    outline_plan,
)
from pacewright.session import run_together
from pacewright.sources.buckets import Bucket
from pacewright.sources.changing import ChangingTable, TableChanges
from pacewright.sources.folders import Folder
from pacewright.sources.partitioned import Journal
from pacewright.sources.snapshots import RollingRetention
from pacewright.sources.tables import SCHEMAS
from pacewright.state.controllers import ControllerState, ControllerTable
from pacewright.streaming.sink import StateUpdateCoordinator, build_foreach_batch_writer

_WATERMARK_MARKER = "_streamed_through"


class PacingStream:
    """Writes controller snapshots through the latest slot reported so far.

    The plan is checked for changes on every micro-batch. A new or restated plan day applies from
    then on, and its earlier snapshots are corrected. Snapshots before ``first_tick`` are never
    rewritten, and the latest of them is the initial state.

    Snapshots are written to the tables in ``states`` if given, otherwise to ``folder``. If
    ``keep_days`` is set, snapshots that many days behind the latest processed tick expire, and
    input for those ticks has no effect.
    """

    def __init__(
        self,
        controllers: Sequence[Controller],
        plan: ChangingTable,
        buckets: Sequence[Bucket],
        folder: Folder,
        first_tick: str = "",
        clock: Clock = DEFAULT_CLOCK,
        *,
        states: Mapping[Controller, ControllerTable] | None = None,
        keep_days: int = 0,
    ):
        self.states = states or {
            controller: ControllerState(controller, folder)
            for controller in controllers
        }
        self._expiry = {
            controller: RollingRetention(self.states[controller], keep_days)
            for controller in controllers
        }
        self._name = "_".join(controller.name for controller in controllers)
        self._reports = Journal(
            folder / f"{self._name}_reports", SCHEMAS["consumption"], "ds"
        )
        self._outline: dict[str, PlanDaySummary] | None = None
        self._plan = plan
        self._buckets = buckets
        self._folder = folder
        self._first_tick = first_tick
        self._clock = clock
        # Reports and plan rows may arrive from two concurrent queries.
        self._turns = StateUpdateCoordinator()
        self._new_slots: set[str] = set()

    def query(self, consumption: DataFrame) -> DataStreamWriter:
        reports_df = consumption.filter(TICK_ALIGNED_SQL)
        return build_foreach_batch_writer(
            reports_df, self._folder, f"{self._name}_stream", self._take_reports
        )

    def plan_query(self, plan_df: DataFrame) -> DataStreamWriter:
        """Build the query that ingests plan rows when the plan is a ``StreamedTable``."""
        return build_foreach_batch_writer(
            plan_df, self._folder, f"{self._name}_plan", self._take_plan
        )

    def advance(self, through: str = "", changed: Collection[str] = ()) -> None:
        """Sync the snapshots with the plan, advancing at least to the tick ``through``.

        ``changed`` lists the slots that have new reports.
        """
        with self._turns.update(), self._plan.look() as plan:
            through, changed = max([through, *self._new_slots]), {
                *changed,
                *self._new_slots,
            }
            self._renew_outline(plan)
            tasks = (
                partial(self._steer, controller, plan, through, changed)
                for controller in self.states
            )
            run_together(self._folder.spark, *tasks)
            self._new_slots.clear()

    def _take_reports(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._turns.arrival():
            days = self._reports.add(batch_df, batch_id, cluster=False)
            slots_df = (
                self._reports.read_load(days, batch_id).select(*SLOT_COLUMNS).distinct()
            )
            self._new_slots.update(
                ts for (ts,) in slots_df.selectExpr(SLOT_TIMESTAMP_SQL).collect() if ts
            )
        self.advance()

    def _take_plan(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._turns.arrival():
            self._plan.add(batch_df, batch_id)
        self.advance()

    def _steer(
        self,
        controller: Controller,
        plan: TableChanges,
        through: str,
        changed: Collection[str],
    ) -> None:
        state = self.states[controller]
        if through > state.progress(_WATERMARK_MARKER):
            state.record(_WATERMARK_MARKER, through)
        watermark = state.progress(_WATERMARK_MARKER)
        empty_reports_df = self._reports.read([])
        inputs = PacingInputs(
            plan.rows, empty_reports_df, self._buckets, self._clock, self._outline
        )
        planned_ticks = controller.ticks(inputs)
        due_ticks = [
            tick for tick in planned_ticks if self._first_tick <= tick.ts <= watermark
        ]

        replanned_timestamps = {
            tick.ts
            for day in plan.changed
            for tick in self._clock.ticks_steered_by(day)
        }
        unplanned_timestamps = {
            ts for ts in replanned_timestamps if ts >= self._first_tick
        } - {t.ts for t in planned_ticks}
        if unplanned_timestamps:
            state.clear(unplanned_timestamps.intersection(state.partitions()))
        # State carries over from a replanned day unless the next day starts with a reset.
        next_day_ticks = (
            next((t for t in due_ticks if t.plan_day > day), None)
            for day in plan.changed
        )
        carryover_timestamps = {
            tick.ts for tick in next_day_ticks if tick and not tick.day_start
        }

        stale_ticks = state.outdated(
            due_ticks, {*changed, *replanned_timestamps, *carryover_timestamps}
        )
        reports_df = self._reports.read(tick.source_day for tick in stale_ticks)
        state.rebuild(replace(inputs, consumption=reports_df), stale_ticks)
        if due_ticks:
            self._expiry[controller].move_to(due_ticks[-1].ts)

    def _renew_outline(self, plan: TableChanges) -> None:
        """Refresh the per-day plan summaries with a single scan shared by all controllers.

        The first call scans the whole plan; later calls scan only the changed days.
        """
        if self._outline is None:
            self._outline = outline_plan(plan.rows)
        elif plan.changed:
            unchanged_summaries = {
                day: summary
                for day, summary in self._outline.items()
                if day not in plan.changed
            }
            self._outline = unchanged_summaries | outline_plan(
                plan.rows.filter(in_predicate("ds", plan.changed))
            )
