"""Jobs that advance, rebuild and repair the pacing controllers' state."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pacewright.functions.clock import DEFAULT_CLOCK
from pacewright.operators.controllers import KNAPSACK, PID, Controller
from pacewright.operators.delivery import PRICE_TOLERANCE
from pacewright.operators.input_checks import is_late
from pacewright.operators.pacing import PACING_KEY
from pacewright.plans.inputs import PACING_TICK, PID_CONFIG, checked_pacing_inputs
from pacewright.plans.registry import job
from pacewright.session import run_together
from pacewright.sources.tables import DataDir, check_schemas
from pacewright.state.store import StateStore, seed_before


@job
def pid_update(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    config: str = PID_CONFIG,
    state_dir: str | None = None,
) -> DataFrame:
    """Advance the PID controller by one tick and store each campaign's new dual price."""
    return _update(PID, spark, data_dir, tick, state_dir, config)


@job
def knapsack_update(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Advance the knapsack controller by one tick and store each key's weight and dual price."""
    return _update(KNAPSACK, spark, data_dir, tick, state_dir)


@job
def pid_backfill(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Rebuild the PID controller's full history from empty state, for all configured buckets."""
    inputs = checked_pacing_inputs(spark, data_dir, PID)
    return (
        StateStore(spark, data_dir, state_dir)
        .controller(PID, start=None)
        .backfill(inputs)
    )


@job
def knapsack_backfill(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Rebuild the knapsack controller's full history of weights and prices from empty state."""
    inputs = checked_pacing_inputs(spark, data_dir, KNAPSACK)
    return (
        StateStore(spark, data_dir, state_dir)
        .controller(KNAPSACK, start=None)
        .backfill(inputs)
    )


@job
def pacing_restart(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    ticks_per_commit: int = 384,
    state_dir: str | None = None,
) -> DataFrame:
    """Restart both controllers from the tick where they failed and reprocess every later tick.

    Snapshots from that tick onward are treated as invalid and overwritten. Progress is
    checkpointed every ``ticks_per_commit`` ticks, so an interrupted restart resumes from its last
    complete snapshot. Rerunning a completed restart starts over and picks up any corrected input.
    """
    first_tick = DEFAULT_CLOCK.tick(tick)
    inputs = {
        c: checked_pacing_inputs(spark, data_dir, c, c.state_table)
        for c in (PID, KNAPSACK)
    }
    store = StateStore(spark, data_dir, state_dir)

    def restart(controller: Controller) -> DataFrame:
        state = store.controller(controller, seed_before(tick))
        return state.restart(
            inputs[controller], first_tick, ticks_per_commit
        ).selectExpr(
            f"'{controller.name}' AS controller",
            "ts",
            *PACING_KEY,
            f"{controller.shortfall_column} AS shortfall",
            "dual",
        )

    pid_df, knapsack_df = run_together(
        spark, partial(restart, PID), partial(restart, KNAPSACK)
    )
    for controller in inputs:
        store.controller(controller).finish_restart(first_tick)
    return pid_df.unionByName(knapsack_df)


@job
def late_report_repair(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Correct the stored PID history for late-arriving reports and return the changed prices.

    If the state folder has no history yet, it is first built from the on-time reports.
    """
    check_schemas(spark, data_dir, "consumption", tracking=True)
    inputs = checked_pacing_inputs(spark, data_dir, PID)
    on_time_inputs = replace(
        inputs, consumption=inputs.consumption.filter(f"NOT {is_late()}")
    )
    state = StateStore(spark, data_dir, state_dir).controller(PID, start=None)
    state.rebuild(on_time_inputs, state.outdated(PID.ticks(inputs)))

    changes = state.repair(inputs, inputs.consumption.filter(is_late()))
    price_changed = (
        f"coalesce(abs(dual - new_dual) > {PRICE_TOLERANCE}D, NOT (dual <=> new_dual))"
    )
    return changes.filter(f"{price_changed} OR NOT (p_t <=> new_p_t)").selectExpr(
        "ts", *PACING_KEY, "dual AS old_dual", "new_dual", "p_t AS old_p_t", "new_p_t"
    )


def _update(
    controller: Controller,
    spark: SparkSession,
    data_dir: DataDir,
    tick: str,
    state_dir: str | None,
    config: str | None = None,
) -> DataFrame:
    current_tick = DEFAULT_CLOCK.tick(tick)
    inputs = checked_pacing_inputs(
        spark,
        data_dir,
        controller,
        controller.state_table,
        config=config,
        span=(current_tick, current_tick),
    )
    state = StateStore(spark, data_dir, state_dir).controller(controller)
    state.advance(inputs, current_tick)
    return state.snapshot(tick)
