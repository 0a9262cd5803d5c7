"""Knapsack pacing controller that computes dual prices using multiplicative weights.

Each tick divides a campaign's weight ``theta`` by ``1 + epsilon``. The step size
``epsilon = sqrt(ln K / shortfall)`` depends on the bucket's remaining daily target and the number
``K`` of campaigns in the day's plan. The dual price is ``1 / (1 - theta)``, or null when the weight
is 1. Once the budget is exhausted, the weight is set to 0 until the daily reset at 00:00.

See Badanidiyuru, Kleinberg and Slivkins, "Bandits with Knapsacks" (FOCS 2013).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewright.functions.clock import Tick
from pacewright.operators.frames import aggregate, create_local_df, in_predicate
from pacewright.operators.pacing import (
    PACING_KEY,
    PacingInputs,
    PlanDaySummary,
    InitialState,
    join_previous_state,
    pacing_errors,
)
from pacewright.operators.timeline import get_distinct_timestamps

_WEIGHT = """
    CASE WHEN exhausted THEN 0D
         WHEN day_start THEN 1 / (1 + epsilon)
         ELSE coalesce(previous_theta, 1D) / (1 + epsilon)
    END"""


def knapsack_ticks(inputs: PacingInputs) -> list[Tick]:
    """Return all ticks, in time order, for plan days with a campaign in the closing slot."""
    hour, minute = inputs.clock.closing_slot
    if inputs.outline is None:
        closing_slot_df = inputs.plan.filter(
            f"job_id IS NOT NULL AND hh = {hour} AND mm = {minute}"
        )
        days = get_distinct_timestamps(closing_slot_df, "ds")
    else:
        days = sorted(
            day
            for day, summary in inputs.outline.items()
            if (hour, minute) in summary.slots
        )
    return [tick for day in days for tick in inputs.clock.ticks_steered_by(day)]


def count_jobs(
    plan: DataFrame,
    days: Sequence[str],
    plan_summary: Mapping[str, PlanDaySummary] | None = None,
) -> DataFrame:
    """Count the distinct campaigns (``K``) across all slots of each given plan day."""
    if plan_summary is not None:
        job_counts = (
            (day, plan_summary[day].n_jobs)
            for day in sorted(plan_summary.keys() & days)
        )
        return create_local_df(
            plan.sparkSession, job_counts, "plan_day string, n_jobs bigint"
        )
    jobs_df = plan.filter(in_predicate("ds", days)).selectExpr(
        "ds AS plan_day", "job_id"
    )
    return aggregate(jobs_df, ["plan_day"], "count(DISTINCT job_id) AS n_jobs")


def knapsack_step(
    inputs: PacingInputs, tick: Tick, previous: DataFrame | None = None
) -> DataFrame:
    """Compute the controller snapshot for one tick from the ``previous`` snapshot."""
    state_df = join_previous_state(
        _compute_step_sizes(inputs, [tick]), previous, "theta"
    )
    return _compute_dual_prices(state_df, F.expr(_WEIGHT))


def knapsack_history(
    inputs: PacingInputs, ticks: Sequence[Tick], previous: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`knapsack_step` for successive ticks using a cumulative product per day."""
    factor = f"CASE WHEN run = 0 OR exhausted THEN {_WEIGHT} ELSE 1 / (1 + epsilon) END"
    period_window = Window.partitionBy(*PACING_KEY, "period").orderBy("run")
    cumulative_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    step_sizes_df = _compute_step_sizes(
        inputs, ticks, InitialState(previous, ["theta"])
    )
    return _compute_dual_prices(
        step_sizes_df, F.product(F.expr(factor)).over(cumulative_window)
    )


def _compute_step_sizes(
    inputs: PacingInputs,
    ticks: Sequence[Tick],
    initial_state: InitialState | None = None,
) -> DataFrame:
    errors_df = pacing_errors(
        inputs, ticks, inputs.clock.closing_slot, start=initial_state
    )
    days = [tick.plan_day for tick in ticks]
    # Safe to broadcast: at most one row per plan day.
    job_counts_df = F.broadcast(count_jobs(inputs.plan, days, inputs.outline))
    return errors_df.join(job_counts_df, "plan_day").selectExpr(
        "*",
        "CASE WHEN shortfall > 0 THEN sqrt(ln(n_jobs) / shortfall) ELSE 0D END AS epsilon",
    )


def _compute_dual_prices(df: DataFrame, weight: Column) -> DataFrame:
    return df.withColumn("theta", weight).selectExpr(
        "ts",
        *PACING_KEY,
        "shortfall AS need_sent_cnt",
        "theta",
        "epsilon",
        "try_divide(1D, 1 - theta) AS dual",
    )
