"""Cleaning and data quality checks for controller inputs: the plan, delivery reports and state."""

from pyspark.sql import DataFrame

from pacewright.functions.clock import (
    DAY_SECONDS,
    DEFAULT_CLOCK,
    TICK_ALIGNED_SQL,
    TICK_MINUTES,
    TICK_SECONDS,
    Clock,
    seconds_to_date,
    format_day,
    format_timestamp,
    seconds_to_slot_columns,
    slot_to_seconds,
)
from pacewright.operators.frames import aggregate, in_predicate
from pacewright.operators.pacing import PACING_KEY, SLOT_COLUMNS, PacingInputs
from pacewright.operators.reach import filter_attributable_messages
from pacewright.operators.timeline import (
    align_timestamps,
    get_distinct_timestamps,
    last_before,
)

IS_VALID_PLAN_ROW = f"(job_id IS NOT NULL AND {TICK_ALIGNED_SQL})"
IS_VALID_REPORT = (
    "(job_id IS NOT NULL AND iscons IS NOT NULL AND (consumed_uv_num >= 0) IS TRUE)"
)


def is_late(grace_minutes: int = TICK_MINUTES) -> str:
    """Build a predicate for reports that arrived more than ``grace_minutes`` after their slot.

    Reports with a null ``reported_at`` are not considered late.
    """
    delay = f"reported_at - TIMESTAMP_NTZ '1970-01-01' - {slot_to_seconds()} * INTERVAL 1 SECOND"
    return f"(({delay} > INTERVAL {grace_minutes} MINUTES) IS TRUE)"


def aggregate_plan_slots(plan: DataFrame) -> DataFrame:
    """Deduplicate the plan per campaign and slot, adding a source row count and a conflict flag."""
    return aggregate(
        plan.filter("job_id IS NOT NULL"),
        ["job_id", *SLOT_COLUMNS],
        "max(num) AS num",
        "max(target_num) AS target_num",
        "count(*) AS n_rows",
        "(min(num) < max(num) OR min(target_num) < max(target_num)) IS TRUE AS conflict",
    )


def audit_plan(slots: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Count issues in each campaign's daily target curve, given :func:`aggregate_plan_slots`."""
    window_spec = "PARTITION BY job_id, ds ORDER BY hh, mm"
    with_previous_target = slots.selectExpr(
        "*",
        f"lag(if({TICK_ALIGNED_SQL}, target_num, NULL)) IGNORE NULLS OVER ({window_spec}) AS last_target",
    )
    closing_hour, closing_minute = clock.closing_slot
    return aggregate(
        with_previous_target,
        ["job_id", "ds"],
        "sum(n_rows) AS n_rows",
        f"sum(if({TICK_ALIGNED_SQL}, 0, n_rows)) AS n_off_grid",
        f"count_if({TICK_ALIGNED_SQL}) AS n_slots",
        f"count_if({TICK_ALIGNED_SQL} AND conflict) AS n_conflicts",
        f"count_if({TICK_ALIGNED_SQL} AND target_num IS NULL) AS n_null_targets",
        f"count_if({TICK_ALIGNED_SQL} AND target_num < last_target) AS n_falls",
        f"count_if({TICK_ALIGNED_SQL} AND target_num > num) AS n_over_budget",
        f"bool_or(hh = {closing_hour} AND mm = {closing_minute}) AS has_last_slot",
    )


def merge_reports(reports: DataFrame) -> DataFrame:
    """Keep the earliest report of the maximum count per key and slot, as counts are cumulative."""
    earliest_max_expr = (
        "min(struct(-consumed_uv_num AS negated, isnull(reported_at), reported_at))"
    )
    return aggregate(
        reports, [*PACING_KEY, *SLOT_COLUMNS], f"{earliest_max_expr} AS best"
    ).selectExpr(
        *PACING_KEY,
        *SLOT_COLUMNS,
        "-best.negated AS consumed_uv_num",
        "best.reported_at",
    )


def audit_consumption(inputs: PacingInputs) -> DataFrame:
    """Count missing slots, restatements and counter decreases per key and business day."""
    valid_reports = inputs.consumption.filter(TICK_ALIGNED_SQL).dropna(
        subset=[*PACING_KEY, "consumed_uv_num"]
    )
    slots = aggregate(
        valid_reports.selectExpr(
            *PACING_KEY, "consumed_uv_num", f"{slot_to_seconds()} AS slot"
        ),
        [*PACING_KEY, "slot"],
        "max(consumed_uv_num) AS used",
        "min(consumed_uv_num) < max(consumed_uv_num) AS restated",
    ).selectExpr("*", f"{inputs.clock.business_date('slot')} AS day")
    flagged_slots = slots.selectExpr(
        "*",
        "used < lag(used) OVER (PARTITION BY day, job_id, iscons ORDER BY slot) AS fell",
    )
    daily_stats = aggregate(
        flagged_slots,
        ["day", *PACING_KEY],
        "count(*) AS n_slots",
        f"(max(slot) - min(slot)) div {TICK_SECONDS} + 1 - count(*) AS n_missing",
        "count_if(restated) AS n_restated",
        "count_if(fell) AS n_falls",
    ).selectExpr("*", f"{inputs.clock.plan_day('day')} AS ds")
    planned_jobs = inputs.plan.selectExpr("job_id", "ds", "true AS planned").distinct()
    return daily_stats.join(planned_jobs, ["job_id", "ds"], "left").selectExpr(
        f"{format_day('day')} AS business_day",
        *PACING_KEY,
        "n_slots",
        "n_missing",
        "n_restated",
        "n_falls",
        "planned IS TRUE AS planned",
        f"{in_predicate('iscons', [bucket.iscons for bucket in inputs.buckets])} AS configured",
    )


def compute_tick_coverage(
    plan: DataFrame, consumption: DataFrame, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count planned campaigns and reporting keys for every tick in the reports' time range."""
    reports = consumption.filter(TICK_ALIGNED_SQL).selectExpr(
        *PACING_KEY, "consumed_uv_num", f"{slot_to_seconds()} AS tick"
    )
    day_end = f"least(day + {DAY_SECONDS - TICK_SECONDS}, last)"
    ticks = (
        aggregate(reports, [], "min(tick) AS first", "max(tick) AS last")
        .selectExpr("last", f"explode(sequence(first, last, {DAY_SECONDS})) AS day")
        .selectExpr(f"explode(sequence(day, {day_end}, {TICK_SECONDS})) AS tick")
        .selectExpr("tick", f"{clock.to_business('tick')} AS local")
        .selectExpr(
            "*",
            f"{clock.plan_day(seconds_to_date('local'))} AS ds",
            *seconds_to_slot_columns("local")[1:],
        )
    )
    jobs_per_day = aggregate(plan, ["ds"], "count(DISTINCT job_id) AS n_day_jobs")
    jobs_per_slot = aggregate(
        plan, SLOT_COLUMNS, "count(DISTINCT job_id) AS n_slot_jobs"
    )
    keys_per_tick = aggregate(
        reports.dropna(), ["tick"], "count(DISTINCT job_id, iscons) AS n_reporting"
    )
    plan_coverage = ticks.join(jobs_per_day, "ds", "left").join(
        jobs_per_slot, SLOT_COLUMNS, "left"
    )
    return plan_coverage.join(keys_per_tick, "tick", "left").selectExpr(
        f"{format_timestamp('tick')} AS ts",
        f"{format_timestamp('local')} AS local_time",
        "ds AS plan_day",
        "hh = 0 AND mm = 0 AS day_start",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("n_day_jobs", "n_slot_jobs", "n_reporting")
        ),
    )


def audit_snapshots(state: DataFrame, max_loss: float = 0.5) -> DataFrame:
    """Count conflicting and unpriced keys in each controller snapshot, and flag likely truncation.

    A snapshot is ``broken`` if its key count dropped by more than the fraction ``max_loss`` since
    the previous one. A key is in conflict if its rows differ in any column, because the next step
    reads more than just the dual.
    """
    timestamps = get_distinct_timestamps(state)
    value_struct = f"struct({', '.join(state.drop('ts', *PACING_KEY).columns)})"
    key_stats = aggregate(
        state,
        ["ts", *PACING_KEY],
        "count(*) AS n",
        f"min({value_struct}) < max({value_struct}) AS conflict",
        "count(dual) = 0 AS unpriced",
    )
    snapshot_stats = aggregate(
        key_stats,
        ["ts"],
        "sum(n) AS n_rows",
        "count(job_id) AS n_keys",
        "count(job_id) FILTER (WHERE conflict) AS n_conflicts",
        "count(job_id) FILTER (WHERE unpriced) AS n_unpriced",
    )
    previous_stats = snapshot_stats.selectExpr(
        "ts AS previous_ts", "n_keys AS previous_keys"
    )
    aligned = align_timestamps(
        snapshot_stats, timestamps, last_before, timestamps, "previous_ts"
    )
    return aligned.join(previous_stats, "previous_ts", "left").selectExpr(
        *snapshot_stats.columns,
        f"(n_keys < previous_keys * {1 - max_loss!r}D) IS TRUE AS broken",
    )


def reconcile_delivery(
    consumption: DataFrame, feedback: DataFrame, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare the maximum reported count with distinct logged users, per key and business day."""
    valid_reports = consumption.filter(IS_VALID_REPORT).selectExpr(
        "*", f"{clock.business_date(slot_to_seconds())} AS day"
    )
    keys = ["day", *PACING_KEY]
    reported = aggregate(valid_reports, keys, "max(consumed_uv_num) AS reported")
    logged = aggregate(
        filter_attributable_messages(feedback, PACING_KEY, clock),
        keys,
        "count(DISTINCT user_id) AS logged",
    )
    return (
        reported.join(logged, keys, "full")
        .fillna(0, ["reported", "logged"])
        .selectExpr(
            f"{format_day('day')} AS business_day",
            *PACING_KEY,
            "reported",
            "logged",
            "reported - logged AS surplus",
            "try_divide(reported, logged) AS ratio",
        )
    )
