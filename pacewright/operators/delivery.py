"""Delivery reports built from pacing errors and controller histories.

Each window partition holds one campaign and bucket for one business day, at most 100 rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pacewright.functions.clock import (
    DEFAULT_CLOCK,
    TICK_SECONDS,
    Clock,
    floor_to_multiple,
    format_day,
    format_timestamp,
    timestamp_to_seconds,
    timestamp_str_to_seconds,
)
from pacewright.operators.feedback import IS_CLICKED
from pacewright.operators.frames import aggregate
from pacewright.operators.pacing import PACING_KEY
from pacewright.operators.timeline import align_timestamps, last_at_or_before
from pacewright.sources.folders import materialize_with_metrics

# A dual price that moves by no more than this counts as unchanged.
PRICE_TOLERANCE = 1e-7

_DAILY_KEY = ["business_day", *PACING_KEY]


def summarize_daily_delivery(errors: DataFrame) -> DataFrame:
    """Summarize delivery, budget exhaustion time and mean absolute shortfall per key and day."""
    # Aggregate timestamps as numbers to allow a hash aggregate; strings would force a sort.
    daily_totals = aggregate(
        errors,
        _DAILY_KEY,
        "count(*) AS n_ticks",
        "max_by(budget, run) FILTER (WHERE budget IS NOT NULL) AS budget",
        "max(used) AS delivered",
        "min(bigint(ts)) FILTER (WHERE exhausted) AS exhausted_at",
        "avg(abs(shortfall)) FILTER (WHERE reported) AS mean_abs_shortfall",
    )
    return daily_totals.selectExpr(
        *_DAILY_KEY,
        "n_ticks",
        "budget",
        "delivered",
        "CASE WHEN budget > 0 THEN delivered / budget END AS fill_rate",
        "greatest(delivered, budget) - budget AS overshoot",
        "string(exhausted_at) AS exhausted_ts",
        "mean_abs_shortfall",
    )


def find_shortfall_episodes(errors: DataFrame) -> DataFrame:
    """Find runs of consecutive ticks in which a key was behind plan with budget remaining."""
    row_number = (
        "row_number() OVER (PARTITION BY business_day, job_id, iscons ORDER BY run)"
    )
    shortfall_ticks = errors.filter("shortfall > 0 AND NOT exhausted").selectExpr(
        "*",
        f"{timestamp_str_to_seconds('ts')} - {TICK_SECONDS} * {row_number} AS episode",
    )
    return aggregate(
        shortfall_ticks,
        [*_DAILY_KEY, "episode"],
        "min(ts) AS start_ts",
        "max(ts) AS end_ts",
        "count(*) AS n_ticks",
        "max(shortfall) AS max_shortfall",
        "min(struct(-shortfall, ts)).ts AS peak_ts",
    ).drop("business_day", "episode")


def compute_shortfall_quantiles(errors: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute shortfall quantiles per tick and bucket, with rank error up to ``1 / accuracy``."""
    quantiles = aggregate(
        errors.filter("shortfall IS NOT NULL"),
        ["ts", "iscons"],
        "count(*) AS n_jobs",
        f"percentile_approx(shortfall, array(0.05, 0.5, 0.95), {accuracy}) AS q",
    )
    return quantiles.selectExpr(
        "* EXCEPT (q)", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
    )


def forecast_delivery(day_errors: DataFrame, ts: str) -> DataFrame:
    """Forecast each key's delivery at the end of the business day from its pace as of ``ts``.

    The pace is the latest reported count divided by the target at that tick. A key with no report
    is treated as having sent nothing, and a key with nothing due yet as on plan. The pace is
    applied to the remaining target curve. ``runs_out_ts`` is the tick at which the budget was first
    exhausted, or else the first future tick whose projection reaches that tick's planned budget.
    """
    is_elapsed = f"ts <= '{ts}'"
    key_window = "OVER (PARTITION BY job_id, iscons)"
    projections = (
        day_errors.selectExpr(
            "*",
            f"max(if({is_elapsed} AND reported, struct(ts, used, target), NULL)) {key_window} AS seen",
            f"max(if({is_elapsed}, target, NULL)) {key_window} AS due",
        )
        .selectExpr(
            "*",
            "coalesce(seen.used, 0) AS sent",
            "if(seen.target > 0, seen.target, due) AS owed",
        )
        .selectExpr(
            "*",
            "if(owed > 0, sent / owed, 1D) AS pace",
            "greatest(if(owed > 0, double(sent) * target / owed, target), sent) AS projected",
        )
    )
    return aggregate(
        projections,
        [*PACING_KEY, "seen", "sent", "pace"],
        "max_by(budget, run) FILTER (WHERE budget IS NOT NULL) AS budget",
        f"max_by(projected, run) FILTER (WHERE NOT {is_elapsed} AND target IS NOT NULL) AS projected",
        f"min(ts) FILTER (WHERE if({is_elapsed}, exhausted, projected >= budget)) AS runs_out_ts",
    ).selectExpr(
        *PACING_KEY,
        "seen.ts AS reported_ts",
        "sent AS used",
        "pace",
        "budget",
        "coalesce(projected, sent) AS projected",
        "runs_out_ts",
    )


def compare_controllers(
    pid_df: DataFrame, knapsack_df: DataFrame, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare two histories by mean price, total variation and directional agreement.

    Only ticks at which both controllers have a price are included.
    """
    joined = (
        pid_df.selectExpr("ts", *PACING_KEY, "dual AS pid")
        .join(
            knapsack_df.selectExpr("ts", *PACING_KEY, "dual AS knapsack"),
            [*PACING_KEY, "ts"],
        )
        .filter("pid IS NOT NULL AND knapsack IS NOT NULL")
        .selectExpr(
            "*", f"{clock.business_date(timestamp_str_to_seconds('ts'))} AS day"
        )
    )
    daily_window = "OVER (PARTITION BY day, job_id, iscons ORDER BY ts)"
    price_changes = joined.selectExpr(
        "*",
        f"pid - lag(pid) {daily_window} AS pid_step",
        f"knapsack - lag(knapsack) {daily_window} AS step",
    )
    both_changed = (
        f"abs(pid_step) > {PRICE_TOLERANCE}D AND abs(step) > {PRICE_TOLERANCE}D"
    )
    return aggregate(
        price_changes,
        ["day", *PACING_KEY],
        "count(*) AS n_ticks",
        "avg(pid) AS pid_mean",
        "avg(knapsack) AS knapsack_mean",
        "coalesce(sum(abs(pid_step)), 0) AS pid_movement",
        "coalesce(sum(abs(step)), 0) AS knapsack_movement",
        f"count_if({both_changed} AND sign(pid_step) = sign(step)) AS n_same",
        f"count_if({both_changed} AND sign(pid_step) <> sign(step)) AS n_opposite",
    ).selectExpr(f"{format_day('day')} AS business_day", "* EXCEPT (day)")


def price_impressions(
    feedback: DataFrame, history: DataFrame, snapshot_timestamps: Sequence[str]
) -> DataFrame:
    """Compute each key's mean dual price at send time, for all messages and for clicked ones.

    ``snapshot_timestamps`` are the timestamps in ``history``. Messages are pre-aggregated per
    15-minute tick, so the join input has at most one row per key and tick.
    """
    impressions = feedback.dropna(subset=[*PACING_KEY, "sent_at"]).selectExpr(
        *PACING_KEY,
        "is_clicked",
        f"{floor_to_multiple(timestamp_to_seconds('sent_at'), TICK_SECONDS)} AS tick",
    )
    counts = aggregate(
        impressions,
        [*PACING_KEY, "tick"],
        "count(*) AS n",
        f"count_if({IS_CLICKED}) AS clicks",
    )
    counts, metrics = materialize_with_metrics(
        counts.selectExpr("* EXCEPT (tick)", f"{format_timestamp('tick')} AS ts"),
        "collect_set(ts) AS stamps",
    )
    aligned = align_timestamps(
        counts, metrics["stamps"], last_at_or_before, snapshot_timestamps, "in_force"
    )
    prices = history.selectExpr("ts AS in_force", *PACING_KEY, "dual")
    totals = aggregate(
        aligned.join(prices, [*PACING_KEY, "in_force"], "left"),
        PACING_KEY,
        "sum(n) AS n_impressions",
        "sum(if(dual IS NULL, 0, n)) AS n_priced",
        "sum(if(dual IS NULL, 0, clicks)) AS n_priced_clicks",
        "sum(dual * n) AS paid",
        "sum(dual * clicks) AS paid_for_clicks",
    )
    return totals.selectExpr(
        "* EXCEPT (paid, paid_for_clicks)",
        "try_divide(paid, n_priced) AS mean_dual",
        "try_divide(paid_for_clicks, n_priced_clicks) AS mean_click_dual",
    )
