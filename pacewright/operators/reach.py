"""Compute campaign reach (distinct users) from the message log.

Exact counts first deduplicate the log to one row per user and group. That shuffle key includes the
user, so a large campaign is distributed across all tasks, and later stages only sum counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pacewright.functions.clock import (
    DAY_SECONDS,
    DEFAULT_CLOCK,
    TICK_SECONDS,
    Clock,
    seconds_to_date,
    date_to_seconds,
    floor_to_multiple,
    format_day,
    timestamp_to_seconds,
    seconds_to_slot_columns,
)
from pacewright.operators.frames import aggregate
from pacewright.operators.pacing import PACING_KEY


def filter_attributable_messages(
    feedback: DataFrame, keys: Sequence[str], clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Drop rows with a null key, user or send time; add ``sent`` seconds and business ``day``."""
    non_null = feedback.dropna(subset=[*keys, "user_id", "sent_at"])
    return non_null.selectExpr(
        "*", f"{timestamp_to_seconds('sent_at')} AS sent"
    ).selectExpr("*", f"{clock.business_date('sent')} AS day")


def compute_cumulative_reach(
    feedback: DataFrame, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count users reached before each tick of a business day, as controller consumption input."""
    group_keys = [*PACING_KEY, "day"]
    first_ticks = aggregate(
        filter_attributable_messages(feedback, PACING_KEY, clock),
        [*group_keys, "user_id"],
        f"{floor_to_multiple('min(sent)', TICK_SECONDS)} + {TICK_SECONDS} AS tick",
    )
    next_midnight = clock.to_source(date_to_seconds("date_add(day, 1)"))
    new_user_counts = aggregate(first_ticks, [*group_keys, "tick"], "count(*) AS n_new")
    return _build_cumulative_curve(
        new_user_counts, group_keys, next_midnight
    ).selectExpr(
        *PACING_KEY, *seconds_to_slot_columns("tick"), "n_users AS consumed_uv_num"
    )


def build_target_curves(feedback: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Build a delivery plan from observed traffic: cumulative daily reach per wall-clock slot."""
    group_keys = ["job_id", "day"]
    localized = filter_attributable_messages(feedback, ["job_id"], clock).selectExpr(
        "job_id", "user_id", f"{clock.to_business('sent')} AS local"
    )
    first_slots = aggregate(
        localized.selectExpr("*", f"{seconds_to_date('local')} AS day"),
        [*group_keys, "user_id"],
        f"{floor_to_multiple('min(local)', TICK_SECONDS)} AS tick",
    )
    new_user_counts = aggregate(first_slots, [*group_keys, "tick"], "count(*) AS n_new")
    midnight = date_to_seconds("day")
    # Pad with zero-count rows so that every curve starts at midnight.
    padded_counts = new_user_counts.selectExpr(
        *group_keys,
        f"inline(array(struct(tick, n_new), struct({midnight} AS tick, 0L AS n_new)))",
    )
    return _build_cumulative_curve(
        padded_counts, group_keys, f"{midnight} + {DAY_SECONDS}"
    ).selectExpr(
        "job_id",
        *seconds_to_slot_columns("tick"),
        "n_users AS target_num",
        "n_users / total AS day_share",
    )


def approximate_reach(
    feedback: DataFrame, lg_config_k: int = 13, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Estimate distinct users per campaign and business day, plus an ``ALL`` row across days.

    The daily HyperLogLog sketches are merged for the total, so no user id is shuffled. The default
    sketch size has a standard error of about 1.2%.
    """
    daily_sketches = aggregate(
        filter_attributable_messages(feedback, ["job_id"], clock),
        ["job_id", "day"],
        "count(*) AS n",
        f"hll_sketch_agg(user_id, {lg_config_k}) AS users",
    )
    rollup_rows = daily_sketches.selectExpr(
        "*", f"explode(array({format_day('day')}, 'ALL')) AS business_day"
    )
    return aggregate(
        rollup_rows,
        ["job_id", "business_day"],
        "sum(n) AS n_impressions",
        "hll_sketch_estimate(hll_union_agg(users)) AS n_users",
    )


def _build_cumulative_curve(
    new_user_counts: DataFrame, group_keys: Sequence[str], end_expr: str
) -> DataFrame:
    """Compute running totals of ``n_new``, forward-filled to every tick before ``end_expr``."""
    window_spec = f"PARTITION BY {', '.join(group_keys)} ORDER BY tick"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    intervals = new_user_counts.selectExpr(
        *group_keys,
        "tick AS since",
        f"coalesce(lead(tick) OVER ({window_spec}), {end_expr}) AS until",
        f"sum(n_new) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS n_users",
        f"sum(n_new) OVER ({window_spec} {unbounded_frame}) AS total",
    )
    ticks = f"sequence(since, until - {TICK_SECONDS}, {TICK_SECONDS})"
    return intervals.filter("since < until").selectExpr(
        "*", f"explode({ticks}) AS tick"
    )
