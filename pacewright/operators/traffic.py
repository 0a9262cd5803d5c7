"""Click rate, feature drift and delay metrics computed from the message log."""

from pyspark.sql import DataFrame

from pacewright.functions.clock import (
    DEFAULT_CLOCK,
    TICK_SECONDS,
    Clock,
    floor_to_multiple,
    timestamp_str_to_seconds,
)
from pacewright.operators.arms import POOLED_ID, split_arm_ids
from pacewright.operators.feedback import IS_CLICKED, DIM, context, parse_valid_features
from pacewright.operators.frames import aggregate
from pacewright.operators.pacing import PACING_KEY
from pacewright.operators.reach import filter_attributable_messages


def compute_bucket_lift(feedback: DataFrame) -> DataFrame:
    """Compare each bucket's click rate with the rest of its campaign (two-proportion z-test)."""
    bucket_counts = aggregate(
        feedback.dropna(subset=PACING_KEY),
        PACING_KEY,
        "count(*) AS n",
        f"count_if({IS_CLICKED}) AS clicks",
    )
    rates = bucket_counts.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY job_id) - n AS n_rest",
        "sum(clicks) OVER (PARTITION BY job_id) - clicks AS rest_clicks",
    ).selectExpr(
        "*",
        "clicks / n AS click_rate",
        "try_divide(rest_clicks, n_rest) AS rest_rate",
        "(clicks + rest_clicks) / (n + n_rest) AS p",
    )
    standard_error = "sqrt(p * (1 - p) * (1 / n + try_divide(1, n_rest)))"
    return rates.selectExpr(
        *PACING_KEY,
        "n AS n_impressions",
        "n_rest",
        "click_rate",
        "rest_rate",
        "try_divide(click_rate, rest_rate) AS lift",
        f"try_divide(click_rate - rest_rate, {standard_error}) AS z",
    )


def rollup_by_template(feedback: DataFrame) -> DataFrame:
    """Count impressions, clicks and exact reach by arm, main template, sub template and overall."""
    levels_expr = (
        f"posexplode(array(template_id, main, sub, '{POOLED_ID}')) AS (depth, name)"
    )
    return aggregate(
        split_arm_ids(feedback).selectExpr("user_id", "is_clicked", levels_expr),
        ["depth", "name"],
        "count(*) AS n_impressions",
        f"count_if({IS_CLICKED}) AS n_clicks",
        "count(DISTINCT user_id) AS n_users",
    ).selectExpr(
        "array('arm', 'main', 'sub', 'all')[depth] AS level",
        "* EXCEPT (depth)",
        "n_clicks / n_impressions AS click_rate",
    )


def compute_message_fatigue(
    feedback: DataFrame, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute click rate by ``n_earlier``, the user's prior message count that business day.

    Messages with the same send time do not count as earlier than each other. The count is the
    message's rank within its 15-minute tick plus the totals of earlier ticks, so no window
    partition has to hold all of a heavily messaged user's rows for the day.
    """
    tick_keys = ["user_id", "day", "tick"]
    tick_expr = floor_to_multiple("sent", TICK_SECONDS)
    messages = filter_attributable_messages(feedback, [], clock).selectExpr(
        "*", f"{tick_expr} AS tick"
    )
    send_counts = aggregate(
        messages,
        [*tick_keys, "sent_at"],
        "count(*) AS n",
        f"count_if({IS_CLICKED}) AS clicks",
    )
    tick_offsets = aggregate(send_counts, tick_keys, "sum(n) AS n").selectExpr(
        *tick_keys,
        "sum(n) OVER (PARTITION BY user_id, day ORDER BY tick) - n AS before",
    )
    rank_in_tick = "sum(n) OVER (PARTITION BY user_id, day, tick ORDER BY sent_at) - n"
    return aggregate(
        send_counts.join(tick_offsets, tick_keys).selectExpr(
            "*", f"before + {rank_in_tick} AS n_earlier"
        ),
        ["n_earlier"],
        "sum(n) AS n_impressions",
        "sum(clicks) AS n_clicks",
        "sum(clicks) / sum(n) AS click_rate",
    )


def compute_feature_drift(feedback: DataFrame, dim: int = DIM) -> DataFrame:
    """Compute per-batch feature statistics and the standardized mean shift from earlier batches.

    The shift is measured in standard deviations of all earlier rows, whose variance is derived
    from the per-batch moments. Means are centered on the first batch's mean to avoid losing
    precision when values share a large offset.
    """
    stats_exprs = ", ".join(
        f"""struct('{feature}' AS feature_name, count(*) AS n_rows, avg({feature}) AS mean_value,
                   stddev_pop({feature}) AS std_value, min({feature}) AS min_value, max({feature}) AS max_value)"""
        for feature in context(dim)[1:]
    )
    feature_window = "PARTITION BY feature_name ORDER BY ts"
    batch_stats = (
        aggregate(
            parse_valid_features(feedback, dim),
            ["ts"],
            f"array({stats_exprs}) AS profiles",
        )
        .selectExpr("ts", "inline(profiles)")
        .selectExpr(
            "*", f"mean_value - first(mean_value) OVER ({feature_window}) AS offset"
        )
    )
    over_preceding = (
        f"OVER ({feature_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    n_preceding = f"sum(n_rows) {over_preceding}"
    with_baseline = batch_stats.selectExpr(
        "*",
        f"sum(n_rows * offset) {over_preceding} / {n_preceding} AS centre",
        f"sum(n_rows * (pow(std_value, 2) + pow(offset, 2))) {over_preceding} / {n_preceding} AS square",
        f"min(min_value) {over_preceding} < max(max_value) {over_preceding} AS varied",
    )
    shift_expr = "try_divide(offset - centre, sqrt(square - centre * centre))"
    return with_baseline.selectExpr(
        "* EXCEPT (offset, centre, square, varied)",
        f"CASE WHEN varied THEN {shift_expr} END AS shift",
    )


def compute_delay_quantiles(feedback: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Compute per-campaign quantiles of the delay from send to batch, in whole seconds.

    Quantiles are approximate, with a relative rank error of ``1 / accuracy``.
    """
    sent_seconds = "cast(sent_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6))"
    delays = feedback.dropna(subset=["job_id", "sent_at"]).selectExpr(
        "job_id",
        f"{timestamp_str_to_seconds('ts')} - bigint(ceil({sent_seconds})) AS delay",
    )
    delay_stats = aggregate(
        delays,
        ["job_id"],
        "count(*) AS n_rows",
        "count_if(delay < 0) AS n_negative",
        "max(delay) AS max_delay",
        f"percentile_approx(delay, array(0.5, 0.9, 0.99), {accuracy}) AS q",
    )
    return delay_stats.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )
