"""Streaming report tables. No watermark is set, because late rows must always be counted."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pacewright.functions.clock import (
    DEFAULT_CLOCK,
    TICK_ALIGNED_SQL,
    SLOT_TIMESTAMP_SQL,
    Clock,
    floor_to_multiple,
    format_day,
    format_timestamp,
    timestamp_to_seconds,
)
from pacewright.operators.feedback import IS_CLICKED
from pacewright.operators.frames import aggregate, agg_exprs, in_predicate
from pacewright.operators.pacing import PACING_KEY, PacingInputs, pacing_errors
from pacewright.operators.reach import filter_attributable_messages
from pacewright.operators.timeline import get_distinct_timestamps
from pacewright.sources.folders import Folder, materialize_with_metrics
from pacewright.sources.merged import MergedTable
from pacewright.sources.warehouse import BucketedJournal
from pacewright.streaming.sink import build_foreach_batch_writer

_DAILY_KEY = ["business_day", *PACING_KEY]
_DAILY_USER_KEY = [*_DAILY_KEY, "user_id"]
_DAILY_KEY_SCHEMA = "business_day string, job_id bigint, iscons bigint"


class ReachMonitor:
    """Track exact distinct users and clickers per campaign, bucket and business day.

    Seen users are stored in a table partitioned by day. Without a watermark, a state store would
    have to keep every user of every day on the executors. Each batch adds only its new users and
    clickers to that table and to the counts. The table is bucketed by user, so the day's existing
    users are never shuffled, regardless of batch size.
    """

    def __init__(self, folder: Folder, clock: Clock = DEFAULT_CLOCK):
        counts_schema = f"{_DAILY_KEY_SCHEMA}, n_users bigint, n_clickers bigint"
        self.counts = MergedTable(
            folder / "reach", counts_schema, "business_day", _merge_reach_counts
        )
        users_schema = f"{counts_schema}, user_id bigint, ds string"
        self.users = BucketedJournal(
            folder, "reached_users", users_schema, "ds", _DAILY_USER_KEY
        )
        self._folder = folder
        self._clock = clock

    def query(self, feedback: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(
            feedback, self._folder, "reach_stream", self._count
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = filter_attributable_messages(
            batch_df, PACING_KEY, self._clock
        ).selectExpr("*", f"{format_day('day')} AS business_day")
        batch_users, metrics = materialize_with_metrics(
            aggregate(messages, _DAILY_USER_KEY, f"max({IS_CLICKED}) AS clicked"),
            "collect_set(business_day) AS days",
        )
        batch_users = self.users.laid_out(batch_users)
        partition_filter = in_predicate("ds", metrics["days"])
        stored_users = self.users.read().filter(
            f"{partition_filter} AND load != '{batch_id}'"
        )
        known_users = aggregate(
            stored_users.join(batch_users, _DAILY_USER_KEY),
            _DAILY_USER_KEY,
            "max(n_clickers) > 0 AS had_clicked",
        )
        increments = known_users.join(batch_users, _DAILY_USER_KEY, "right").selectExpr(
            *_DAILY_USER_KEY,
            "bigint(had_clicked IS NULL) AS n_users",
            "bigint(clicked AND had_clicked IS NOT TRUE) AS n_clickers",
            "business_day AS ds",
        )
        self.users.add(increments.filter("n_users + n_clickers > 0"), batch_id)
        appended_users = self.users.read().filter(
            f"{partition_filter} AND load = '{batch_id}'"
        )
        self.counts.upsert(_merge_reach_counts(appended_users), batch_id)


class ClickMonitor:
    """Track impressions and click rate per template and send hour.

    Each batch's counts are added to the stored counts, so the query itself is stateless.
    """

    def __init__(self, folder: Folder):
        schema = (
            "hour_ts string, template_id string, n_impressions bigint, n_clicks bigint, "
            "click_rate double, ds string"
        )
        self.hours = MergedTable(
            folder / "arm_clicks", schema, "ds", _merge_hourly_counts
        )
        self._folder = folder

    def query(self, feedback: DataFrame) -> DataStreamWriter:
        messages = feedback.dropna(subset=["template_id", "sent_at"]).selectExpr(
            "template_id",
            "is_clicked",
            f"{floor_to_multiple(timestamp_to_seconds('sent_at'), 3600)} AS hour",
        )
        return build_foreach_batch_writer(
            messages, self._folder, "arm_clicks_stream", self._count
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = aggregate(
            batch_df,
            ["hour", "template_id"],
            "count(*) AS n_impressions",
            f"count_if({IS_CLICKED}) AS n_clicks",
        )
        hourly_counts = counts.selectExpr("*", f"{format_timestamp('hour')} AS hour_ts")
        self.hours.upsert(_with_click_rate(hourly_counts), batch_id)


class ExhaustionMonitor:
    """Record one alert per campaign, bucket and business day, at the first tick its budget is exhausted."""

    def __init__(self, inputs: PacingInputs, folder: Folder):
        schema = f"{_DAILY_KEY_SCHEMA}, ts string, used bigint, budget bigint"
        self.alerts = MergedTable(
            folder / "alerts", schema, "business_day", _get_earliest_alerts
        )
        self._inputs = inputs
        self._folder = folder

    def query(self, consumption: DataFrame) -> DataStreamWriter:
        reports = consumption.filter(TICK_ALIGNED_SQL)
        return build_foreach_batch_writer(
            reports, self._folder, "exhaustion_stream", self._raise_alerts
        )

    def _raise_alerts(self, batch_df: DataFrame, batch_id: int) -> None:
        slot_timestamps = get_distinct_timestamps(
            batch_df.selectExpr(f"{SLOT_TIMESTAMP_SQL} AS ts")
        )
        ticks = [self._inputs.clock.tick(ts) for ts in slot_timestamps]
        errors = pacing_errors(replace(self._inputs, consumption=batch_df), ticks)
        self.alerts.upsert(
            _get_earliest_alerts(errors.filter("reported AND exhausted")), batch_id
        )


def _with_click_rate(hourly_counts: DataFrame) -> DataFrame:
    return hourly_counts.selectExpr(
        "*", "n_clicks / n_impressions AS click_rate", "left(hour_ts, 8) AS ds"
    )


def _merge_hourly_counts(rows: DataFrame) -> DataFrame:
    sum_exprs = agg_exprs("sum", ["n_impressions", "n_clicks"])
    return _with_click_rate(aggregate(rows, ["hour_ts", "template_id"], *sum_exprs))


def _merge_reach_counts(rows: DataFrame) -> DataFrame:
    return aggregate(rows, _DAILY_KEY, *agg_exprs("sum", ["n_users", "n_clickers"]))


def _get_earliest_alerts(rows: DataFrame) -> DataFrame:
    earliest = aggregate(
        rows, _DAILY_KEY, "min(struct(ts, -used AS negated, budget)) AS alert"
    )
    return earliest.selectExpr(
        *_DAILY_KEY, "alert.ts", "-alert.negated AS used", "alert.budget"
    )
