"""Align planned and actual delivery to build the input for both pacing controllers.

The plan is keyed by business time, lagged by a number of days; consumption is keyed by source time,
with no lag. A calendar table with one row per tick holds both join keys, which avoids per-row time
zone conversion. Duplicate keys are resolved by taking the maximum non-null value of each column.
"""

from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pacewright.functions.clock import (
    DEFAULT_CLOCK,
    TICK_ALIGNED_SQL,
    Clock,
    Tick,
    count_resets,
)
from pacewright.operators.frames import (
    aggregate,
    agg_exprs,
    create_local_df,
    in_predicate,
)
from pacewright.operators.skew import spread
from pacewright.sources.buckets import Bucket

PACING_KEY = ["job_id", "iscons"]
SLOT_COLUMNS = ["ds", "hh", "mm"]

_BUCKET_SETTINGS = ["pid_p", "pid_d", "dual_tmp", "proportion_cnt"]


@dataclass(frozen=True)
class PlanDaySummary:
    """The non-empty slots of one plan day and its distinct campaign count across all slots."""

    slots: Set[tuple[int, int]]
    n_jobs: int


@dataclass(frozen=True)
class PacingInputs:
    """The inputs to a controller, excluding its own state.

    If set, ``outline`` must be the result of :func:`outline_plan` for the same plan. The plan is
    then scanned only for its amounts, avoiding extra scans to find ticks or count campaigns.
    """

    plan: DataFrame
    consumption: DataFrame
    buckets: Sequence[Bucket]
    clock: Clock = DEFAULT_CLOCK
    outline: Mapping[str, PlanDaySummary] | None = None


@dataclass(frozen=True)
class InitialState:
    """The optional snapshot that a history resumes from, and the state columns to carry over."""

    snapshot: DataFrame | None
    columns: Sequence[str]


def deduplicate_plan_slots(plan: DataFrame) -> DataFrame:
    """Deduplicate the plan to one row per campaign and slot."""
    valid_df = plan.filter("job_id IS NOT NULL")
    return aggregate(
        valid_df, ["job_id", *SLOT_COLUMNS], *agg_exprs("max", ["num", "target_num"])
    )


def deduplicate_state(snapshot: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a controller snapshot to one row per campaign and bucket."""
    return aggregate(
        snapshot.filter("job_id IS NOT NULL"), PACING_KEY, *agg_exprs("max", columns)
    )


def join_previous_state(
    df: DataFrame, snapshot: DataFrame | None, *columns: str
) -> DataFrame:
    """Left-join snapshot columns as ``previous_<column>``, with nulls for unmatched keys."""
    aliases = [f"previous_{column}" for column in columns]
    if snapshot is None:
        return df.selectExpr("*", *(f"NULL AS {alias}" for alias in aliases))
    return df.join(
        deduplicate_state(snapshot, *columns).toDF(*PACING_KEY, *aliases),
        PACING_KEY,
        "left",
    )


def expand_buckets(plan: DataFrame, buckets: Sequence[Bucket]) -> DataFrame:
    """Explode plan rows by bucket, adding its settings and rounded-up target and budget shares."""
    bucket_structs = ", ".join(
        f"struct({bucket.iscons}L AS iscons, {_bucket_settings_sql(bucket)})"
        for bucket in buckets
    )
    return plan.selectExpr("*", f"inline(array({bucket_structs}))").selectExpr(
        "*",
        "ceil(target_num / proportion_cnt) AS target",
        "ceil(num / proportion_cnt) AS budget",
    )


def outline_plan(plan: DataFrame) -> dict[str, PlanDaySummary]:
    """Collect the non-empty slots and campaign count of every plan day in a single scan."""
    valid_df = plan.filter("job_id IS NOT NULL")
    keys_df = valid_df.groupingSets(
        [SLOT_COLUMNS, ["ds", "job_id"]], *SLOT_COLUMNS, "job_id"
    ).count()
    slots_expr = "collect_list(struct(hh, mm)) FILTER (WHERE job_id IS NULL)"
    day_rows = aggregate(keys_df, ["ds"], slots_expr, "count(job_id)").collect()
    return {
        day: PlanDaySummary(set(map(tuple, slots)), n_jobs)
        for day, slots, n_jobs in day_rows
        if day
    }


def planned_ticks(inputs: PacingInputs) -> list[Tick]:
    """Return the ticks whose plan slot has at least one campaign, in time order."""
    if inputs.outline is None:
        slots_df = (
            inputs.plan.filter(f"job_id IS NOT NULL AND {TICK_ALIGNED_SQL}")
            .select(*SLOT_COLUMNS)
            .distinct()
        )
        slots = set(map(tuple, slots_df.collect()))
    else:
        slots = {
            (day, *slot)
            for day, summary in inputs.outline.items()
            for slot in summary.slots
        }
    days = sorted({day for day, _, _ in slots})
    ticks = (tick for day in days for tick in inputs.clock.ticks_steered_by(day))
    return [
        tick
        for tick in ticks
        if (tick.plan_day, tick.local.hour, tick.local.minute) in slots
    ]


def pacing_errors(
    inputs: PacingInputs,
    ticks: Sequence[Tick] | None = None,
    slot: tuple[int, int] | None = None,
    *,
    start: InitialState | None = None,
) -> DataFrame:
    """Compute the target, budget and delivery of every planned campaign and bucket at each tick.

    Each tick reads its own plan slot unless ``slot`` fixes one for the whole day. ``ticks`` defaults
    to all ticks that have plan rows. For the controllers, the output also includes the bucket
    settings, ``run`` (the zero-based tick index) and ``period`` (the cumulative daily reset count).

    Plan rows and consumption reports are unioned and aggregated rather than joined. A single shuffle
    with map-side aggregation then deduplicates and matches both sides, regardless of key skew.
    Buckets are pivoted to columns for that shuffle and unpivoted to rows afterwards.

    If ``start`` is given, the output is prepared for computing a history. Its state columns are
    added as ``previous_<column>``, populated for the first run only, and rows are partitioned by
    campaign and period so that downstream window functions need no further shuffle.
    """
    if ticks is None:
        ticks = planned_ticks(inputs)
    calendar = _TickCalendar(inputs.plan.sparkSession, ticks, slot)
    bucket_codes = [bucket.iscons for bucket in inputs.buckets]

    # A fixed slot fans out to every tick of its day, so deduplicate it before the join.
    plan = deduplicate_plan_slots(inputs.plan) if slot else inputs.plan
    targets_df = calendar.rows_read(plan, "plan").selectExpr("*", "true AS planned")
    reports_df = calendar.rows_read(
        inputs.consumption.filter(in_predicate("iscons", bucket_codes)), "report"
    )
    combined_df = targets_df.unionByName(reports_df, allowMissingColumns=True)
    pivot_cols = {"consumed": "consumed_uv_num"}
    state_cols = (
        {f"previous_{column}": column for column in start.columns} if start else {}
    )
    if start and start.snapshot is not None:
        state_df = start.snapshot.selectExpr("0 AS run", *PACING_KEY, *start.columns)
        combined_df = combined_df.unionByName(state_df, allowMissingColumns=True)
        pivot_cols |= state_cols
    merged_df = aggregate(
        combined_df,
        ["run", "job_id"],
        *agg_exprs("max", ["planned", "num", "target_num"]),
        *(
            f"max({column}) FILTER (WHERE iscons = {code}L) AS {name}{n}"
            for name, column in pivot_cols.items()
            for n, code in enumerate(bucket_codes)
        ),
    ).filter("planned")
    if start:
        with_period_df = merged_df.join(calendar.ticks.select("run", "period"), "run")
        repartitioned_df = spread(
            with_period_df, ["job_id", "period"], _estimate_max_rows(inputs, ticks)
        )
        with_ticks_df = repartitioned_df.join(calendar.ticks.drop("period"), "run")
    else:
        with_ticks_df = merged_df.join(calendar.ticks, "run")

    def build_unpivot_expr(name: str) -> str:
        cases = " ".join(
            f"WHEN {code}L THEN {name}{n}" for n, code in enumerate(bucket_codes)
        )
        return (
            f"CASE iscons {cases} END AS {name}"
            if name in pivot_cols
            else f"NULL AS {name}"
        )

    used_expr = "coalesce(consumed, 0)"
    return (
        expand_buckets(with_ticks_df, inputs.buckets)
        .selectExpr("*", *map(build_unpivot_expr, ["consumed", *state_cols]))
        .selectExpr(
            *calendar.ticks.columns,
            *PACING_KEY,
            *_BUCKET_SETTINGS,
            "target",
            "budget",
            f"{used_expr} AS used",
            f"target - {used_expr} AS shortfall",
            "consumed IS NOT NULL AS reported",
            f"coalesce({used_expr} >= budget, false) AS exhausted",
            *state_cols,
        )
    )


class _TickCalendar:
    """Lookup table that maps each tick of a query to its ``plan`` and ``report`` slots."""

    def __init__(
        self, spark: SparkSession, ticks: Sequence[Tick], slot: tuple[int, int] | None
    ):
        self._slots = {
            "plan": [
                (t.plan_day, *(slot or (t.local.hour, t.local.minute))) for t in ticks
            ],
            "report": [(t.source_day, t.source.hour, t.source.minute) for t in ticks],
        }
        entries = enumerate(
            zip(count_resets(ticks), ticks, *self._slots.values(), strict=True)
        )
        self._table = create_local_df(
            spark,
            [
                (
                    run,
                    period,
                    tick.ts,
                    tick.business_day,
                    tick.day_start,
                    *plan_slot,
                    *report_slot,
                )
                for run, (period, tick, plan_slot, report_slot) in entries
            ],
            "run int, period int, ts string, business_day string, day_start boolean, "
            + ", ".join(
                f"{side}_day string, {side}_hh int, {side}_mm int"
                for side in self._slots
            ),
        )
        self.ticks = self._table.select(
            "run", "period", "ts", "business_day", "day_start", "plan_day"
        )

    def rows_read(self, df: DataFrame, side: str) -> DataFrame:
        """Join ``plan`` or ``report`` campaign rows to the ``run`` of every tick that reads them."""
        slots = self._slots[side]
        pushdown_filters = [
            in_predicate(name, [slot[n] for slot in slots])
            for n, name in enumerate(SLOT_COLUMNS)
        ]
        runs_df = self._table.selectExpr(
            "run", f"{side}_day ds", f"{side}_hh hh", f"{side}_mm mm"
        )
        return df.filter(" AND ".join(["job_id IS NOT NULL", *pushdown_filters])).join(
            runs_df, SLOT_COLUMNS
        )


def _estimate_max_rows(inputs: PacingInputs, ticks: Sequence[Tick]) -> int:
    """Estimate a history's row count, assuming each day's campaigns are planned at every tick."""
    if inputs.outline is None:
        plan = inputs.plan.filter(in_predicate("ds", (tick.plan_day for tick in ticks)))
        campaign_counts = dict(
            aggregate(plan, ["ds"], "count(DISTINCT job_id)").collect()
        )
    else:
        campaign_counts = {
            day: summary.n_jobs for day, summary in inputs.outline.items()
        }
    return len(inputs.buckets) * sum(
        campaign_counts.get(tick.plan_day, 0) for tick in ticks
    )


def _bucket_settings_sql(bucket: Bucket) -> str:
    return ", ".join(
        f"{float(getattr(bucket, name))!r}D AS {name}" for name in _BUCKET_SETTINGS
    )
