"""Jobs that span the state tables: refreshes, the serving cycle, retention and publishing."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.functions.clock import (
    DEFAULT_CLOCK,
    TICK_SECONDS,
    Tick,
    subtract_days,
    is_tick_aligned,
    add_seconds,
)
from pacewright.operators.allocation import OFFER_COLUMNS, get_active_prices
from pacewright.operators.controllers import KNAPSACK, PID, Controller
from pacewright.operators.frames import aggregate
from pacewright.operators.pacing import PACING_KEY, PacingInputs
from pacewright.operators.scoring import build_offers, deduplicate_arms
from pacewright.operators.skew import Lookup
from pacewright.operators.timeline import get_latest_timestamp, within
from pacewright.plans.allocation import read_menu, write_send_list
from pacewright.plans.inputs import (
    CATCH_UP_TICK,
    PACING_TICK,
    PID_CONFIG,
    REFRESH_TICK,
    checked_pacing_inputs,
    make_feedback_reader,
    read_pacing_inputs,
    read_catalog_version,
)
from pacewright.plans.registry import job
from pacewright.session import run_together
from pacewright.sources.folders import Folder, materialize, resolve_state_folder
from pacewright.sources.partitioned import SnapshotTable
from pacewright.sources.published import publish
from pacewright.sources.snapshots import ExpiringSnapshots
from pacewright.sources.tables import (
    SCHEMAS,
    DataDir,
    check_schemas,
    read_validated,
    read_latest,
    read_span,
    read_table,
    resolve_controller_inputs,
    resolve_table_name,
    list_table_timestamps,
)
from pacewright.state.controllers import ControllerTable
from pacewright.state.models import ModelTable
from pacewright.state.store import SeedFilter, StateStore, everything, seed_before
from pacewright.state.view import StateView

RETENTION_DAYS = {"pid_state": 7, "knapsack_state": 7, "linucb_state": 14}

# The expression summed as a monitoring metric in each state table's report.
_MONITORED_VALUES = {
    "pid_state": "dual",
    "knapsack_state": "dual",
    "linucb_state": "param_theta[0]",
}
_CONTROLLERS = (PID, KNAPSACK)
_MODEL_INPUTS = ("template_catalog", "feedback", "linucb_state")
_REFRESHED_MARKER = "_refreshed"


@job
def scheduled_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    last_tick: str = CATCH_UP_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Advance all state from ``tick`` through ``last_tick``; safe to schedule at every tick.

    The controllers update at each tick that has a plan. The click models update only at catalog
    versions, using unprocessed feedback. Each table checkpoints its progress, so a later run skips
    completed ticks and catches up on missed ones. The job then expires old snapshots and returns
    a summary of the remaining ones.
    """
    first = DEFAULT_CLOCK.tick(tick)
    last = DEFAULT_CLOCK.tick(last_tick)
    if last_tick < tick:
        raise ValueError(f"the last tick {last_tick} lies before the first, {tick}")
    state = _StateTables(StateStore(spark, data_dir, state_dir), first, last)

    def refresh(name: str) -> DataFrame:
        cutoff = subtract_days(last_tick, RETENTION_DAYS[name])
        table = state.open(name, _make_retained_seed_filter(tick, cutoff))
        table.check_expirable()
        if (start := state.next_tick(table)).ts <= last_tick:
            state.advance(
                table, start, lambda ts: ts >= start.ts and is_tick_aligned(ts)
            )
        table.expire(cutoff)
        pooled_a00_expr = (
            "if(template_id = 'ALL', param_a[0], NULL)"
            if name == "linucb_state"
            else "NULL"
        )
        return aggregate(
            table.read(),
            ["ts"],
            "count(*) AS n_rows",
            f"coalesce(sum({_MONITORED_VALUES[name]}), 0D) AS total",
            f"max(double({pooled_a00_expr})) AS pooled_a00",
        )

    return _for_each_table(spark, refresh)


@job
def serving_cycle(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Run one tick end to end: refresh the state, publish the prices and write the send list.

    The controllers catch up on missed ticks, and the click models on missed catalog versions. Each
    stage starts from previously persisted state, so an interrupted job can be rerun without
    applying anything twice. Returns the send list with the prices and snapshot timestamps used.
    """
    current_tick = DEFAULT_CLOCK.tick(tick)
    check_schemas(spark, data_dir, "send_candidates", "template_catalog", tracking=True)
    store = StateStore(spark, data_dir, state_dir)
    state = _StateTables(store, current_tick, current_tick)

    def refresh(name: str) -> tuple[str | None, DataFrame]:
        table = state.open(name, seed_before(tick))
        previous_ts = table.predecessor(tick) or ""
        start = min(current_tick, state.next_tick(table), key=lambda t: t.ts)
        state.advance(table, start, lambda ts: ts > previous_ts)
        latest_ts = table.newest(through=tick)
        return latest_ts, table.snapshot(latest_ts)

    refreshed = run_together(
        spark, *(partial(refresh, name) for name in RETENTION_DAYS)
    )
    (_, pid_snapshot), (price_ts, knapsack_snapshot), (model_ts, _) = refreshed
    published_prices, arms, active_prices = run_together(
        spark,
        lambda: _publish_prices(pid_snapshot, knapsack_snapshot, store.folder),
        lambda: deduplicate_arms(read_menu(store.view(), tick)),
        lambda: get_active_prices(knapsack_snapshot),
    )
    offers = build_offers(
        read_table(spark, data_dir, "send_candidates"), arms, active_prices
    )
    send_list = write_send_list(offers, tick, store.folder)
    return (
        Lookup(published_prices)
        .join(send_list, PACING_KEY)
        .select(
            *OFFER_COLUMNS,
            "priority",
            "pid_dual",
            "knapsack_dual",
            F.lit(model_ts).cast("string").alias("model_ts"),
            F.lit(price_ts).cast("string").alias("price_ts"),
        )
    )


@job
def parameter_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = REFRESH_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Refresh both controllers and the click models for a tick, and summarize what was written.

    Only run this at ticks with a catalog version and a new feedback batch. At any other tick, all
    arm models are dropped and the last batch is double-counted; ``scheduled_refresh`` is safe at
    every tick.

    The tick, schemas and config are validated before any write. Each update starts from the
    snapshot before the tick, so an interrupted job can be rerun without applying anything twice.
    """
    current_tick = DEFAULT_CLOCK.tick(tick)
    inputs = read_validated_refresh_inputs(
        spark, data_dir, (current_tick, current_tick), PID_CONFIG
    )
    store = StateStore(spark, data_dir, state_dir)

    def refresh(name: str) -> DataFrame:
        table = _open_table(store, name, everything)
        if isinstance(table, ControllerTable):
            table.advance(inputs[table.controller], current_tick)
            return _summarize_snapshot(table, tick, PACING_KEY, _MONITORED_VALUES[name])
        _, batch = read_latest(spark, data_dir, "feedback", through=tick)
        table.fold_batch(read_catalog_version(spark, data_dir, tick), batch, tick)
        return _summarize_snapshot(
            table, tick, ["template_id"], _MONITORED_VALUES[name]
        )

    return _for_each_table(spark, refresh)


@job
def state_retention(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Apply each state table's retention period and report which snapshots are kept or expired.

    Warehouse tables are expired in place. So are tables in the state folder, except that their
    latest snapshot is always kept. Input files are not modified; their retained snapshots are
    copied to ``retained/<tick>``. The job itself does not delete any files.
    """
    DEFAULT_CLOCK.tick(tick)
    store = StateStore(spark, data_dir, state_dir)

    def apply_retention(name: str) -> DataFrame:
        cutoff = subtract_days(tick, RETENTION_DAYS[name])
        if store.view().is_live(name):
            table = _open_table(store, name, None)
            row_counts = materialize(
                aggregate(table.read(), ["ts"], "count(*) AS n_rows")
            )
            cutoff = table.expire(
                cutoff, keep_newest=not resolve_table_name(data_dir, name)
            )
        else:
            (snapshots,) = read_validated(spark, data_dir, name)
            retained_table = SnapshotTable(
                store.folder / "retained" / tick / name, SCHEMAS[name]
            )
            retained_table.seed(snapshots.filter(f"ts >= '{cutoff}'"))
            row_counts = aggregate(snapshots, ["ts"], "count(*) AS n_rows")
        return row_counts.selectExpr("*", f"ts >= '{cutoff}' AS kept")

    return _for_each_table(spark, apply_retention)


@job
def dual_publish(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Publish both controllers' latest prices before the tick as a single serving table."""
    DEFAULT_CLOCK.tick(tick)
    check_schemas(spark, data_dir, "pid_state", "knapsack_state")
    read_snapshot = partial(StateView(spark, data_dir, state_dir).newest, before=tick)
    snapshots = run_together(
        spark, *(partial(read_snapshot, c.state_table) for c in _CONTROLLERS)
    )
    return _publish_prices(*snapshots, resolve_state_folder(spark, state_dir))


def read_validated_refresh_inputs(
    spark: SparkSession,
    data_dir: DataDir,
    span: tuple[Tick, Tick],
    pid_config: str | None = None,
) -> dict[Controller, PacingInputs]:
    """Validate all refresh inputs and return both controllers' inputs for the tick range."""
    read_inputs = partial(checked_pacing_inputs, spark, data_dir, span=span)
    pid_inputs, knapsack_inputs, _ = run_together(
        spark,
        lambda: read_inputs(PID, PID.state_table, config=pid_config),
        lambda: read_inputs(KNAPSACK, KNAPSACK.state_table),
        lambda: check_schemas(spark, data_dir, *_MODEL_INPUTS),
    )
    return {PID: pid_inputs, KNAPSACK: knapsack_inputs}


class _StateTables:
    """Advances the three state tables from their checkpoints to the last tick of a run."""

    def __init__(self, store: StateStore, first: Tick, last: Tick):
        self._inputs = read_validated_refresh_inputs(
            store.spark, store.data_dir, (first, last)
        )
        self._store = store
        self._first = first
        self._last = last

    def open(self, name: str, start: SeedFilter) -> ControllerTable | ModelTable:
        """Open a table, writing an initial checkpoint so that a failed first run can resume."""
        table = _open_table(self._store, name, start)
        if not table.progress(_REFRESHED_MARKER):
            table.record(_REFRESHED_MARKER, add_seconds(self._first.ts, -TICK_SECONDS))
        return table

    def next_tick(self, table: ExpiringSnapshots) -> Tick:
        """Return the table's first unprocessed tick."""
        return DEFAULT_CLOCK.tick_after(table.progress(_REFRESHED_MARKER))

    def advance(
        self,
        table: ControllerTable | ModelTable,
        first: Tick,
        is_due: Callable[[str], bool],
    ) -> None:
        """Process a controller's ticks from ``first``, or the catalog versions due for models."""
        spark = self._store.spark
        data_dir = self._store.data_dir
        last = self._last
        if isinstance(table, ControllerTable):
            inputs = self._inputs[table.controller]
            if first.ts < self._first.ts:
                controller_data_dir = resolve_controller_inputs(
                    data_dir, table.controller.name
                )
                inputs = read_pacing_inputs(
                    spark, controller_data_dir, span=(first, last)
                )
            table.run_through(inputs, first, last)
        else:
            all_versions = within(
                list_table_timestamps(spark, data_dir, "template_catalog"),
                through=last.ts,
            )
            if due_versions := list(filter(is_due, all_versions)):
                catalog = read_span(
                    spark, data_dir, "template_catalog", due_versions[0], last.ts
                )
                table.run_versions(
                    catalog, make_feedback_reader(spark, data_dir), due_versions
                )
        table.record(_REFRESHED_MARKER, last.ts)


def _make_retained_seed_filter(first_tick: str, cutoff: str) -> SeedFilter:
    """Build a filter for snapshots before ``first_tick``, skipping those about to expire.

    The latest snapshot before ``first_tick`` is always included, even if older than the cutoff.
    """

    def filter_snapshots(snapshots: DataFrame) -> DataFrame:
        min_ts = min(
            cutoff, get_latest_timestamp(snapshots, before=first_tick) or cutoff
        )
        return seed_before(first_tick)(snapshots).filter(f"ts >= '{min_ts}'")

    return filter_snapshots


def _open_table(
    store: StateStore, name: str, start: SeedFilter | None
) -> ControllerTable | ModelTable:
    controller = next((c for c in _CONTROLLERS if c.state_table == name), None)
    return store.controller(controller, start) if controller else store.models(start)


def _for_each_table(
    spark: SparkSession, report: Callable[[str], DataFrame]
) -> DataFrame:
    """Run ``report`` on the three state tables concurrently and union the results."""

    def build_labeled_report(name: str) -> DataFrame:
        return report(name).selectExpr(f"'{name}' AS state_table", "*")

    reports = run_together(
        spark, *(partial(build_labeled_report, name) for name in RETENTION_DAYS)
    )
    return reduce(DataFrame.unionByName, reports)


def _publish_prices(
    pid_snapshot: DataFrame, knapsack_snapshot: DataFrame, folder: Folder
) -> DataFrame:
    def extract_prices(snapshot: DataFrame, name: str) -> DataFrame:
        valid_rows = snapshot.filter("job_id IS NOT NULL")
        return aggregate(valid_rows, [*PACING_KEY, "ts"], "max(dual)").toDF(
            *PACING_KEY, f"{name}_ts", f"{name}_dual"
        )

    joined = extract_prices(pid_snapshot, PID.name).join(
        extract_prices(knapsack_snapshot, KNAPSACK.name), PACING_KEY, "full"
    )
    serving_prices = joined.select(
        *PACING_KEY, "pid_dual", "knapsack_dual", "pid_ts", "knapsack_ts"
    )
    return publish(serving_prices, folder / "dual_prices")


def _summarize_snapshot(
    state: ExpiringSnapshots, tick: str, key: list[str], metric_expr: str
) -> DataFrame:
    """Summarize a snapshot in one row: total, added and dropped key counts, and the metric sum."""
    previous_ts = state.newest(before=tick)
    is_current = f"ts = '{tick}'"
    key_stats = aggregate(
        state.read(filter(None, [previous_ts, tick])).dropna(subset=key),
        key,
        f"bool_or({is_current}) AS in_new",
        f"bool_or(NOT {is_current}) AS in_previous",
        f"sum({metric_expr}) FILTER (WHERE {is_current}) AS value",
    )
    return aggregate(
        key_stats,
        [],
        f"'{tick}' AS ts",
        f"nullif('{previous_ts or ''}', '') AS previous_ts",
        "count_if(in_new) AS n_rows",
        "count_if(NOT in_previous) AS n_new",
        "count_if(NOT in_new) AS n_dropped",
        "coalesce(sum(value), 0D) AS total",
    )
