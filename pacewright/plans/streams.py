"""Streaming jobs that process all available input and return the table they maintain.

When scheduled with the same ``state_dir``, each run processes the files added to its input
directory since the previous run, in micro-batches of ``batch_bytes``. Jobs with ``poll_seconds``
can also run continuously: a value above 0 polls for new files at that interval until stopped.

Jobs that maintain prices or models update the state table in place if it is registered in the
warehouse. With ``keep_days`` above 0 they also expire older snapshots as they run.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pacewright.functions.clock import DEFAULT_CLOCK, MAX_TIMESTAMP
from pacewright.operators.controllers import KNAPSACK, PID, Controller
from pacewright.operators.feedback import DIM
from pacewright.operators.frames import checksum_expr
from pacewright.operators.input_checks import is_late
from pacewright.operators.models import entry_columns, list_coefficients
from pacewright.operators.state_listing import list_state
from pacewright.operators.timeline import latest_snapshot
from pacewright.plans.allocation import read_arms_and_prices
from pacewright.plans.inputs import (
    PACING_TICK,
    WIDE_DIM,
    check_dimension,
    read_pacing_inputs,
)
from pacewright.plans.registry import job
from pacewright.session import run_together
from pacewright.sources.arrivals import MAX_BATCH_BYTES, catch_up, read_file_stream
from pacewright.sources.buckets import Bucket, read_buckets
from pacewright.sources.changing import ChangingTable, StreamedTable, WatchedTable
from pacewright.sources.folders import Folder, resolve_state_folder
from pacewright.sources.tables import (
    DataDir,
    check_schemas,
    read_latest,
    read_table,
    resolve_controller_inputs,
    resolve_table_name,
)
from pacewright.state.controllers import ControllerTable
from pacewright.state.store import SeedFilter, StateStore, everything, seed_before
from pacewright.state.view import MODEL_LOGS, StateView
from pacewright.streaming.allocation import SendList
from pacewright.streaming.controllers import PacingStream
from pacewright.streaming.dispatch import Dispatcher
from pacewright.streaming.models import ModelStream
from pacewright.streaming.monitors import ClickMonitor, ExhaustionMonitor, ReachMonitor
from pacewright.streaming.sink import await_all, running
from pacewright.streaming.terms import StoredStateProvider, StreamingStateProvider

_MODEL_INPUTS = ("template_catalog", "feedback", "linucb_state")


@job
def pid_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    keep_days: int = 0,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_dir: str | None = None,
) -> DataFrame:
    """Update the PID controller's snapshots from streaming reports, including late data."""
    return _stream_controller(
        PID, StateStore(spark, data_dir, state_dir), keep_days, batch_bytes
    )


@job
def knapsack_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    keep_days: int = 0,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_dir: str | None = None,
) -> DataFrame:
    """Update the knapsack controller's snapshots from streaming reports, including late data."""
    store = StateStore(spark, data_dir, state_dir)
    return _stream_controller(KNAPSACK, store, keep_days, batch_bytes)


@job
def exhaustion_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per key and business day as soon as reports show its budget is exhausted."""
    check_schemas(spark, data_dir, "delivery_plan", "consumption")
    inputs = read_pacing_inputs(spark, data_dir)
    folder = resolve_state_folder(spark, state_dir)
    monitor = ExhaustionMonitor(inputs, folder)
    catch_up(
        monitor.query,
        data_dir,
        "consumption",
        folder / "followed/exhaustion",
        batch_bytes,
    )
    return monitor.alerts.read()


@job
def linucb_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    keep_days: int = 0,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_dir: str | None = None,
) -> DataFrame:
    """Update the click models from streaming feedback, applying each row exactly once."""
    check_schemas(spark, data_dir, *_MODEL_INPUTS)
    store = StateStore(spark, data_dir, state_dir)
    folder = store.folder
    models = _open_model_stream(
        store, folder, _watch_catalog(data_dir, folder), keep_days
    )
    catch_up(
        models.query, data_dir, "feedback", folder / "followed/linucb", batch_bytes
    )
    models.advance(MAX_TIMESTAMP)
    return models.newest_run().selectExpr("template_id", *entry_columns(), "ts")


@job
def linucb_wide_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    dim: int = WIDE_DIM,
    keep_days: int = 0,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_dir: str | None = None,
) -> DataFrame:
    """Update the high-dimensional models from streaming feedback.

    Writes to the table used by the wide updates and ``policy_value``. Returns the coefficients
    for the latest catalog version.
    """
    check_dimension(dim)
    check_schemas(spark, data_dir, "template_catalog", "wide_feedback", "wide_state")
    store = StateStore(spark, data_dir, state_dir)
    folder = store.folder / "wide_stream"
    catalog = _watch_catalog(data_dir, folder)
    models = _open_model_stream(store, folder, catalog, keep_days, "wide_state", dim)
    catch_up(models.query, data_dir, "wide_feedback", folder / "followed", batch_bytes)
    models.advance(MAX_TIMESTAMP)
    return list_coefficients(models.newest_run())


@job
def continuous_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    keep_days: int = 0,
    poll_seconds: float = 0.0,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_dir: str | None = None,
) -> DataFrame:
    """Update prices and click models from the plan, report, catalog and feedback streams.

    Each of the four inputs has its own query, and any of them may lag behind the others. A row that
    arrives after its tick adds or corrects that snapshot and all dependent ones. The controllers
    start empty unless they use named tables; the models start from the latest stored snapshot.
    Returns the snapshots written.
    """
    check_schemas(spark, data_dir, *_MODEL_INPUTS)
    buckets = _read_validated_buckets(spark, data_dir)
    store = StateStore(spark, data_dir, state_dir)
    folder = store.folder
    states = {ctrl: store.controller(ctrl, None) for ctrl in (PID, KNAPSACK)}
    plan = StreamedTable("delivery_plan", folder / "arrived_plan")
    pacing = PacingStream(
        [*states], plan, buckets, folder, states=states, keep_days=keep_days
    )
    catalog = StreamedTable("template_catalog", folder / "arrived_catalog")
    models = _open_model_stream(store, folder, catalog, keep_days)
    consumers = {
        "delivery_plan": pacing.plan_query,
        "template_catalog": models.catalog_query,
        "consumption": pacing.query,
        "feedback": models.query,
    }
    writers = (
        query(read_file_stream(data_dir, name, folder / "followed" / name, batch_bytes))
        for name, query in consumers.items()
    )
    with running(writers, poll_seconds) as queries:
        await_all(queries)
    histories = {
        controller: state.read() for controller, state in pacing.states.items()
    }
    return list_state(histories, models.state.read(models.runs()))


@job
def reach_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_dir: str | None = None,
) -> DataFrame:
    """Maintain running counts of distinct users reached per key and business day."""
    check_schemas(spark, data_dir, "feedback", tracking=True)
    folder = resolve_state_folder(spark, state_dir)
    monitor = ReachMonitor(folder)
    catch_up(
        monitor.query, data_dir, "feedback", folder / "followed/reach", batch_bytes
    )
    return monitor.counts.read()


@job
def arm_clicks_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_dir: str | None = None,
) -> DataFrame:
    """Monitor each template's sends and click rate per hour of send time."""
    check_schemas(spark, data_dir, "feedback", tracking=True)
    folder = resolve_state_folder(spark, state_dir)
    monitor = ClickMonitor(folder)
    catch_up(
        monitor.query, data_dir, "feedback", folder / "followed/arm_clicks", batch_bytes
    )
    return monitor.hours.read().drop("ds")


@job
def allocation_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_dir: str | None = None,
) -> DataFrame:
    """Score streaming candidates and keep each user's best offer in the send list.

    Each tick has its own list. If the tick's models or prices have changed since its last run, a
    new list is started, so that all offers in a list are scored with the same models and prices.
    """
    arms, prices = read_arms_and_prices(spark, data_dir, tick, state_dir)
    checksums = (
        src.rows.selectExpr(checksum_expr(src.rows.columns)) for src in (arms, prices)
    )
    key = sum(int(checksum_df.first()[0] or 0) for checksum_df in checksums) % 2**64
    folder = (
        resolve_state_folder(spark, state_dir)
        / "streamed_send_lists"
        / f"{tick}-{key:016x}"
    )
    send_list = SendList(folder, arms, prices)
    catch_up(
        send_list.query, data_dir, "send_candidates", folder / "followed", batch_bytes
    )
    return send_list.offers.read()


@job
def live_allocation(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    keep_days: int = 0,
    poll_seconds: float = 0.0,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_dir: str | None = None,
) -> DataFrame:
    """Decide on candidates in real time while feedback and reports update models and prices.

    Models resume from the stored state, and prices from the snapshots before ``tick``. Reports
    more than one tick late are dropped. Before each candidate batch, all available feedback and
    reports are processed against the current plan and catalog, so the three streams must arrive
    in a single time order. ``keep_days`` is measured back from the candidates processed. Returns
    the full decision log, with one decision per candidate.
    """
    DEFAULT_CLOCK.tick(tick)
    tables = ("live_candidates", "consumption", "knapsack_state", *_MODEL_INPUTS)
    check_schemas(spark, data_dir, *tables, tracking=True)
    store = StateStore(spark, data_dir, state_dir)
    folder = store.folder
    plan, buckets = _open_plan_and_buckets(KNAPSACK, data_dir, folder)
    price_table = store.controller(KNAPSACK, seed_before(tick))
    pacing = PacingStream(
        [KNAPSACK], plan, buckets, folder, tick, states={KNAPSACK: price_table}
    )
    models = _open_model_stream(
        store, folder, _watch_catalog(data_dir, folder), seed=everything
    )

    def on_time_query(reports_df: DataFrame) -> DataStreamWriter:
        return pacing.query(reports_df.filter(f"NOT {is_late()}"))

    meta_dir = folder / "followed"
    steps = (
        partial(
            catch_up,
            models.query,
            data_dir,
            "feedback",
            meta_dir / "linucb",
            batch_bytes,
        ),
        partial(
            catch_up,
            on_time_query,
            data_dir,
            "consumption",
            meta_dir / "knapsack",
            batch_bytes,
        ),
    )
    provider = StreamingStateProvider(
        models, pacing, partial(run_together, spark, *steps), keep_days
    )
    if resolve_table_name(data_dir, KNAPSACK.state_table):
        _clear_stale_snapshots_once(price_table, tick, folder)
    dispatcher = Dispatcher(provider, folder)
    candidates = read_file_stream(
        data_dir, "live_candidates", meta_dir / "decisions", batch_bytes
    )
    with running([dispatcher.query(candidates)], poll_seconds) as (query,):
        # State must keep advancing even when no candidates arrive.
        while poll_seconds and not query.awaitTermination(poll_seconds):
            provider.take_in()
        query.awaitTermination()
    provider.take_in()
    return dispatcher.decisions()


@job
def live_serving(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    max_price_ticks: int = 0,
    poll_seconds: float = 0.0,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_dir: str | None = None,
) -> DataFrame:
    """Decide on candidates in real time, using models and prices maintained by other jobs.

    Uses the same decision logic as ``live_allocation`` but only reads the state, so it can run
    alongside ``scheduled_refresh`` or ``continuous_refresh``; each batch sees their latest writes.
    If they stall, ``max_price_ticks`` above 0 stops sending once prices are older than that many
    ticks, since stale prices no longer reflect the remaining budgets. Returns the full decision log.
    """
    check_schemas(
        spark, data_dir, "live_candidates", *StoredStateProvider.TABLES, tracking=True
    )
    folder = resolve_state_folder(spark, state_dir) / "serving"
    provider = StoredStateProvider(StateView(spark, data_dir, state_dir))
    dispatcher = Dispatcher(provider, folder, max_price_ticks)
    candidates = read_file_stream(
        data_dir, "live_candidates", folder / "followed", batch_bytes
    )
    with running([dispatcher.query(candidates)], poll_seconds) as (query,):
        query.awaitTermination()
    return dispatcher.decisions()


def _clear_stale_snapshots_once(
    prices: ControllerTable, tick: str, folder: Folder
) -> None:
    """Clear existing snapshots from ``tick`` on, which the stream would mistake for its output."""
    if not (folder / "prices_taken_over").exists():
        prices.distrust(tick)
        folder.mark("prices_taken_over")


def _stream_controller(
    controller: Controller, store: StateStore, keep_days: int, batch_bytes: int
) -> DataFrame:
    data_dir, folder = store.data_dir, store.folder
    plan, buckets = _open_plan_and_buckets(controller, data_dir, folder)
    states = {controller: store.controller(controller, None)}
    stream = PacingStream(
        [controller], plan, buckets, folder, states=states, keep_days=keep_days
    )
    meta_dir = folder / "followed" / controller.name
    catch_up(stream.query, data_dir, "consumption", meta_dir, batch_bytes)
    # The plan may have changed even if no reports arrived.
    stream.advance()
    return stream.states[controller].history()


def _read_validated_buckets(spark: SparkSession, data_dir: DataDir) -> Sequence[Bucket]:
    check_schemas(spark, data_dir, "delivery_plan", "consumption")
    return read_buckets(read_table(spark, data_dir, "bucket_config"))


def _open_plan_and_buckets(
    controller: Controller, data_dir: DataDir, folder: Folder
) -> tuple[WatchedTable, Sequence[Bucket]]:
    data_dir = resolve_controller_inputs(data_dir, controller.name)
    buckets = _read_validated_buckets(folder.spark, data_dir)
    plan = WatchedTable(
        data_dir, "delivery_plan", folder / "watched" / f"{controller.name}_plan"
    )
    return plan, buckets


def _watch_catalog(data_dir: DataDir, folder: Folder) -> WatchedTable:
    return WatchedTable(data_dir, "template_catalog", folder / "watched/catalog")


def _open_model_stream(
    store: StateStore,
    folder: Folder,
    catalog: ChangingTable,
    keep_days: int = 0,
    table: str = "linucb_state",
    dim: int = DIM,
    seed: SeedFilter = latest_snapshot,
) -> ModelStream:
    """Open a model stream that starts from the latest snapshot as of its first run.

    That timestamp is persisted in the stream's folder, because in a named table the latest
    snapshot will soon be one the stream wrote itself.
    """
    state = store.models(seed, table, dim)
    start_file = folder / "first_models"
    if not start_file.lines():
        start_file.write_lines(
            [read_latest(store.spark, store.data_dir, table)[0] or ""]
        )
    start_ts = start_file.lines()[0] or None
    log = MODEL_LOGS[table]
    return ModelStream(
        catalog, folder, start_ts, dim, state=state, log=log, keep_days=keep_days
    )
