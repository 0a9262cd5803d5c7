"""Jobs that train, import, repair and export the click models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.functions.clock import DEFAULT_CLOCK, parse_timestamp
from pacewright.functions.vectors import parse_vector
from pacewright.operators.feedback import DIM, arm_sums
from pacewright.operators.frames import create_local_df
from pacewright.operators.linucb import linucb_step
from pacewright.operators.models import (
    MODEL_SCHEMA,
    PARAM_COLUMNS,
    entry_columns,
    export_models,
    import_models,
    list_coefficients,
    recompute_models,
)
from pacewright.operators.timeline import filter_at_timestamp, filter_time_range, within
from pacewright.plans.inputs import (
    CATCH_UP_TICK,
    MODEL_TICK,
    WIDE_CATCH_UP_TICK,
    WIDE_DIM,
    WIDE_TRIAL_START,
    check_dimension,
    make_feedback_reader,
    read_model_history,
    read_catalog_version,
)
from pacewright.plans.registry import job
from pacewright.session import run_together
from pacewright.sources.folders import Folder, materialize, resolve_state_folder
from pacewright.sources.partitioned import SnapshotTable
from pacewright.sources.tables import (
    SCHEMAS,
    DataDir,
    check_schemas,
    read_validated,
    read_latest,
    read_span,
    read_table,
    list_table_timestamps,
)
from pacewright.state.models import ModelState, ModelTable
from pacewright.state.store import SeedFilter, StateStore, everything
from pacewright.state.view import MODEL_LOGS

_MODEL_INPUTS = ("template_catalog", "feedback", "linucb_state")


@job
def linucb_update(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = MODEL_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Apply the latest feedback batch to the models in the tick's catalog version.

    Models for arms missing from that version are dropped, so only run this at ticks that have a
    catalog version. It expects exactly one run per batch; use ``linucb_catch_up`` if runs may be
    skipped or repeated.
    """
    models = _apply_latest_batch(
        StateStore(spark, data_dir, state_dir), "linucb_state", DIM, tick
    )
    return models.selectExpr("template_id", *entry_columns(), "ts")


@job
def linucb_wide_update(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = MODEL_TICK,
    dim: int = WIDE_DIM,
    state_dir: str | None = None,
) -> DataFrame:
    """Apply the latest batch to the wide (high-dimensional) models and return their parameters.

    ``dim`` is the number of features plus the intercept. The result has one row per stored model
    and matrix position ``i``, ``j``.
    """
    check_dimension(dim)
    models = _apply_latest_batch(
        StateStore(spark, data_dir, state_dir), "wide_state", dim, tick
    )
    entries = models.selectExpr("*", "posexplode(param_a) AS (place, a)")
    return entries.selectExpr(
        "template_id",
        f"int(place div {dim}) AS i",
        f"place % {dim} AS j",
        "a",
        "param_ani[place] AS inv",
        "param_b[i] AS b",
        "param_theta[i] AS theta",
        "ts",
    )


@job
def linucb_wide_catch_up(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = WIDE_CATCH_UP_TICK,
    dim: int = WIDE_DIM,
    state_dir: str | None = None,
) -> DataFrame:
    """Update the wide models for every unprocessed catalog version up to the tick.

    Each version applies only the batches not included in the previous snapshot, so the job is
    idempotent and safe to run at any tick. Returns the coefficients in effect at the tick.
    """
    DEFAULT_CLOCK.tick(tick)
    check_dimension(dim)
    check_schemas(spark, data_dir, "template_catalog", "wide_feedback", "wide_state")
    state = StateStore(spark, data_dir, state_dir).models(name="wide_state", dim=dim)
    last_run_ts = state.newest(through=tick)
    pending_versions = within(
        list_table_timestamps(spark, data_dir, "template_catalog"),
        after=last_run_ts,
        through=tick,
    )
    catalog = read_span(spark, data_dir, "template_catalog", last_run_ts, tick)
    state.run_versions(
        catalog,
        make_feedback_reader(spark, data_dir, "wide_feedback"),
        pending_versions,
    )
    return list_coefficients(state.snapshot(state.newest(through=tick)))


@job
def linucb_wide_backfill(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    after: str = WIDE_TRIAL_START,
    dim: int = WIDE_DIM,
    state_dir: str | None = None,
) -> DataFrame:
    """Rebuild the wide models for every catalog version later than ``after`` in a single query.

    Use this when feedback or the catalog has been corrected retroactively. Snapshots up to that
    timestamp are assumed valid. Later ones are overwritten, or emptied if they have no catalog
    version. Returns the coefficients of the rebuilt history.
    """
    parse_timestamp(after)
    check_dimension(dim)
    check_schemas(spark, data_dir, "template_catalog", "wide_feedback", "wide_state")
    state = StateStore(spark, data_dir, state_dir).models(name="wide_state", dim=dim)
    versions = within(
        list_table_timestamps(spark, data_dir, "template_catalog"), after=after
    )
    catalog = filter_time_range(
        read_table(spark, data_dir, "template_catalog"), after=after
    )
    state.rebuild_after(
        after, catalog, make_feedback_reader(spark, data_dir, "wide_feedback"), versions
    )
    return list_coefficients(state.read(versions))


@job
def linucb_catch_up(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = CATCH_UP_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Apply each feedback batch not included in the previous snapshot exactly once.

    ``feedback_ts`` is the feedback high-water mark: the timestamp of the latest batch, falling
    back to that of the previous snapshot.
    """
    state = _apply_pending_batches(
        StateStore(spark, data_dir, state_dir), everything, tick
    )
    high_water_mark = F.greatest("feedback_ts", F.lit(state.newest(before=tick)))
    models = state.snapshot(tick).withColumn("feedback_ts", high_water_mark)
    return models.selectExpr("template_id", *entry_columns(), "feedback_ts", "ts")


@job
def linucb_first_run(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = CATCH_UP_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Create the model table for a new installation and train on all feedback up to the tick."""
    state = _apply_pending_batches(StateStore(spark, data_dir, state_dir), None, tick)
    return state.snapshot(tick).selectExpr("template_id", *entry_columns(), "ts")


@job
def linucb_backfill(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Rebuild the models for every catalog version after the latest stored snapshot."""
    check_schemas(spark, data_dir, *_MODEL_INPUTS)
    history = read_model_history(spark, data_dir)
    state = StateStore(spark, data_dir, state_dir).models(start=None)
    state.replace(history.runs)
    return state.read(history.versions).selectExpr(
        "ts", "template_id", *entry_columns()
    )


@job
def model_import(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Import the text model history into the typed state table and return each stored value."""
    (serialized_models,) = read_validated(spark, data_dir, "linucb_state")
    state = ModelState(resolve_state_folder(spark, state_dir))
    state.replace(import_models(serialized_models))
    params = state.read().unpivot(
        ["ts", "template_id"], PARAM_COLUMNS, "param", "numbers"
    )
    return params.selectExpr(
        "ts", "template_id", "param", "posexplode(numbers) AS (pos, entry)"
    )


@job
def model_repair(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tolerance: float = 1e-6,
    state_dir: str | None = None,
) -> DataFrame:
    """Rewrite the model history with recomputed inverses and coefficients.

    Returns the models whose error exceeded ``tolerance``. Scoring uses the stored inverse and
    coefficients as is, so an incorrect value misranks the arm until the next update. Scoring jobs
    that use the same ``state_dir`` pick up the repaired models.
    """
    check_schemas(spark, data_dir, "linucb_state")
    store = StateStore(spark, data_dir, state_dir)
    models = materialize(store.view().history("linucb_state"))
    state = store.models(start=None)
    state.replace(recompute_models(models))
    joined = state.read().alias("new").join(models.alias("old"), ["ts", "template_id"])
    errors = joined.selectExpr(
        "ts",
        "template_id",
        *(
            f"array_max(zip_with(new.{param}, old.{param}, (x, y) -> abs(x - y))) AS {alias}"
            for param, alias in (
                ("param_ani", "inverse_error"),
                ("param_theta", "theta_error"),
            )
        ),
        *(f"new.param_theta[{i}] AS theta{i}" for i in range(DIM)),
    )
    return errors.filter(F.greatest("inverse_error", "theta_error") > tolerance)


@job
def model_export(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = CATCH_UP_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Train models on all feedback up to the tick and export them in the serving text format.

    Training starts from scratch and does not modify the live model table. The result includes a
    few values parsed back from the exported text as a round-trip check.
    """
    DEFAULT_CLOCK.tick(tick)
    catalog, feedback = read_validated(spark, data_dir, "template_catalog", "feedback")
    sums = arm_sums(filter_time_range(feedback, through=tick))
    empty_models = create_local_df(spark, [], MODEL_SCHEMA)
    trained = linucb_step(
        filter_at_timestamp(catalog, tick), sums, empty_models
    ).withColumn("ts", F.lit(tick))
    folder = resolve_state_folder(spark, state_dir) / "linucb_export"
    return _export_snapshot(trained, tick, folder).drop("inv00", "b0")


@job
def snapshot_export(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = MODEL_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Export the stored model snapshot for a tick in the serving text format.

    An existing model table is not modified, and a missing or expired tick is rejected. If the
    state folder has no model table, ``linucb_update`` runs first to create it.
    """
    DEFAULT_CLOCK.tick(tick)
    store = StateStore(spark, data_dir, state_dir)
    run_update = partial(
        linucb_update, spark, data_dir, tick=tick, state_dir=store.folder.path
    )
    store.ensure_live("linucb_state", run_update)
    models = store.view().models_of("linucb_state", tick)
    return _export_snapshot(models, tick, store.folder / "snapshot_export")


def _apply_latest_batch(
    store: StateStore, table_name: str, dim: int, tick: str
) -> DataFrame:
    spark = store.spark
    data_dir = store.data_dir
    feedback_table = MODEL_LOGS[table_name]
    DEFAULT_CLOCK.tick(tick)
    check_schemas(spark, data_dir, "template_catalog", feedback_table, table_name)
    (_, batch), state = run_together(
        spark,
        lambda: read_latest(spark, data_dir, feedback_table, through=tick),
        lambda: store.models(name=table_name, dim=dim),
    )
    state.fold_batch(read_catalog_version(spark, data_dir, tick), batch, tick)
    return state.snapshot(tick)


def _apply_pending_batches(
    store: StateStore, seed_filter: SeedFilter | None, tick: str
) -> ModelTable:
    spark, data_dir = store.spark, store.data_dir
    DEFAULT_CLOCK.tick(tick)
    check_schemas(
        spark,
        data_dir,
        *(_MODEL_INPUTS if seed_filter else ("template_catalog", "feedback")),
    )
    state = store.models(seed_filter)
    catalog = read_catalog_version(spark, data_dir, tick)
    state.fold_waiting_batches(catalog, make_feedback_reader(spark, data_dir), tick)
    return state


def _export_snapshot(models: DataFrame, tick: str, folder: Folder) -> DataFrame:
    """Overwrite the tick's exported snapshot and return it with values parsed from the text."""
    export_table = SnapshotTable(folder, SCHEMAS["linucb_state"])
    export_table.write_snapshot(export_models(models), tick)
    first_entry_columns = {"a00": "param_a", "inv00": "param_ani", "b0": "param_b"}
    return export_table.snapshot(tick).selectExpr(
        "*",
        *(
            f"({parse_vector(param)})[0] AS {alias}"
            for alias, param in first_entry_columns.items()
        ),
        *(f"({parse_vector('param_theta')})[{i}] AS theta{i}" for i in range(DIM)),
    )
