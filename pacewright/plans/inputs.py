"""Default job arguments and input readers shared across jobs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pacewright.functions.clock import Tick
from pacewright.operators.controllers import Controller
from pacewright.operators.feedback import BatchSums, aggregate_batches
from pacewright.operators.linucb import linucb_history
from pacewright.operators.models import import_models
from pacewright.operators.pacing import PacingInputs
from pacewright.operators.timeline import (
    filter_time_range,
    get_distinct_timestamps,
    within,
)
from pacewright.sources.buckets import parse_bucket_config, read_buckets
from pacewright.sources.tables import (
    DataDir,
    check_schemas,
    read_latest,
    read_span,
    read_table,
    resolve_controller_inputs,
    list_table_timestamps,
)
from pacewright.state.models import FeedbackReader

# Default ticks, used when a job is run without one.
PACING_TICK = "20241103110000"
REFRESH_TICK = "20241103150000"
MODEL_TICK = "20241102210000"
CATCH_UP_TICK = "20241105210000"
WIDE_CATCH_UP_TICK = "20241103090000"

# Inclusive training cutoff for model comparisons; later feedback batches form the test set.
LAST_TRAINING_BATCH = "20241104150000"
LAST_WIDE_TRAINING_BATCH = "20241102210000"

# Models in the randomized trial have an intercept and twelve features.
WIDE_DIM = 13
WIDE_TRIAL_START = "20241102090000"
_VALID_DIMENSIONS = range(2, 101)

# The live PID controller's only bucket: bucket code, two gains, initial price and divisor.
PID_CONFIG = "10:0.000001:0.000001:0:100"


@dataclass(frozen=True)
class ModelHistory:
    """The latest stored snapshot, with the model runs and feedback batches that follow it."""

    start_ts: str | None
    start: DataFrame
    versions: list[str]
    runs: DataFrame
    batches: BatchSums


def check_dimension(dim: int) -> None:
    if not isinstance(dim, int) or dim not in _VALID_DIMENSIONS:
        raise ValueError(
            f"malformed dimension {dim!r}: expected a whole number in {_VALID_DIMENSIONS}"
        )


def read_pacing_inputs(
    spark: SparkSession,
    data_dir: DataDir,
    config: str | None = None,
    span: tuple[Tick, Tick] | None = None,
) -> PacingInputs:
    """Read the delivery plan, consumption and buckets (from ``config``, else the config table).

    If ``span`` gives a first and last tick, only the days in that range are read. A malformed
    config fails here, before anything is written.
    """
    if config is None:
        buckets = read_buckets(read_table(spark, data_dir, "bucket_config"))
    else:
        buckets = parse_bucket_config(config)
    if not span:
        plan = read_table(spark, data_dir, "delivery_plan")
        return PacingInputs(plan, read_table(spark, data_dir, "consumption"), buckets)
    first_tick, last_tick = span
    plan = read_span(
        spark, data_dir, "delivery_plan", first_tick.plan_day, last_tick.plan_day
    )
    consumption = read_span(
        spark, data_dir, "consumption", first_tick.source_day, last_tick.source_day
    )
    return PacingInputs(plan, consumption, buckets)


def checked_pacing_inputs(
    spark: SparkSession,
    data_dir: DataDir,
    controller: Controller,
    *further: str,
    config: str | None = None,
    span: tuple[Tick, Tick] | None = None,
) -> PacingInputs:
    """Validate and read a controller's pacing inputs, using its own delivery plan.

    The schemas of any additional tables named in ``further`` are also validated.
    """
    data_dir = resolve_controller_inputs(data_dir, controller.name)
    check_schemas(spark, data_dir, "delivery_plan", "consumption", *further)
    return read_pacing_inputs(spark, data_dir, config, span)


def read_catalog_version(spark: SparkSession, data_dir: DataDir, ts: str) -> DataFrame:
    """Read the catalog version with timestamp ``ts``."""
    return read_span(spark, data_dir, "template_catalog", ts, ts)


def make_feedback_reader(
    spark: SparkSession, data_dir: DataDir, table_name: str = "feedback"
) -> FeedbackReader:
    return partial(read_span, spark, data_dir, table_name)


def read_unprocessed_feedback(
    spark: SparkSession, data_dir: DataDir, table_name: str, model_ts: str | None
) -> tuple[DataFrame, list[str]]:
    """Return the feedback after ``model_ts`` and its batch timestamps; empty without a snapshot."""
    batch_timestamps = (
        within(list_table_timestamps(spark, data_dir, table_name), after=model_ts)
        if model_ts
        else []
    )
    first_ts = min(batch_timestamps, default="")
    last_ts = max(batch_timestamps, default="")
    return read_span(spark, data_dir, table_name, first_ts, last_ts), batch_timestamps


def read_latest_models(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    before: str | None = None,
    through: str | None = None,
) -> tuple[str | None, DataFrame]:
    """Return the timestamp and models of the latest text-encoded snapshot within the bounds."""
    ts, snapshot = read_latest(
        spark, data_dir, "linucb_state", before=before, through=through
    )
    return ts, import_models(snapshot)


def read_model_history(spark: SparkSession, data_dir: DataDir) -> ModelHistory:
    """Replay updates for each catalog version after the latest snapshot, without saving them."""
    start_ts, initial_models = read_latest_models(spark, data_dir)
    catalog = filter_time_range(
        read_table(spark, data_dir, "template_catalog"), after=start_ts
    )
    batches = aggregate_batches(
        filter_time_range(read_table(spark, data_dir, "feedback"), after=start_ts)
    )
    versions = get_distinct_timestamps(catalog)
    runs = linucb_history(catalog, batches, initial_models, versions, start_ts)
    return ModelHistory(start_ts, initial_models, versions, runs, batches)
