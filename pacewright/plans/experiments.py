"""Jobs for offline evaluation of the click models and for training challenger models."""

from pyspark.sql import DataFrame, SparkSession

from pacewright.functions.clock import parse_timestamp
from pacewright.operators import evaluation, packed_ridge, ridge
from pacewright.operators.effects import fit_template_effects
from pacewright.operators.feedback import IS_CLICKED, arm_sums, aggregate_batches
from pacewright.operators.logistic import fit_logistic
from pacewright.operators.policy_value import estimate_policy_values
from pacewright.operators.timeline import filter_time_range
from pacewright.plans.inputs import (
    LAST_TRAINING_BATCH,
    LAST_WIDE_TRAINING_BATCH,
    WIDE_DIM,
    check_dimension,
    read_model_history,
    read_unprocessed_feedback,
)
from pacewright.plans.registry import job
from pacewright.session import small_arrow_batches
from pacewright.sources.folders import materialize, resolve_state_folder
from pacewright.sources.published import publish
from pacewright.sources.tables import DataDir, read_validated, read_latest, read_table
from pacewright.state.view import StateView


@job
def next_batch_error(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Evaluate the per-arm and pooled models on each feedback batch before training on it."""
    history = read_model_history(spark, data_dir)
    snapshot_timestamps = [ts for ts in (history.start_ts, *history.versions) if ts]
    return evaluation.compute_next_batch_error(
        history.batches, history.start.unionByName(history.runs), snapshot_timestamps
    )


@job
def click_calibration(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Compare the latest models' predicted click rates with the rates observed afterwards."""
    model_ts, models = StateView(spark, data_dir, state_dir).in_force("linucb_state")
    feedback, batch_timestamps = read_unprocessed_feedback(
        spark, data_dir, "feedback", model_ts
    )
    return evaluation.calibration(
        feedback, models, dict.fromkeys(batch_timestamps, model_ts)
    ).drop("model_ts")


@job
def policy_match(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Compare exploration weights by click rate on the logged sends each one matches in replay."""
    model_ts, models = StateView(spark, data_dir, state_dir).in_force("linucb_state")
    feedback, batch_timestamps = read_unprocessed_feedback(
        spark, data_dir, "feedback", model_ts
    )
    catalog = read_table(spark, data_dir, "template_catalog")
    replayed = evaluation.replay_policies(
        feedback, catalog, models, dict.fromkeys(batch_timestamps, model_ts)
    )
    return replayed.drop("model_ts")


@job
def policy_value(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    dim: int = WIDE_DIM,
    state_dir: str | None = None,
) -> DataFrame:
    """Estimate each exploration policy's click rate and its uncertainty from a randomized log."""
    check_dimension(dim)
    model_ts, models = StateView(spark, data_dir, state_dir, dim).in_force("wide_state")
    feedback, batch_timestamps = read_unprocessed_feedback(
        spark, data_dir, "wide_feedback", model_ts
    )
    catalog = read_table(spark, data_dir, "template_catalog")
    return estimate_policy_values(feedback, batch_timestamps, catalog, models, dim=dim)


@job
def ridge_search(
    spark: SparkSession, data_dir: DataDir, *, train_through: str = LAST_TRAINING_BATCH
) -> DataFrame:
    """Tune the ridge penalty that shrinks arm models toward the pooled model, by holdout error."""
    parse_timestamp(train_through)
    batches = aggregate_batches(read_table(spark, data_dir, "feedback"))
    return ridge.search_penalties(batches.sums, train_through)


@job
def linucb_discounted(
    spark: SparkSession, data_dir: DataDir, *, half_life_hours: float = 24.0
) -> DataFrame:
    """Retrain the click models with exponentially decayed feedback weights to track drift."""
    latest_ts, _ = read_latest(spark, data_dir, "feedback")
    sums = arm_sums(read_table(spark, data_dir, "feedback"), ["ts"])
    return ridge.discounted_models(sums, latest_ts, half_life_hours)


@job
def wide_ridge_search(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    train_through: str = LAST_WIDE_TRAINING_BATCH,
    dim: int = WIDE_DIM,
) -> DataFrame:
    """Tune the ridge penalty that shrinks wide arm models toward the pooled model.

    With more coefficients per arm, rarely sent templates overfit more easily. Each penalty is
    evaluated by its squared error on the batches after ``train_through``.
    """
    parse_timestamp(train_through)
    check_dimension(dim)
    sums = packed_ridge.compute_batch_sums(
        read_table(spark, data_dir, "wide_feedback"), dim
    )
    with small_arrow_batches(spark):
        return packed_ridge.search_penalties(materialize(sums), train_through, dim)


@job
def linucb_wide_discounted(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    half_life_hours: float = 24.0,
    dim: int = WIDE_DIM,
) -> DataFrame:
    """Retrain the wide models with exponential decay and return one row per coefficient ``i``."""
    check_dimension(dim)
    latest_ts, _ = read_latest(spark, data_dir, "wide_feedback")
    sums = packed_ridge.compute_batch_sums(
        read_table(spark, data_dir, "wide_feedback"), dim
    )
    models = packed_ridge.fit_discounted_models(sums, latest_ts, half_life_hours, dim)
    return models.selectExpr(
        "template_id", "weight", "posexplode(param_theta) AS (i, theta)"
    )


@job
def logistic_click_models(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit per-arm and pooled logistic click models, whose predictions are valid probabilities."""
    return fit_logistic(read_table(spark, data_dir, "feedback"))


@job
def template_effects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate main and sub template click effects separately, to score pairs never sent."""
    return fit_template_effects(read_table(spark, data_dir, "feedback"))


@job
def click_prediction(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    train_through: str = LAST_TRAINING_BATCH,
    state_dir: str | None = None,
) -> DataFrame:
    """Train and save a click predictor on earlier feedback, then score the later messages."""
    parse_timestamp(train_through)
    (feedback,) = read_validated(spark, data_dir, "feedback", tracking=True)
    predictor = ridge.train_click_predictor(
        filter_time_range(feedback, through=train_through)
    )
    saved_predictor = publish(
        predictor, resolve_state_folder(spark, state_dir) / "click_predictor"
    )
    return ridge.predict_clicks(
        filter_time_range(feedback, after=train_through), saved_predictor
    ).selectExpr("impression_id", "template_id", f"{IS_CLICKED} AS clicked", "p_click")
