"""Jobs that monitor the live click models and promote them to serving.

Neither job modifies an existing model table. If the state folder has none, it is created first.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.functions.clock import DEFAULT_CLOCK
from pacewright.operators import evaluation, model_checks
from pacewright.operators.arms import POOLED_ID
from pacewright.operators.frames import aggregate
from pacewright.operators.policy_value import compare_snapshots
from pacewright.plans.inputs import (
    MODEL_TICK,
    WIDE_DIM,
    check_dimension,
    read_unprocessed_feedback,
)
from pacewright.plans.models import linucb_backfill, linucb_wide_update
from pacewright.plans.registry import job
from pacewright.session import run_together
from pacewright.sources.folders import Folder, materialize_with_metrics
from pacewright.sources.partitioned import SnapshotTable
from pacewright.sources.published import publish
from pacewright.sources.tables import DataDir, check_schemas, read_table
from pacewright.state.store import StateStore
from pacewright.state.view import StateView

# New models are not promoted if they regress by more than this many standard errors.
REGRESSION_Z_THRESHOLD = 1.96

# Aggregate expressions that summarize each detailed report per snapshot.
_SUMMARY_EXPRS = {
    "audit": [
        "count(*) AS n_models",
        "count_if(untrained) AS n_untrained",
        "count_if(NOT (inverse_ok AND theta_ok AND positive_definite)) AS n_faulty",
    ],
    "drift": [
        *(
            f"count_if(status = '{status}') AS n_{status}"
            for status in ("added", "dropped", "restarted")
        ),
        "max(theta_shift) AS max_theta_shift",
    ],
    "calibration": [
        "sum(n_rows) AS n_judged",
        "sum(n_rows * abs(mean_predicted - click_rate)) / sum(n_rows) AS calibration_error",
    ],
    "policies": [
        f"sum({column}) FILTER (WHERE policy = 'mild') AS {column}"
        for column in ("n_matched", "n_matched_clicks")
    ],
}


@job
def model_monitoring(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Report model validity, drift and performance for every live snapshot.

    Each snapshot is evaluated on the feedback batches that arrived while it was the latest. The
    detailed audit, drift, calibration and policy reports are written under ``model_reports``,
    partitioned by snapshot.
    """
    check_schemas(
        spark, data_dir, "template_catalog", "feedback", "linucb_state", tracking=True
    )
    store = StateStore(spark, data_dir, state_dir)

    def backfill() -> None:
        store.models()
        linucb_backfill(spark, data_dir, state_dir=store.folder.path)

    store.ensure_live("linucb_state", backfill)
    return monitor_models(store.view(), store.folder / "model_reports")


@job
def model_promotion(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = MODEL_TICK,
    dim: int = WIDE_DIM,
    state_dir: str | None = None,
) -> DataFrame:
    """Publish the tick's wide models unless later feedback shows a significant regression.

    They are compared with the previous snapshot on the randomized feedback log, and the selected
    snapshot becomes the next release of ``served_models``. A tick is rejected if it is missing
    from the model table, or if its predecessor has expired, since it would otherwise be published
    without a comparison.
    """
    DEFAULT_CLOCK.tick(tick)
    check_dimension(dim)
    check_schemas(spark, data_dir, "template_catalog", "wide_feedback", tracking=True)
    store = StateStore(spark, data_dir, state_dir)
    options = {"tick": tick, "dim": dim, "state_dir": store.folder.path}
    store.ensure_live(
        "wide_state", partial(linucb_wide_update, spark, data_dir, **options)
    )
    return promote_models(store.view(dim), tick, store.folder / "served_models")


def monitor_models(state: StateView, reports_folder: Folder) -> DataFrame:
    """Overwrite the four reports for every snapshot and return a summary of the stored results.

    Each report is a single query over all snapshots, to avoid scanning the feedback log once per
    snapshot.
    """
    spark, data_dir = state.spark, state.data_dir
    timestamps = state.stamps("linucb_state")
    history = state.history("linucb_state")
    feedback, batches = read_unprocessed_feedback(
        spark, data_dir, "feedback", min(timestamps, default=None)
    )
    batch_to_snapshot = evaluation.map_batches_to_snapshots(batches, timestamps)
    catalog = read_table(spark, data_dir, "template_catalog")
    report_builders = {
        "audit": partial(model_checks.audit_models, history),
        "drift": partial(model_checks.model_drift, history, timestamps),
        "calibration": partial(
            evaluation.calibration, feedback, history, batch_to_snapshot
        ),
        "policies": partial(
            evaluation.replay_policies, feedback, catalog, history, batch_to_snapshot
        ),
    }

    def write_and_summarize(name: str) -> DataFrame:
        report = report_builders[name]().withColumnRenamed("model_ts", "ts")
        table = SnapshotTable(
            reports_folder / name, ", ".join(map(" ".join, report.dtypes))
        )
        table.replace(report, covering=timestamps)
        return aggregate(table.read(timestamps), ["ts"], *_SUMMARY_EXPRS[name])

    summaries = run_together(
        spark, *(partial(write_and_summarize, name) for name in report_builders)
    )
    joined = reduce(lambda left, right: left.join(right, "ts", "left"), summaries)
    return joined.fillna(0, [name for name in joined.columns if name.startswith("n_")])


def promote_models(state: StateView, tick: str, serving_folder: Folder) -> DataFrame:
    """Compare the tick's stored snapshot with the previous one and publish the selected one."""
    spark, data_dir = state.spark, state.data_dir
    candidate, (baseline_ts, baseline) = run_together(
        spark,
        lambda: state.models_of("wide_state", tick),
        lambda: state.in_force("wide_state", before=tick),
    )
    feedback, batches = read_unprocessed_feedback(
        spark, data_dir, "wide_feedback", tick if baseline_ts else None
    )
    catalog = read_table(spark, data_dir, "template_catalog")
    comparison, metrics = materialize_with_metrics(
        compare_snapshots(
            feedback, batches, catalog, baseline, candidate, dim=state.dim
        ),
        f"bool_or(campaign = '{POOLED_ID}' AND gain < -{REGRESSION_Z_THRESHOLD}D * gain_se) AS held_back",
    )
    selected_ts, selected_models = (
        (baseline_ts, baseline) if metrics["held_back"] else (tick, candidate)
    )
    publish(selected_models, serving_folder)
    return comparison.withColumn("published_ts", F.lit(selected_ts))
