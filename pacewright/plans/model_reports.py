"""Jobs that expose the intermediate stages of a model update and validate stored models.

When given the update jobs' ``state_dir``, jobs that read models use the ones stored there.
"""

from pyspark.sql import DataFrame, SparkSession

from pacewright.functions.matrices import matrix_columns, vector_columns
from pacewright.functions.vectors import format_vector
from pacewright.operators import model_checks
from pacewright.operators.arms import build_arm_inventory
from pacewright.operators.feedback import (
    DIM,
    arm_sums,
    compute_packed_terms,
    split_terms_exprs,
    sum_columns,
    compute_update_terms,
    parse_valid_features,
    with_pooled_sums,
)
from pacewright.operators.frames import in_predicate
from pacewright.operators.linucb import warm_start
from pacewright.operators.timeline import (
    align_timestamps,
    get_distinct_timestamps,
    last_before,
)
from pacewright.plans.inputs import WIDE_DIM, check_dimension
from pacewright.plans.registry import job
from pacewright.sources.tables import DataDir, read_table
from pacewright.state.view import StateView


@job
def catalog_arms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Expand every catalog version's template lists into its distinct arms and the pooled key."""
    return build_arm_inventory(read_table(spark, data_dir, "template_catalog"))


@job
def warm_start_priors(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Return the warm-start prior for each arm in every catalog version."""
    catalog = read_table(spark, data_dir, "template_catalog")
    state = StateView(spark, data_dir, state_dir)
    versions = get_distinct_timestamps(catalog)
    snapshot_timestamps = state.stamps("linucb_state")
    arms = build_arm_inventory(catalog).drop("n_jobs")
    arms = align_timestamps(
        arms, versions, last_before, snapshot_timestamps, "previous_ts"
    )
    previous_timestamps = filter(
        None, (last_before(snapshot_timestamps, ts) for ts in versions)
    )
    models = state.history("linucb_state").filter(
        in_predicate("ts", previous_timestamps)
    )
    return warm_start(
        arms, models.withColumnRenamed("ts", "previous_ts"), ["previous_ts"]
    ).select(
        "ts", "template_id", "origin", *sum_columns(), *vector_columns("theta", DIM)
    )


@job
def outer_products(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each logged message's update terms: the outer product ``xx'`` and reward vector."""
    messages = parse_valid_features(read_table(spark, data_dir, "feedback"))
    return compute_update_terms(messages, ["impression_id", "template_id"])


@job
def wide_outer_products(
    spark: SparkSession, data_dir: DataDir, *, dim: int = WIDE_DIM
) -> DataFrame:
    """Compute the upper triangle of ``xx'`` and the reward vector per wide message, as text."""
    check_dimension(dim)
    key_columns = ["impression_id", "template_id"]
    terms = compute_packed_terms(
        read_table(spark, data_dir, "wide_feedback"), key_columns, dim
    )
    return terms.selectExpr(*key_columns, *split_terms_exprs(dim)).selectExpr(
        *key_columns, *(f"{format_vector(column)} AS {column}" for column in "ab")
    )


@job
def arm_statistics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate feedback into per-arm and pooled sufficient statistics for each batch."""
    sums = with_pooled_sums(
        arm_sums(read_table(spark, data_dir, "feedback"), ["ts"]), ["ts"]
    )
    return sums.selectExpr(
        "ts",
        "template_id",
        "bigint(a00) AS n_impressions",
        "bigint(b0) AS n_clicks",
        *matrix_columns("a", DIM)[1:],
        *vector_columns("b", DIM)[1:],
    )


@job
def wide_arm_statistics(
    spark: SparkSession, data_dir: DataDir, *, dim: int = WIDE_DIM
) -> DataFrame:
    """Aggregate wide feedback into per-arm and pooled sufficient statistics for each batch.

    The output has one row per sum. ``term`` is ``a`` for the row-major upper triangle and ``b``
    for the reward vector.
    """
    check_dimension(dim)
    per_arm_sums = arm_sums(read_table(spark, data_dir, "wide_feedback"), ["ts"], dim)
    sums = with_pooled_sums(per_arm_sums, ["ts"], dim).selectExpr(
        "ts", "template_id", *split_terms_exprs(dim)
    )
    terms = sums.unpivot(["ts", "template_id"], ["a", "b"], "term", "totals")
    return terms.selectExpr(
        "ts", "template_id", "term", "posexplode(totals) AS (pos, total)"
    )


@job
def model_audit(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Check each stored model's conditioning, and that its inverse and theta match its sums."""
    return model_checks.audit_models(
        StateView(spark, data_dir, state_dir).history("linucb_state")
    )


@job
def model_drift(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Report models added, removed, reset or changed between snapshots, and their drift."""
    state = StateView(spark, data_dir, state_dir)
    return model_checks.model_drift(
        state.history("linucb_state"), state.stamps("linucb_state")
    )


@job
def arm_spells(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each arm's contiguous periods in the catalog, to expose cold starts and lost models."""
    return model_checks.find_arm_listing_periods(
        read_table(spark, data_dir, "template_catalog"),
        read_table(spark, data_dir, "feedback"),
    )


@job
def unlisted_feedback(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find feedback excluded from per-arm training because its arm is not in the catalog."""
    return model_checks.find_unlisted_feedback(
        read_table(spark, data_dir, "template_catalog"),
        read_table(spark, data_dir, "feedback"),
    )
