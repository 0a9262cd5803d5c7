"""Health checks for stored click models and consistency checks between catalog and feedback."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from pacewright.functions import linalg
from pacewright.functions.matrices import dot, unpack_vector
from pacewright.operators.arms import listed_arms
from pacewright.operators.feedback import IS_CLICKED, DIM, parse_valid_features
from pacewright.operators.frames import aggregate, create_local_df
from pacewright.operators.linucb import is_untrained
from pacewright.operators.timeline import (
    align_timestamps,
    get_distinct_timestamps,
    first_at_or_after,
)
from pacewright.sources.folders import materialize_with_metrics


def audit_models(
    models: DataFrame, tolerance: float = 1e-6, dim: int = DIM
) -> DataFrame:
    """Validate each model's inverse and coefficients against its sums and report A's conditioning."""
    inverse = unpack_vector("inverse", dim * dim)
    b = unpack_vector("param_b", dim)
    theta = [dot(inverse[i * dim : (i + 1) * dim], b) for i in range(dim)]

    def is_close(column: str, expected: Sequence[str]) -> str:
        checks = (
            f"abs({column}[{n}] - {e}) <= {tolerance!r}D"
            for n, e in enumerate(expected)
        )
        return f"({' AND '.join(checks)}) IS TRUE"

    abs_eigenvalues = "transform(spectrum, value -> abs(value))"
    diagnostics_df = models.withColumns(
        {
            "inverse": linalg.inverse("param_a"),
            "spectrum": linalg.eigenvalues("param_a"),
        }
    )
    return diagnostics_df.selectExpr(
        "ts",
        "template_id",
        "param_a[0] - 1 AS impressions",
        f"{is_untrained(dim)} AS untrained",
        f"{is_close('param_ani', inverse)} AS inverse_ok",
        f"{is_close('param_theta', theta)} AS theta_ok",
        "array_min(spectrum) > 0 AS positive_definite",
        f"""coalesce(try_divide(array_max({abs_eigenvalues}), array_min({abs_eigenvalues})),
                     double('Infinity')) AS condition_number""",
    )


def model_drift(
    models: DataFrame, snapshots: Sequence[str], dim: int = DIM
) -> DataFrame:
    """Report how each model changed between consecutive pairs of the given snapshots."""
    snapshot_pairs_df = create_local_df(
        models.sparkSession, pairwise(snapshots), "previous_ts string, ts string"
    )

    def select_snapshots(ts_col: str, alias: str) -> DataFrame:
        return models.selectExpr(
            f"ts AS {ts_col}",
            "template_id",
            f"param_a[0] AS {alias}_seen",
            f"param_theta AS {alias}",
        ).join(snapshot_pairs_df, ts_col)

    joined_df = select_snapshots("ts", "newer").join(
        select_snapshots("previous_ts", "older"),
        ["ts", "template_id", "previous_ts"],
        "full",
    )
    deltas = [f"(newer[{i}] - older[{i}])" for i in range(dim)]
    return joined_df.selectExpr(
        "ts",
        "template_id",
        "previous_ts",
        """CASE WHEN older IS NULL THEN 'added'
                WHEN newer IS NULL THEN 'dropped'
                WHEN newer_seen < older_seen THEN 'restarted'
                ELSE 'kept'
           END AS status""",
        "newer_seen - older_seen AS new_impressions",
        f"sqrt({dot(deltas, deltas)}) AS theta_shift",
    )


def find_arm_listing_periods(catalog: DataFrame, feedback: DataFrame) -> DataFrame:
    """Find each arm's ranges of consecutive catalog versions, with training feedback counts."""
    versions = get_distinct_timestamps(catalog)
    version_index_df = create_local_df(
        catalog.sparkSession, enumerate(versions), "run int, version string"
    )
    key_cols = ["version", "template_id"]
    counts_df = _count_by_version(parse_valid_features(feedback), versions)
    listings_df = (
        listed_arms(catalog)
        .toDF(*key_cols)
        .join(version_index_df, "version")
        .join(aggregate(counts_df, key_cols, "sum(n_rows) AS n_rows"), key_cols, "left")
        .selectExpr(
            "*",
            "run - row_number() OVER (PARTITION BY template_id ORDER BY run) AS spell",
        )
    )
    return aggregate(
        listings_df,
        ["template_id", "spell"],
        "min(version) AS first_ts",
        "max(version) AS last_ts",
        "count(*) AS n_versions",
        f"max(run) = {len(versions) - 1} AS still_listed",
        "coalesce(sum(n_rows), 0) AS n_impressions",
        "min(version) FILTER (WHERE n_rows > 0) AS first_trained_ts",
    ).drop("spell")


def find_unlisted_feedback(catalog: DataFrame, feedback: DataFrame) -> DataFrame:
    """Summarize, per template, the feedback assigned to catalog versions that do not list it."""
    counts_df = _count_by_version(
        feedback.filter("template_id IS NOT NULL"), get_distinct_timestamps(catalog)
    )
    listed_df = listed_arms(catalog).toDF("version", "template_id")
    unmatched_df = aggregate(
        counts_df.join(listed_df, ["version", "template_id"], "left_anti"),
        ["template_id"],
        "sum(n_rows) AS n_impressions",
        "sum(n_clicks) AS n_clicks",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
    version_counts_df = aggregate(
        listed_df, ["template_id"], "count(version) AS n_versions"
    )
    return unmatched_df.join(version_counts_df, "template_id", "left").selectExpr(
        "* EXCEPT (n_versions)", "n_versions IS NOT NULL AS ever_listed"
    )


def _count_by_version(feedback: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Count rows and clicks per batch and template, adding the ``version`` that applies the batch."""
    counts_df = aggregate(
        feedback,
        ["ts", "template_id"],
        "count(*) AS n_rows",
        f"count_if({IS_CLICKED}) AS n_clicks",
    )
    counts_df, metrics = materialize_with_metrics(
        counts_df, "collect_set(ts) AS batches"
    )
    return align_timestamps(
        counts_df, metrics["batches"], first_at_or_after, versions, "version"
    )
