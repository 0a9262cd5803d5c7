"""Incremental LinUCB training: one ridge click model per listed arm, plus a pooled model.

Each arm resumes from its model in the previous snapshot. If that model is missing or untrained, the
arm is initialized with the identity as A and the pooled coefficients as b, which shrinks it toward
the pooled model. When an arm is removed from the catalog, its model is dropped and its feedback
trains only the pooled model.

See Li, Chu, Langford and Schapire, "A Contextual-Bandit Approach to Personalized News Article
Recommendation" (WWW 2010).
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.functions import packed
from pacewright.functions.matrices import (
    identity,
    is_identity,
    matrix_columns,
    unpack_matrix,
    vector_columns,
)
from pacewright.operators.arms import (
    IS_ARM,
    IS_POOLED,
    POOLED_ID,
    list_model_keys,
    explode_arms,
)
from pacewright.operators.feedback import (
    DIM,
    BatchSums,
    sum_by_key,
    is_packed,
    sum_columns,
    with_pooled_sums,
)
from pacewright.operators.frames import (
    aggregate,
    create_local_df,
    in_predicate,
    with_columns_evaluated_once,
)
from pacewright.operators.models import (
    PARAM_COLUMNS,
    entry_columns,
    model_entry_exprs,
    pack_models,
    solve,
    solve_packed,
    with_coefficients,
)
from pacewright.operators.packed_history import compute_cumulative_sums
from pacewright.operators.timeline import (
    align_timestamps,
    first_at_or_after,
    last_at_or_before,
)
from pacewright.sources.folders import materialize

_ORIGIN = "if(trained IS NULL, 'new', if(trained, 'trained', 'untrained')) AS origin"


def is_untrained(dim: int = DIM) -> str:
    """Return a SQL predicate matching models with no feedback, whose A is still the identity."""
    return is_identity(unpack_matrix("param_a", dim), dim)


def attach_pooled_theta(
    df: DataFrame, models: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``pooled_theta`` from a single snapshot, or from the one matching ``join_keys``."""
    pooled_df = models.filter(IS_POOLED).selectExpr(
        *join_keys, "param_theta AS pooled_theta"
    )
    if not join_keys:
        return df.withColumn("pooled_theta", pooled_df.scalar())
    # Safe to broadcast: one row per snapshot.
    return df.join(F.broadcast(pooled_df), list(join_keys), "left")


def pooled_theta(dim: int = DIM) -> list[str]:
    """Return a SQL expression per ``pooled_theta`` entry, or zero if there is no pooled model."""
    return [f"coalesce(pooled_theta[{i}], 0D)" for i in range(dim)]


def warm_start(
    keys: DataFrame, previous: DataFrame, join_keys: Sequence[str] = (), dim: int = DIM
) -> DataFrame:
    """Add the prior's entry columns and its ``origin`` to each ``template_id``.

    ``previous`` holds either a single snapshot or several snapshots identified by ``join_keys``.
    """
    stored_df = previous.selectExpr(
        *join_keys, "template_id", *PARAM_COLUMNS, f"NOT {is_untrained(dim)} AS trained"
    )
    joined_df = attach_pooled_theta(
        keys.join(stored_df, [*join_keys, "template_id"], "left"), previous, join_keys
    )
    defaults = [*identity(dim), *identity(dim), *pooled_theta(dim), *pooled_theta(dim)]
    return joined_df.selectExpr(
        *keys.columns,
        _ORIGIN,
        *(
            f"if(trained, {stored_expr}, {default}) AS {name}"
            for (name, stored_expr), default in zip(
                model_entry_exprs(dim).items(), defaults, strict=True
            )
        ),
    )


def packed_warm_start(keys: DataFrame, previous: DataFrame, dim: int) -> DataFrame:
    """Warm-start high-dimensional models, with the prior's sums in ``param_a`` and ``param_b``."""
    identity_expr = packed.identity(dim)
    stored_df = previous.selectExpr(
        "template_id", "param_a", "param_b", f"param_a != {identity_expr} trained"
    )
    return attach_pooled_theta(
        keys.join(stored_df, "template_id", "left"), previous
    ).selectExpr(
        *keys.columns,
        _ORIGIN,
        f"if(trained, param_a, {identity_expr}) AS param_a",
        f"if(trained, param_b, coalesce(pooled_theta, {packed.zeros(dim)})) AS param_b",
    )


def linucb_step(
    catalog_version: DataFrame, sums: DataFrame, previous: DataFrame, dim: int = DIM
) -> DataFrame:
    """Update the models of one catalog version with per-arm feedback sums."""
    if is_packed(dim):
        return _packed_step(catalog_version, sums, previous, dim)
    priors_df = warm_start(list_model_keys(catalog_version), previous, dim=dim)
    updates_df = with_pooled_sums(sums, dim=dim).selectExpr(
        "template_id", *(f"{c} AS new_{c}" for c in sum_columns(dim))
    )
    totals_df = priors_df.join(updates_df, "template_id", "left").selectExpr(
        "template_id",
        *(f"{c} + coalesce(new_{c}, 0D) AS {c}" for c in sum_columns(dim)),
    )
    return pack_models(solve(totals_df, dim), ["template_id"], dim)


def linucb_history(
    catalog: DataFrame,
    batches: BatchSums,
    previous: DataFrame,
    versions: Sequence[str],
    feedback_ts: str | None = None,
    dim: int = DIM,
) -> DataFrame:
    """Compute the result of :func:`linucb_step` for successive catalog versions.

    Each batch is applied at the first version at or after its timestamp. ``feedback_ts`` is the
    feedback watermark of ``previous``. The pooled model does not depend on the arm models, so its
    history is computed first and supplies the priors for arms initialized at any version. This
    avoids looping over the versions.
    """
    watermarks = (
        last_at_or_before(batches.stamps, ts) or feedback_ts for ts in versions
    )
    runs_df = create_local_df(
        catalog.sparkSession,
        zip(count(1), versions, watermarks),
        "run int, version string, feedback_ts string",
    )
    if is_packed(dim):
        merge_steps = _merge_packed_steps
        compute_models = _compute_cumulative_packed_models
        sum_cols = ["terms"]
        stored_sum_exprs = [
            f"concat({packed.matrix_to_triangle('param_a', dim)}, param_b) AS terms"
        ]
    else:
        merge_steps = _merge_steps
        compute_models = _compute_cumulative_models
        sum_cols = sum_columns(dim)
        stored_sum_exprs = entry_columns(dim)
    updates_df = align_timestamps(
        batches.sums, batches.stamps, first_at_or_after, versions, "version"
    )
    updates_df = updates_df.join(runs_df, "version").select(
        "run", "template_id", *sum_cols
    )
    stored_df = previous.selectExpr(
        "0 AS run", "template_id", "true AS listed", *stored_sum_exprs
    )

    pooled_key = f"'{POOLED_ID}' AS template_id"
    pooled_steps_df = merge_steps(
        stored_df.filter(IS_POOLED),
        runs_df.selectExpr("run", pooled_key),
        updates_df.selectExpr("run", pooled_key, *sum_cols),
        dim,
    )
    pooled_df = materialize(
        compute_models(attach_pooled_theta(pooled_steps_df, previous), dim)
    )

    listings_df = explode_arms(catalog.filter(in_predicate("ts", versions)), "ts")
    listed_df = listings_df.join(runs_df, F.expr("ts = version")).select(
        "run", "template_id"
    )
    arm_steps_df = merge_steps(stored_df.filter(IS_ARM), listed_df, updates_df, dim)
    lagged_pooled_df = previous.selectExpr(
        "1 AS run", "template_id", "param_theta"
    ).unionByName(pooled_df.selectExpr("run + 1 AS run", "template_id", "param_theta"))
    arm_models_df = compute_models(
        attach_pooled_theta(arm_steps_df, lagged_pooled_df, ["run"]), dim
    )
    history_df = arm_models_df.unionByName(pooled_df).join(runs_df, "run")
    return history_df.selectExpr(
        "template_id", *PARAM_COLUMNS, "feedback_ts", "version AS ts"
    )


def _packed_step(
    catalog_version: DataFrame, sums: DataFrame, previous: DataFrame, dim: int
) -> DataFrame:
    priors_df = packed_warm_start(list_model_keys(catalog_version), previous, dim)
    joined_df = priors_df.join(with_pooled_sums(sums, dim=dim), "template_id", "left")
    totals_df = with_columns_evaluated_once(
        joined_df,
        f"{packed.add_arrays('param_a', packed.triangle_to_matrix('terms', dim))} AS a",
        f"{packed.add_arrays('param_b', f'slice(terms, -{dim}, {dim})')} AS b",
    )
    solved_df = solve_packed(
        totals_df.selectExpr("template_id", "a AS param_a", "b AS param_b")
    )
    return solved_df.select("template_id", *PARAM_COLUMNS)


def _merge_packed_steps(
    stored: DataFrame, listed: DataFrame, arrivals: DataFrame, dim: int
) -> DataFrame:
    join_keys = ["run", "template_id"]
    updates_df = listed.distinct().join(
        sum_by_key(arrivals, join_keys, dim).hint("merge"), join_keys, "left"
    )
    return updates_df.unionByName(stored.drop("listed"))


def _compute_cumulative_packed_models(steps: DataFrame, dim: int) -> DataFrame:
    return with_coefficients(compute_cumulative_sums(steps, dim))


def _merge_steps(
    stored: DataFrame, listed: DataFrame, arrivals: DataFrame, dim: int
) -> DataFrame:
    """Aggregate the updates per run and listed model. Run 0 holds the stored sums."""
    combined_df = stored.unionByName(
        listed.selectExpr("*", "true AS listed"), allowMissingColumns=True
    )
    return aggregate(
        combined_df.unionByName(arrivals, allowMissingColumns=True),
        ["run", "template_id"],
        "max(listed) AS listed",
        *(f"coalesce(sum({c}), 0D) AS new_{c}" for c in sum_columns(dim)),
    ).filter("listed")


def _compute_cumulative_models(steps: DataFrame, dim: int) -> DataFrame:
    """Compute each model's cumulative sums and solve it at every run.

    Each window partition holds at most one row per run. A accumulates over consecutive runs that
    list the model, starting from the identity unless those runs continue the stored model. b is
    reset to the pooled coefficients at every run where A is still the identity.
    """
    a_cols = matrix_columns("a", dim)
    b_cols = vector_columns("b", dim)
    listing_number = "row_number() OVER (PARTITION BY template_id ORDER BY run)"
    listing_window = "PARTITION BY template_id, runs_missed ORDER BY run"
    over_preceding = (
        f"OVER ({listing_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    cumulative_frame = "ROWS UNBOUNDED PRECEDING"
    over_since_reset = f"OVER (PARTITION BY template_id, runs_missed, starts ORDER BY run {cumulative_frame})"
    totals_df = (
        steps.selectExpr("*", f"run + 1 - {listing_number} AS runs_missed")
        .selectExpr(
            "*",
            *(
                f"if(runs_missed > 0, {identity_entry}, 0D) + coalesce(sum(new_{c}) {over_preceding}, 0D) AS {c}"
                for c, identity_entry in zip(a_cols, identity(dim), strict=True)
            ),
        )
        .selectExpr("*", f"{is_identity(a_cols, dim)} AS untrained")
        .selectExpr(
            "*",
            f"count_if(untrained) OVER ({listing_window} {cumulative_frame}) AS starts",
        )
        .selectExpr(
            "run",
            "template_id",
            *(f"{c} + new_{c} AS {c}" for c in a_cols),
            *(
                f"sum(if(untrained, {prior}, 0D) + new_{c}) {over_since_reset} AS {c}"
                for c, prior in zip(b_cols, pooled_theta(dim), strict=True)
            ),
        )
    )
    return pack_models(
        solve(totals_df.filter("run > 0"), dim), ["run", "template_id"], dim
    )
