"""Offline evaluation of click models and exploration policies on held-out feedback."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from pacewright.functions.matrices import dot, quadratic_form, vector_columns
from pacewright.operators.arms import IS_ARM, IS_POOLED
from pacewright.operators.feedback import (
    IS_CLICKED,
    DIM,
    BatchSums,
    unpack_sums,
    context,
    parse_valid_features,
)
from pacewright.operators.frames import (
    aggregate,
    agg_exprs,
    create_local_df,
    in_predicate,
)
from pacewright.operators.linucb import attach_pooled_theta, is_untrained, pooled_theta
from pacewright.operators.scoring import (
    ALPHA,
    build_arm_menus,
    confidence_width_expr,
    expected_rate_expr,
)
from pacewright.operators.skew import Lookup, KeySharder, spread
from pacewright.operators.timeline import (
    align_timestamps,
    get_distinct_timestamps,
    last_before,
)
from pacewright.session import run_together
from pacewright.sources.folders import materialize

POLICIES = {"greedy": 0.0, "mild": ALPHA, "bold": 1.0}

_CAMPAIGN_KEY = ["menu", "job_id"]
_HAS_CAMPAIGN_KEY = "menu IS NOT NULL AND job_id IS NOT NULL"


def squared_error_expr(theta: Sequence[str], prefix: str = "") -> str:
    """Build SQL for the sum of ``(r - theta.x)^2`` from sufficient statistics, as ``r^2 = r``."""
    b = vector_columns(f"{prefix}b", len(theta))
    return f"({b[0]} - 2 * {dot(theta, b)} + {quadratic_form(f'{prefix}a', theta)})"


def compute_next_batch_error(
    batches: BatchSums,
    history: DataFrame,
    snapshot_timestamps: Sequence[str],
    dim: int = DIM,
) -> DataFrame:
    """Compute each batch's MSE under the per-arm and pooled models of the preceding snapshot."""
    sums = unpack_sums(batches.sums, dim)
    aligned = align_timestamps(
        sums, batches.stamps, last_before, snapshot_timestamps, "model_ts"
    )
    models = history.selectExpr("ts AS model_ts", "template_id", "param_theta")
    joined = aligned.filter("model_ts IS NOT NULL").join(
        models, ["model_ts", "template_id"], "left"
    )
    pooled_coefs = pooled_theta(dim)
    arm_coefs = [f"coalesce(param_theta[{i}], {pooled_coefs[i]})" for i in range(dim)]
    return aggregate(
        attach_pooled_theta(joined, models, ["model_ts"]),
        ["ts", "model_ts"],
        "bigint(sum(a00)) AS n_rows",
        "sum(b0) / sum(a00) AS click_rate",
        f"sum({squared_error_expr(arm_coefs)}) / sum(a00) AS arm_mse",
        f"sum({squared_error_expr(pooled_coefs)}) / sum(a00) AS pooled_mse",
    )


def with_prediction(
    messages: DataFrame, models: DataFrame, dim: int = DIM, on: Sequence[str] = ()
) -> DataFrame:
    """Return messages with valid features, adding the unclipped ``prediction`` and ``model_kind``.

    An arm without a model falls back to the pooled model. ``models`` is either a single snapshot or
    several snapshots identified by the join keys in ``on``.
    """
    arm_models = models.filter(IS_ARM).selectExpr(
        *on, "template_id", *(f"param_theta[{i}] AS theta{i}" for i in range(dim))
    )
    # Parse features after the join, which may scan the log more than once.
    joined = parse_valid_features(
        Lookup(arm_models).attach(messages, [*on, "template_id"]), dim
    )
    theta = [
        f"coalesce(theta{i}, {pooled_coef})"
        for i, pooled_coef in enumerate(pooled_theta(dim))
    ]
    return attach_pooled_theta(joined, models, on).selectExpr(
        *parse_valid_features(messages, dim).columns,
        "if(theta0 IS NULL, 'pooled', 'arm') AS model_kind",
        f"{dot(theta, context(dim))} AS prediction",
    )


def map_batches_to_snapshots(
    batch_timestamps: Sequence[str], snapshot_timestamps: Sequence[str]
) -> dict[str, str]:
    """Map each feedback batch to the latest snapshot not yet trained on it, if there is one."""
    return {
        ts: model_ts
        for ts in batch_timestamps
        if (model_ts := last_before(snapshot_timestamps, ts))
    }


def calibration(
    feedback: DataFrame,
    history: DataFrame,
    judged: Mapping[str, str],
    bands: int = 20,
    dim: int = DIM,
) -> DataFrame:
    """Compare predicted and observed click rates per ``model_ts``, model kind and probability bin.

    ``judged`` maps each batch to the snapshot of ``history`` that is evaluated on it. All batches
    are processed in a single query.
    """
    batch_snapshots = create_local_df(
        feedback.sparkSession, judged.items(), "ts string, model_ts string"
    )
    messages = feedback.filter(in_predicate("ts", judged)).join(batch_snapshots, "ts")
    models = history.filter(in_predicate("ts", judged.values())).withColumnRenamed(
        "ts", "model_ts"
    )
    predictions = with_prediction(
        messages,
        models.filter(f"{IS_POOLED} OR NOT {is_untrained(dim)}"),
        dim,
        ["model_ts"],
    ).selectExpr("*", "least(greatest(prediction, 0D), 1D) AS p")
    return aggregate(
        predictions.selectExpr(
            "*", f"least(int(floor({bands} * p)), {bands - 1}) AS band"
        ),
        ["model_ts", "model_kind", "band"],
        "count(*) AS n_rows",
        f"count_if({IS_CLICKED}) AS n_clicks",
        "avg(p) AS mean_predicted",
    ).selectExpr("*", "n_clicks / n_rows AS click_rate")


def replay_policies(
    feedback: DataFrame,
    catalog: DataFrame,
    history: DataFrame,
    judged: Mapping[str, str],
    policies: Mapping[str, float] = POLICIES,
    dim: int = DIM,
) -> DataFrame:
    """Count matches with the logged arm, and their clicks, per ``model_ts``, policy and campaign.

    A message's candidates (its menu) are its campaign's arms in the catalog version preceding its
    batch. A policy selects the logged arm unless another candidate outranks it, so each policy is
    an existence check that short-circuits on the first such candidate. Messages are never exploded
    by their candidates. For ``judged``, see :func:`calibration`.

    Menus grow with the number of campaigns, so they are not broadcast. Each message is shuffled and
    sorted once, by menu, campaign and shard. Every join uses exactly those keys and preserves the
    partitioning, and policies are unpivoted to rows only after the messages are aggregated.
    """
    spark = feedback.sparkSession
    messages, menus, snapshots = _build_messages_and_menus(
        feedback, catalog, history, judged, dim
    )
    # Count the log once to size both the shards and the partitions.
    candidates, message_counts = run_together(
        spark,
        lambda: materialize(menus),
        lambda: materialize(aggregate(messages, _CAMPAIGN_KEY, "count(*) AS n")),
    )
    sharder = KeySharder(message_counts, _CAMPAIGN_KEY, size="sum(n)")
    join_input_counts = message_counts.select("n").unionByName(
        candidates.selectExpr("1L AS n")
    )
    n_rows = join_input_counts.selectExpr("coalesce(sum(n), 0)").first()[0]
    # Spark would infer these null filters for only some joins, which would prevent shuffle reuse.
    valid_candidates = candidates.filter(
        f"{_HAS_CAMPAIGN_KEY} AND template_id IS NOT NULL"
    )
    arms = spread(sharder.replicate(valid_candidates), sharder.keys, n_rows).hint(
        "merge"
    )
    sharded_messages = sharder.deal(
        parse_valid_features(messages.filter(_HAS_CAMPAIGN_KEY), dim)
    ).selectExpr(
        *sharder.keys, "template_id", *context(dim)[1:], f"{IS_CLICKED} AS clicked"
    )
    matches = _with_policy_matches(
        spread(sharded_messages, sharder.keys, n_rows),
        arms,
        sharder.keys,
        policies.values(),
        dim,
    )
    match_counts = aggregate(
        matches,
        _CAMPAIGN_KEY,
        "count(*) AS n_rows",
        *(f"count_if(picked{i}) AS matched{i}" for i in range(len(policies))),
        *(
            f"count_if(picked{i} AND clicked) AS clicks{i}"
            for i in range(len(policies))
        ),
    )
    stack_args = ", ".join(
        f"'{name}', matched{i}, clicks{i}" for i, name in enumerate(policies)
    )
    unpivot_expr = (
        f"stack({len(policies)}, {stack_args}) AS (policy, n_matched, n_matched_clicks)"
    )
    eligible_counts = match_counts.join(
        candidates.select(*_CAMPAIGN_KEY).distinct(), _CAMPAIGN_KEY, "left_semi"
    )
    return aggregate(
        eligible_counts.join(snapshots, "menu").selectExpr("*", unpivot_expr),
        ["model_ts", "policy", "job_id"],
        *agg_exprs("sum", ["n_rows", "n_matched", "n_matched_clicks"]),
    ).selectExpr("*", "try_divide(n_matched_clicks, n_matched) AS matched_rate")


def _with_policy_matches(
    messages: DataFrame,
    arms: DataFrame,
    keys: Sequence[str],
    alphas: Iterable[float],
    dim: int,
) -> DataFrame:
    """Add ``picked0``, ``picked1``, ... flags for whether each alpha selects the logged arm."""
    mean = expected_rate_expr(dim)
    width = confidence_width_expr(dim)
    join_condition = " AND ".join(f"arm.{key} = logged.{key}" for key in keys)
    # A logged arm that is not a candidate has no score, so the first candidate outranks it.
    match_exprs = (f"""mean IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM {{arms}} arm
                WHERE {join_condition}
                  AND (mean IS NULL
                       OR sign(({mean} + {alpha!r}D * {width}) - (mean + {alpha!r}D * width))
                          >= if(arm.template_id < logged.template_id, 0, 1))
            ) AS picked{i}""" for i, alpha in enumerate(map(float, alphas)))
    # An equality predicate would make template_id a join key and add two more shuffles.
    return messages.sparkSession.sql(
        f"""
        SELECT *, {", ".join(match_exprs)}
        FROM (
            SELECT logged.*, {mean} AS mean, {width} AS width
            FROM {{messages}} logged LEFT JOIN {{arms}} arm
              ON {join_condition}
             AND arm.template_id <= logged.template_id AND arm.template_id >= logged.template_id
        ) logged
        """,
        messages=messages,
        arms=arms,
    )


def _build_messages_and_menus(
    feedback: DataFrame,
    catalog: DataFrame,
    history: DataFrame,
    judged: Mapping[str, str],
    dim: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return messages tagged with their ``menu`` ID, the menus, and each menu's model snapshot."""
    spark = feedback.sparkSession
    catalog_versions = get_distinct_timestamps(catalog)
    versions_by_batch = {
        ts: (last_before(catalog_versions, ts), model_ts)
        for ts, model_ts in judged.items()
    }
    version_pairs = list(dict.fromkeys(versions_by_batch.values()))
    batch_menus = create_local_df(
        spark,
        ((ts, version_pairs.index(pair)) for ts, pair in versions_by_batch.items()),
        "ts string, menu int",
    )
    snapshots = create_local_df(
        spark, enumerate(ts for _, ts in version_pairs), "menu int, model_ts string"
    )
    messages = feedback.filter(in_predicate("ts", judged)).join(batch_menus, "ts")
    return messages, build_arm_menus(catalog, history, version_pairs, dim), snapshots
