"""Off-policy evaluation of exploration policies and model snapshots on a randomised log.

The importance weight ``w`` is the inverse of the logged ``propensity`` if the policy selects the
logged arm, and 0 otherwise. With the model's prediction ``m`` as a control variate,
``m + w * (r - m)`` is the doubly robust estimate of the policy's click rate (Dudik, Langford and
Li, ICML 2011).

Finding a policy's selection requires scoring a message against every arm of its campaign. Messages
are cogrouped with their arm menu in bounded shards and scored with a matrix product. Scores are
never shuffled, and the query plan is the same for any number of features.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pacewright.functions import packed
from pacewright.operators.arms import POOLED_ID, explode_arms
from pacewright.operators.evaluation import POLICIES
from pacewright.operators.feedback import DIM, parse_valid_contexts
from pacewright.operators.frames import aggregate, in_predicate
from pacewright.operators.linucb import attach_pooled_theta
from pacewright.operators.scoring import ALPHA
from pacewright.operators.skew import KeySharder, shard_rows
from pacewright.operators.timeline import (
    align_timestamps,
    get_distinct_timestamps,
    last_before,
)

_MENU_KEY = ["version", "job_id"]
_OUTCOME_SCHEMA = (
    "job_id bigint, r double, arm array<int>, w array<double>, m array<double>"
)
_EXPLODE_CAMPAIGNS = f"explode(array(string(job_id), '{POOLED_ID}')) AS campaign"

# Shards use the configured row count up to this many features and shrink proportionally above it.
_TYPICAL_WIDTH = 16
_NUMBERS_AT_ONCE = 2**22


def estimate_policy_values(
    feedback: DataFrame,
    batch_timestamps: Sequence[str],
    catalog: DataFrame,
    models: DataFrame,
    policies: Mapping[str, float] = POLICIES,
    dim: int = DIM,
) -> DataFrame:
    """Estimate the click rate under each exploration weight, per campaign and overall.

    ``ips`` is the inverse propensity score, ``snips`` its self-normalised form, and ``dr`` the
    doubly robust estimate, with standard error ``dr_se``. ``batch_timestamps`` lists the ``ts``
    values in ``feedback``.
    """
    policy_names = ", ".join(f"'{name}'" for name in policies)
    outcomes = (
        compute_policy_outcomes(
            feedback, batch_timestamps, catalog, [models], list(policies.values()), dim
        )
        .selectExpr("*", f"posexplode(array({policy_names})) AS (n, policy)")
        .selectExpr(
            "policy",
            _EXPLODE_CAMPAIGNS,
            "r",
            "w[n] AS w",
            f"{_doubly_robust_expr('n')} AS d",
        )
    )
    return aggregate(
        outcomes,
        ["policy", "campaign"],
        "count(*) AS n_rows",
        "avg(w * r) AS ips",
        "try_divide(sum(w * r), sum(w)) AS snips",
        "avg(d) AS dr",
        f"{_standard_error_expr('d')} AS dr_se",
        "try_divide(pow(sum(w), 2), sum(w * w)) AS effective_rows",
    )


def compare_snapshots(
    feedback: DataFrame,
    batch_timestamps: Sequence[str],
    catalog: DataFrame,
    old_models: DataFrame,
    new_models: DataFrame,
    alpha: float = ALPHA,
    dim: int = DIM,
) -> DataFrame:
    """Estimate the click rate gain of the new models over the old, per campaign and overall.

    Both are evaluated on the same messages, and the standard error comes from paired differences.
    It is far smaller than that of either estimate, since most noise cancels where both snapshots
    select the same arm.
    """
    outcomes = compute_policy_outcomes(
        feedback, batch_timestamps, catalog, [old_models, new_models], [alpha], dim
    ).selectExpr(
        _EXPLODE_CAMPAIGNS,
        "arm[0] != arm[1] AS changed",
        f"{_doubly_robust_expr(0)} AS old",
        f"{_doubly_robust_expr(1)} AS new",
    )
    return aggregate(
        outcomes,
        ["campaign"],
        "count(*) AS n_rows",
        "count_if(changed) AS n_changed",
        "avg(old) AS old_dr",
        "avg(new) AS new_dr",
        "avg(new - old) AS gain",
        f"{_standard_error_expr('new - old')} AS gain_se",
    )


def compute_policy_outcomes(
    feedback: DataFrame,
    batch_timestamps: Sequence[str],
    catalog: DataFrame,
    snapshots: Sequence[DataFrame],
    alphas: Sequence[float],
    dim: int = DIM,
) -> DataFrame:
    """Return one row per valid message, with ``arm``, ``w`` and ``m`` for each snapshot and alpha.

    The eligible arms are the campaign's arms in the latest catalog version before the message's
    batch. ``arm`` is the index of the selected arm among their sorted ids, and ties go to the
    smallest id. Messages are dropped unless they have a valid feature, a propensity in (0, 1] and
    at least one eligible arm.
    """
    versions = get_distinct_timestamps(catalog)
    active_versions = filter(
        None, (last_before(versions, ts) for ts in batch_timestamps)
    )
    catalog_arms = explode_arms(
        catalog.filter(in_predicate("ts", active_versions)), "ts", "job_id"
    ).distinct()
    menus = (
        _build_menu(catalog_arms, models, index, dim)
        for index, models in enumerate(snapshots)
    )

    randomised = feedback.filter("propensity > 0 AND propensity <= 1")
    log = align_timestamps(
        randomised, batch_timestamps, last_before, versions, "version"
    ).dropna(subset=_MENU_KEY)
    sharder = KeySharder(
        log, _MENU_KEY, shard_rows(log) * _TYPICAL_WIDTH // max(dim, _TYPICAL_WIDTH)
    )
    messages = parse_valid_contexts(sharder.deal(log), dim)
    return (
        messages.select(*sharder.keys, "template_id", "propensity", "x", "r")
        .groupBy(*sharder.keys)
        .cogroup(
            sharder.replicate(reduce(DataFrame.unionByName, menus)).groupBy(
                *sharder.keys
            )
        )
        .applyInArrow(_make_outcome_fn(len(snapshots), alphas, dim), _OUTCOME_SCHEMA)
    )


def _doubly_robust_expr(index: int | str) -> str:
    return f"(m[{index}] + w[{index}] * (r - m[{index}]))"


def _standard_error_expr(value_expr: str) -> str:
    return f"stddev_samp({value_expr}) / sqrt(count(*))"


def _build_menu(
    catalog_arms: DataFrame, models: DataFrame, snapshot_index: int, dim: int
) -> DataFrame:
    """Return each catalog arm's ``theta`` and ``inverse``; a null inverse means the identity."""
    trained = models.filter(f"param_a != {packed.identity(dim)}").drop("ts")
    return attach_pooled_theta(
        catalog_arms.join(trained, "template_id", "left"), models
    ).selectExpr(
        "ts AS version",
        "job_id",
        f"{snapshot_index} AS snapshot",
        "template_id",
        "param_ani AS inverse",
        f"coalesce(param_theta, pooled_theta, {packed.zeros(dim)}) AS theta",
    )


def _make_outcome_fn(
    n_snapshots: int, alphas: Sequence[float], dim: int
) -> Callable[..., pa.Table]:
    # Task code is nested so that it is pickled by value: executors need NumPy but not this package.
    n_policies = n_snapshots * len(alphas)
    max_block_elements = _NUMBERS_AT_ONCE

    def to_matrix(column: pa.ChunkedArray, n_cols: int) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(-1, n_cols)

    def select_arms(x: np.ndarray, arms: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each message's best arm and its predicted mean for every exploration weight."""
        inverses = np.tile(np.eye(dim).ravel(), (len(arms), 1))
        inverses[arms["inverse"].is_valid().to_numpy()] = to_matrix(
            arms["inverse"], dim * dim
        )
        models = np.hstack([to_matrix(arms["theta"], dim), inverses])
        # Deduplicate identical models, keeping the first, so that rounding cannot break their tie.
        first_arm_by_model = {
            model.tobytes(): arm for arm, model in reversed(list(enumerate(models)))
        }
        distinct_arms = np.array(sorted(first_arm_by_model.values()))
        factors = models[distinct_arms].reshape(-1, dim).T
        selections, means = [], []
        for block in np.array_split(
            x, len(x) * factors.shape[1] // max_block_elements + 1
        ):
            products = (block @ factors).reshape(
                len(block), len(distinct_arms), dim + 1
            )
            variance = np.einsum("naj,nj->na", products[:, :, 1:], block)
            mean, width = products[:, :, 0], np.sqrt(np.maximum(variance, 0))
            best_indices = np.stack(
                [(mean + alpha * width).argmax(axis=1) for alpha in alphas], axis=1
            )
            selections.append(distinct_arms[best_indices])
            means.append(np.take_along_axis(mean, best_indices, axis=1))
        return np.vstack(selections), np.vstack(means)

    def to_list_array(values: np.ndarray) -> pa.Array:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * n_policies
        return pa.ListArray.from_arrays(offsets, values.ravel())

    def compute_outcomes(messages: pa.Table, menu: pa.Table) -> pa.Table:
        if not len(messages) or not len(menu):
            messages, selections, w, m = messages[:0], *np.empty((3, 0, n_policies))
        else:
            menu = menu.sort_by(
                [("snapshot", "ascending"), ("template_id", "ascending")]
            )
            x = to_matrix(messages["x"], dim)
            n_arms = len(menu) // n_snapshots
            results = [
                select_arms(x, menu.slice(start, n_arms))
                for start in range(0, len(menu), n_arms)
            ]
            selections, m = (np.hstack(parts) for parts in zip(*results, strict=True))
            arm_ids = menu["template_id"][:n_arms].combine_chunks()
            logged_arms = (
                pc.index_in(messages["template_id"], arm_ids).fill_null(-1).to_numpy()
            )
            w = (selections == logged_arms[:, None]) / messages[
                "propensity"
            ].to_numpy()[:, None]
        list_columns = map(to_list_array, (selections.astype(np.int32), w, m))
        column_names = ["job_id", "r", "arm", "w", "m"]
        return pa.table(
            [messages["job_id"], messages["r"], *list_columns], column_names
        )

    return compute_outcomes
