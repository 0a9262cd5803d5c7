"""High-dimensional versions of the :mod:`pacewright.operators.ridge` fits, using packed arrays.

The log is scanned once to compute sums per batch and arm. Time decay, shrinkage and test error are
all derived from those sums, using query plans that are the same for every dimension.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pacewright.functions import packed
from pacewright.operators.arms import IS_ARM, IS_POOLED, POOLED_ID
from pacewright.operators.feedback import (
    sum_by_key,
    parse_valid_contexts,
    with_pooled_sums,
)
from pacewright.operators.frames import aggregate, with_columns_evaluated_once
from pacewright.operators.linucb import attach_pooled_theta
from pacewright.operators.models import solve_packed
from pacewright.operators.packed_sums import sum_terms
from pacewright.operators.ridge import PENALTIES, decay_weight_expr, mark_best_penalty
from pacewright.session import small_arrow_batches
from pacewright.sources.folders import materialize


def compute_batch_sums(feedback: DataFrame, dim: int) -> DataFrame:
    """Aggregate raw feedback into ``terms`` per batch and arm, packed even for a small ``dim``."""
    return sum_terms(parse_valid_contexts(feedback, dim), ["ts", "template_id"], dim)


def fit_discounted_models(
    sums: DataFrame, now: str | None, half_life_hours: float, dim: int
) -> DataFrame:
    """Return ``weight`` and ``param_theta`` per arm and pooled, with batches decayed by age."""
    weighted = sums.selectExpr(
        "*", f"{decay_weight_expr(now, half_life_hours)} AS w"
    ).selectExpr("template_id", "transform(terms, term -> w * term) AS terms")
    fitted = _fit_ridge(_sum_terms_by_model(weighted, dim), "1", packed.zeros(dim), dim)
    return _materialize_with_small_batches(
        fitted.selectExpr("template_id", "terms[0] AS weight", "param_theta")
    )


def search_penalties(
    sums: DataFrame, train_through: str, dim: int, penalties: Sequence[int] = PENALTIES
) -> DataFrame:
    """Compute each penalty's MSE on later batches, shrinking arm models toward the pooled model.

    Messages whose arm is null or has no earlier feedback are predicted by the pooled model.
    """
    is_train = f"ts <= '{train_through}'"
    train_sums = _materialize_with_small_batches(
        _sum_terms_by_model(sums.filter(is_train), dim)
    )
    pooled = _fit_ridge(train_sums.filter(IS_POOLED), "1", packed.zeros(dim), dim)
    test_sums = sum_by_key(sums.filter(f"NOT {is_train}"), ["template_id"], dim).toDF(
        "template_id", "test"
    )
    arms = test_sums.join(train_sums.filter(IS_ARM), "template_id", "left")
    trials = attach_pooled_theta(arms, materialize(pooled)).selectExpr(
        "test",
        "pooled_theta",
        f"coalesce(terms, {_zero_terms_expr(dim)}) AS terms",
        f"explode(array({', '.join(map(str, penalties))})) AS penalty",
    )
    fitted = _unpack_terms(
        _fit_ridge(trials, "penalty", "pooled_theta", dim), "test", dim
    )
    # Rewards are 0 or 1, so the sum of squared rewards equals the click count, b[0].
    quadratic_term = packed.dot("param_theta", packed.matvec("a", "param_theta"))
    squared_error = f"b[0] - 2 * {packed.dot('param_theta', 'b')} + {quadratic_term}"
    metrics = (
        "bigint(sum(a[0])) AS n_test",
        f"sum({squared_error}) / sum(a[0]) AS mse",
    )
    return mark_best_penalty(
        _materialize_with_small_batches(aggregate(fitted, ["penalty"], *metrics))
    )


def _materialize_with_small_batches(df: DataFrame) -> DataFrame:
    """Materialize with a small Arrow batch size, which cannot be set for a caller's later query."""
    with small_arrow_batches(df.sparkSession):
        return materialize(df)


def _sum_terms_by_model(sums: DataFrame, dim: int) -> DataFrame:
    """Sum ``terms`` per arm and for the pooled model, which gets a row even if the log is empty."""
    zero_row = sums.sparkSession.sql(f"SELECT '{POOLED_ID}', {_zero_terms_expr(dim)}")
    return with_pooled_sums(
        sums.select("template_id", "terms").union(zero_row), dim=dim
    )


def _fit_ridge(sums: DataFrame, penalty: str, prior_mean: str, dim: int) -> DataFrame:
    """Add the ``param_theta`` that solves ``(penalty * I + A) theta = penalty * prior_mean + b``.

    Solves for the offset from the prior mean, so a model without data equals the prior exactly.
    """
    system = with_columns_evaluated_once(
        _unpack_terms(sums, "terms", dim),
        f"zip_with(a, {packed.identity(dim)}, (u, v) -> u + {penalty} * v) AS param_a",
        f"zip_with(b, {packed.matvec('a', prior_mean)}, (u, v) -> u - v) AS param_b",
    )
    solved = solve_packed(system).selectExpr(*sums.columns, "param_theta AS distance")
    fitted = with_columns_evaluated_once(
        solved, f"{packed.add_arrays(prior_mean, 'distance')} AS param_theta"
    )
    return fitted.drop("distance")


def _unpack_terms(df: DataFrame, terms_col: str, dim: int) -> DataFrame:
    a = packed.triangle_to_matrix(terms_col, dim)
    b = f"slice({terms_col}, -{dim}, {dim})"
    return with_columns_evaluated_once(df, f"{a} AS a", f"{b} AS b")


def _zero_terms_expr(dim: int) -> str:
    return packed.zeros(packed.triangle_size(dim) + dim)
