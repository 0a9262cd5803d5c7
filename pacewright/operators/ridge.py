"""Ridge variants of the linear click model, fitted from sums computed in one pass over the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pacewright.functions.clock import timestamp_str_to_seconds
from pacewright.functions.matrices import (
    dot,
    named,
    pack_vector,
    upper_triangle_indices,
    vector_columns,
)
from pacewright.operators.arms import IS_ARM, POOLED_ID
from pacewright.operators.evaluation import squared_error_expr, with_prediction
from pacewright.operators.feedback import (
    DIM,
    sum_by_key,
    unpack_sums,
    aggregate_batches,
    sum_columns,
    with_pooled_sums,
)
from pacewright.operators.frames import aggregate
from pacewright.operators.linucb import attach_pooled_theta, pooled_theta
from pacewright.operators.models import solve

PENALTIES = (1, 10, 100, 1000, 10000)

# One of these folds is held out to tune the click predictor's penalty.
_VALIDATION_FOLDS = 4


def discounted_models(
    sums: DataFrame, now: str | None, half_life_hours: float = 24, dim: int = DIM
) -> DataFrame:
    """Fit per-arm and pooled ridge models, with batch weights decaying exponentially by age."""
    sums = unpack_sums(sums, dim)
    weighted = sums.selectExpr(
        "*", f"{decay_weight_expr(now, half_life_hours)} AS w"
    ).selectExpr("template_id", *(f"w * {c} AS {c}" for c in sum_columns(dim)))
    totals = with_pooled_sums(
        weighted.unionByName(create_zero_sums(sums, dim)), dim=dim
    )
    fitted = _fit_ridge(totals.selectExpr("*", "a00 AS weight"), "1", ["0D"] * dim)
    return fitted.select("template_id", "weight", *vector_columns("theta", dim))


def decay_weight_expr(now: str | None, half_life_hours: float) -> str:
    """Return a SQL expression for the decay weight of batch ``ts``, equal to 1 at ``now``."""
    if not half_life_hours > 0:
        raise ValueError(f"a half-life has to be positive, not {half_life_hours} hours")
    age_hours = (
        f"({timestamp_str_to_seconds(repr(now))} - {timestamp_str_to_seconds('ts')}) / 3600"
        if now
        else "0"
    )
    return f"pow(0.5D, {age_hours} / {half_life_hours})"


def search_penalties(
    sums: DataFrame,
    train_through: str,
    penalties: Sequence[int] = PENALTIES,
    dim: int = DIM,
) -> DataFrame:
    """Compute each penalty's MSE on later batches, shrinking arm models toward the pooled model."""
    sums = unpack_sums(sums, dim)
    is_train = f"ts <= '{train_through}'"
    arms = aggregate(
        sums,
        ["template_id"],
        *(
            f"sum(if({is_train} AND {IS_ARM}, {c}, 0D)) AS {c}"
            for c in sum_columns(dim)
        ),
        *(f"sum(if({is_train}, 0D, {c})) AS test_{c}" for c in sum_columns(dim)),
    ).filter("test_a00 > 0")
    pooled = _fit_pooled_model(sums.filter(is_train), dim)
    trials = attach_pooled_theta(arms, pooled).selectExpr(
        "*", f"explode(array({', '.join(map(str, penalties))})) AS penalty"
    )
    errors = aggregate(
        _fit_ridge(trials, "penalty", pooled_theta(dim)),
        ["penalty"],
        "bigint(sum(test_a00)) AS n_test",
        f"sum({squared_error_expr(vector_columns('theta', dim), 'test_')}) / sum(test_a00) AS mse",
    )
    return mark_best_penalty(errors)


def mark_best_penalty(errors: DataFrame) -> DataFrame:
    """Flag the ``penalty`` with the lowest ``mse`` as ``best``; ties go to the smaller penalty."""
    summary = aggregate(
        errors,
        [],
        "collect_list(struct(*)) AS trials",
        "min(struct(mse, penalty)) AS winner",
    )
    return summary.selectExpr("inline(trials)", "winner").selectExpr(
        "* EXCEPT (winner)", "penalty = winner.penalty AS best"
    )


def train_click_predictor(feedback: DataFrame, dim: int = DIM) -> DataFrame:
    """Fit ``param_theta`` per arm and pooled, tuning the penalty on held-out messages.

    The validation split hashes the impression id, so it works for any number of batches. The
    largest penalty is chosen on a tie or when there is no validation data.
    """
    fold_expr = f"string(pmod(xxhash64(impression_id), {_VALIDATION_FOLDS})) AS ts"
    sums = unpack_sums(
        aggregate_batches(feedback.selectExpr("* EXCEPT (ts)", fold_expr), dim).sums,
        dim,
    )
    trials = search_penalties(sums, str(_VALIDATION_FOLDS - 2), PENALTIES[1:], dim)
    mse_by_penalty = dict(trials.select("penalty", "mse").collect())
    best_penalty = min(
        reversed(PENALTIES[1:]), key=lambda penalty: mse_by_penalty.get(penalty, 0)
    )
    pooled = _fit_pooled_model(sums, dim)
    arms = attach_pooled_theta(
        sum_by_key(sums.filter(IS_ARM), ["template_id"], dim), pooled
    )
    fitted = _fit_ridge(arms, str(best_penalty), pooled_theta(dim))
    models = fitted.selectExpr(
        "template_id", f"{pack_vector('theta', dim)} AS param_theta"
    )
    return models.unionByName(pooled).selectExpr("*", f"{best_penalty} AS penalty")


def predict_clicks(
    messages: DataFrame, predictor: DataFrame, margin: float = 0.01, dim: int = DIM
) -> DataFrame:
    """Return messages with a valid feature and ``p_click`` clipped to ``[margin, 1 - margin]``."""
    return with_prediction(messages, predictor, dim).selectExpr(
        "* EXCEPT (model_kind, prediction)",
        f"least(greatest(prediction, {margin!r}D), {1 - margin!r}D) AS p_click",
    )


def create_zero_sums(df: DataFrame, dim: int = DIM) -> DataFrame:
    """Create a row of zero sums so that the pooled model has a row even when the log is empty."""
    zeros = ", ".join(named(["0D"] * len(sum_columns(dim)), sum_columns(dim)))
    return df.sparkSession.sql(f"SELECT '{POOLED_ID}' AS template_id, {zeros}")


def _fit_pooled_model(sums: DataFrame, dim: int) -> DataFrame:
    totals = aggregate(
        sums, [], *(f"coalesce(sum({c}), 0D) AS {c}" for c in sum_columns(dim))
    )
    return _fit_ridge(totals, "1", ["0D"] * dim).selectExpr(
        f"'{POOLED_ID}' AS template_id", f"{pack_vector('theta', dim)} AS param_theta"
    )


def _fit_ridge(sums: DataFrame, penalty: str, prior_mean: Sequence[str]) -> DataFrame:
    """Solve ``(penalty * I + A) theta = penalty * prior_mean + b``.

    Solves for the offset from the prior mean, so a model without data equals the prior exactly.
    """
    dim = len(prior_mean)
    matrix_rows = [[f"a{min(i, j)}{max(i, j)}" for j in range(dim)] for i in range(dim)]
    system = sums.selectExpr(
        f"* EXCEPT ({', '.join(sum_columns(dim))})",
        *(
            f"a{i}{j} + {penalty if i == j else 0} AS a{i}{j}"
            for i, j in upper_triangle_indices(dim)
        ),
        *(
            f"b{i} - {dot(row, prior_mean)} AS b{i}"
            for i, row in enumerate(matrix_rows)
        ),
    )
    return solve(system, dim).selectExpr(
        *system.columns,
        *(f"theta{i} + {prior_mean[i]} AS theta{i}" for i in range(dim)),
    )
