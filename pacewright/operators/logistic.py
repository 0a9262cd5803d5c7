"""L2-regularised logistic click models, one per arm plus a pooled model, fit by Newton's method.

All models are fitted together. Each pass joins the training examples to the current weights and
aggregates the loss, gradient and Hessian per model, so a model's examples never have to be collected
on one node. Converged models are excluded from later passes.
"""

from functools import reduce

from pyspark.sql import DataFrame

from pacewright.functions.matrices import dot, upper_triangle_indices, vector_columns
from pacewright.operators.arms import POOLED_ID, TRAINED_MODEL_IDS
from pacewright.operators.feedback import (
    IS_CLICKED,
    DIM,
    context,
    sum_columns,
    compute_update_terms,
    parse_valid_features,
)
from pacewright.operators.frames import aggregate, agg_exprs
from pacewright.operators.models import solve
from pacewright.operators.skew import Lookup
from pacewright.sources.folders import stage

# If a step changes no example's log-odds by more than this, the remaining error is about its square.
_STEP_TOLERANCE = 1e-3
# Relative changes below this are treated as floating-point summation noise.
_NOISE_TOLERANCE = 1e-10
# Relative damping for the Hessian diagonal: with huge features, the L2 term of 1 is lost to rounding.
_DAMPING = 1e-13


def fit_logistic(
    feedback: DataFrame, max_passes: int = 200, dim: int = DIM
) -> DataFrame:
    """Fit each model and return its ``n_rows``, weights ``w0``, ``w1``, ... and final ``objective``.

    The objective is the log loss plus half the squared norm of the weights, intercept included.
    """
    weight_cols = vector_columns("w", dim)
    examples = stage(
        parse_valid_features(feedback, dim).select(
            "template_id", "is_clicked", *context(dim)[1:]
        )
    ).selectExpr(
        "* EXCEPT (template_id)", f"explode({TRAINED_MODEL_IDS}) AS template_id"
    )
    models = Lookup(_initialize_weights(examples, dim), "count(*) AS n_active")
    if not models.measured["n_active"]:
        zeros = ", ".join(f"0D AS {column}" for column in [*weight_cols, "objective"])
        return feedback.sparkSession.sql(
            f"SELECT '{POOLED_ID}' AS template_id, 0L AS n_rows, {zeros}"
        )

    converged_dfs = []
    for _ in range(max_passes):
        updated_models = Lookup(
            _run_newton_pass(examples, models, dim), "count_if(NOT done) AS n_active"
        )
        converged_df = updated_models.rows.filter("done")
        converged_dfs.append(
            converged_df.select("template_id", "n_rows", *weight_cols, "objective")
        )
        if not updated_models.measured["n_active"]:
            return reduce(DataFrame.unionByName, converged_dfs)
        models = updated_models.narrowed("* EXCEPT (done)", where="NOT done")
    raise RuntimeError(f"logistic models did not converge in {max_passes} passes")


def _initialize_weights(examples: DataFrame, dim: int) -> DataFrame:
    """Take one Newton step from each model's base click rate, which needs only unweighted sums.

    The result is recorded as a step from zero weights, so the next pass can backtrack if it
    increases the objective.
    """
    x = context(dim)
    sums_df = aggregate(
        compute_update_terms(examples, ["template_id", *x[1:]], dim),
        ["template_id"],
        "count(*) AS n_rows",
        *agg_exprs("sum", sum_columns(dim)),
        *(f"max(abs({entry})) AS extent{i}" for i, entry in enumerate(x)),
    ).selectExpr("*", "(b0 + 2) / (n_rows + 4) AS rate")
    curvature = "rate * (1 - rate)"
    offset = f"({curvature} * ln(rate / (1 - rate)) - rate)"
    linear_system_df = sums_df.selectExpr(
        "template_id",
        "n_rows",
        *vector_columns("extent", dim),
        *(
            _hessian_entry(f"{curvature} * a{i}{j}", i, j)
            for i, j in upper_triangle_indices(dim)
        ),
        *(f"b{i} + {offset} * a0{i} AS b{i}" for i in range(dim)),
    )
    return solve(linear_system_df, dim).selectExpr(
        "template_id",
        "n_rows",
        *vector_columns("extent", dim),
        *(f"theta{i} AS {name}{i}" for name in ("w", "step") for i in range(dim)),
        "n_rows * ln(2) AS objective",
    )


def _run_newton_pass(examples: DataFrame, models: Lookup, dim: int) -> DataFrame:
    """Take a Newton step, or halve the previous step if it increased the objective."""
    x, w = context(dim), vector_columns("w", dim)
    # The margin is the log-odds of the opposite label. These formulas avoid overflow.
    terms_df = (
        models.narrowed("template_id", *w)
        .join(examples, ["template_id"])
        .selectExpr("*", f"if({IS_CLICKED}, 1D, -1D) AS outcome")
        .selectExpr("*", f"-outcome * {dot(w, x)} AS margin")
        .selectExpr("*", "exp(-abs(margin)) AS odds")
        .selectExpr(
            "*",
            "greatest(margin, 0D) + log1p(odds) AS loss",
            "outcome * if(margin > 0, 1D, odds) / (1 + odds) AS residual",
            "odds / ((1 + odds) * (1 + odds)) AS curvature",
        )
    )
    sums_df = aggregate(
        terms_df,
        ["template_id"],
        "sum(loss) AS loss",
        *(
            _hessian_entry(f"sum(curvature * {x[i]} * {x[j]})", i, j)
            for i, j in upper_triangle_indices(dim)
        ),
        *(f"sum(residual * {x[i]}) AS pull{i}" for i in range(dim)),
    )
    linear_system_df = sums_df.join(models.rows, "template_id").selectExpr(
        "*",
        f"loss + {dot(w, w)} / 2 AS reached",
        *(f"pull{i} - w{i} AS b{i}" for i in range(dim)),
    )
    newton_step = vector_columns("theta", dim)
    max_logit_change = dot(
        [f"abs({entry})" for entry in newton_step], vector_columns("extent", dim)
    )
    is_negligible = " AND ".join(
        f"abs(theta{i}) <= {_NOISE_TOLERANCE}D * abs(w{i})" for i in range(dim)
    )
    evaluated_df = (
        solve(linear_system_df, dim)
        .selectExpr("*", f"reached > objective * (1 + {_NOISE_TOLERANCE}D) AS worse")
        .selectExpr(
            "*",
            f"(NOT worse AND ({max_logit_change} <= {_STEP_TOLERANCE}D OR {is_negligible})) IS TRUE AS done",
        )
    )
    return evaluated_df.selectExpr(
        "template_id",
        "n_rows",
        *vector_columns("extent", dim),
        *(f"w{i} + if(worse, -step{i} / 2, theta{i}) AS w{i}" for i in range(dim)),
        *(f"if(worse, step{i} / 2, theta{i}) AS step{i}" for i in range(dim)),
        f"""CASE WHEN worse THEN objective
                 WHEN done THEN reached - {dot(newton_step, vector_columns("b", dim))} / 2
                 ELSE reached
            END AS objective""",
        "done",
    )


def _hessian_entry(data_term: str, i: int, j: int) -> str:
    entry = f"1 + (1 + {_DAMPING}D) * {data_term}" if i == j else data_term
    return f"{entry} AS a{i}{j}"
