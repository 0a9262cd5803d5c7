"""Ridge regression for the additive click effects of main and sub templates.

The log is aggregated to one row per arm. Given the sub effects, each main effect has a closed form,
so the main effects are eliminated and the sub effects are solved by preconditioned conjugate
gradients. Alternating least squares would need hundreds of passes, since shifting a constant from
one set of effects to the other barely changes the loss; this needs about ten. Both sets stay
distributed throughout, and no task holds all rows of one template.
"""

from math import sqrt

from pyspark.sql import DataFrame

from pacewright.operators.arms import split_arm_ids
from pacewright.operators.feedback import IS_CLICKED
from pacewright.operators.frames import aggregate, agg_exprs
from pacewright.operators.skew import Lookup
from pacewright.sources.folders import materialize, materialize_with_metrics

_STATE_COLUMNS = ["n_rows", "diagonal", "effect", "residual", "direction"]


def fit_template_effects(
    feedback: DataFrame,
    penalty: float = 100,
    tolerance: float = 5e-6,
    max_passes: int = 500,
) -> DataFrame:
    """Estimate the effect of each main and sub ID on the click rate, with an L2 ``penalty``.

    The fit converges when refitting any single effect, with the others fixed, would change it by
    less than ``tolerance``.
    """
    arm_counts = aggregate(
        feedback, ["template_id"], "count(*) AS n", f"count_if({IS_CLICKED}) AS clicks"
    )
    arm_stats, metrics = materialize_with_metrics(
        split_arm_ids(arm_counts).select("main", "sub", "n", "clicks"),
        "coalesce(sum(clicks) / sum(n), 0D) AS base_rate",
    )
    base_rate = f"{metrics['base_rate']!r}D"
    arm_stats = arm_stats.selectExpr("*", f"clicks - n * {base_rate} AS excess")
    arm_stats = _with_main_totals(
        arm_stats, "sum(n) AS main_n", "sum(excess) AS main_excess"
    )
    arm_stats = materialize(
        arm_stats.selectExpr("*", f"n / (main_n + {penalty}D) AS share")
    )

    sub_effects = _solve_sub_effects(arm_stats, penalty, tolerance, max_passes)
    main_effects = aggregate(
        sub_effects.narrowed("sub", "effect").join(arm_stats, ["sub"]),
        ["main"],
        "sum(n) AS n_rows",
        f"sum(excess - n * effect) / (sum(n) + {penalty}D) AS effect",
    )

    def format_effects(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            f"'{side}' AS side",
            f"{side} AS name",
            "n_rows",
            f"{base_rate} AS base_rate",
            "effect",
        )

    return format_effects(main_effects, "main").unionByName(
        format_effects(sub_effects.rows, "sub")
    )


def _solve_sub_effects(
    arm_stats: DataFrame, penalty: float, tolerance: float, max_passes: int
) -> Lookup:
    arm_residuals = arm_stats.selectExpr(
        "*", "excess - share * main_excess AS unexplained"
    )
    state = Lookup(
        aggregate(
            arm_residuals,
            ["sub"],
            "sum(n) AS n_rows",
            f"sum(n * (1 - share)) + {penalty}D AS diagonal",
            "sum(unexplained) AS residual",
        ).selectExpr("*", "0D AS effect", "residual / diagonal AS direction")
    )
    # The next residual is residual - step * image, so its squared norms follow from these sums
    # without a second pass: "scaled" is the preconditioned norm, "moved" bounds any single refit.
    norm_divisors = {"scaled": "diagonal", "moved": f"pow(n_rows + {penalty}D, 2)"}
    products = ["residual * residual", "residual * image", "image * image"]
    metric_exprs = [
        f"coalesce(sum({product} / {divisor}), 0D) AS {norm}{i}"
        for norm, divisor in norm_divisors.items()
        for i, product in enumerate(products)
    ]
    for _ in range(max_passes):
        matvec = Lookup(
            _apply_normal_matrix(arm_stats, state, penalty),
            "sum(direction * image) AS curvature",
            *metric_exprs,
        )
        metrics = matvec.measured
        if sqrt(metrics["moved0"]) <= tolerance:
            return state
        step = metrics["scaled0"] / metrics["curvature"]
        preconditioned_norm_sq, refit_norm_sq = (
            max(
                metrics[f"{norm}0"]
                - 2 * step * metrics[f"{norm}1"]
                + step**2 * metrics[f"{norm}2"],
                0,
            )
            for norm in norm_divisors
        )
        next_residual = f"(residual - {step!r}D * image)"
        state = matvec.narrowed(
            "sub",
            "n_rows",
            "diagonal",
            f"effect + {step!r}D * direction AS effect",
            f"{next_residual} AS residual",
            f"{next_residual} / diagonal + {preconditioned_norm_sq / metrics['scaled0']!r}D * direction AS direction",
        )
        if sqrt(refit_norm_sq) <= tolerance:
            return state
    raise RuntimeError(f"template effects did not converge in {max_passes} passes")


def _apply_normal_matrix(
    arm_stats: DataFrame, state: Lookup, penalty: float
) -> DataFrame:
    """Return the state with ``image``, the reduced normal matrix multiplied by ``direction``."""
    arm_directions = state.narrowed("sub", "direction").join(arm_stats, ["sub"])
    arm_directions = _with_main_totals(
        arm_directions, "sum(share * direction) AS absorbed"
    )
    contributions = arm_directions.selectExpr(
        "sub", "n * (direction - absorbed) AS flow"
    )
    return aggregate(
        contributions.unionByName(state.rows, allowMissingColumns=True),
        ["sub"],
        *agg_exprs("max", _STATE_COLUMNS),
        f"sum(flow) + {penalty}D * max(direction) AS image",
    )


def _with_main_totals(arm_stats: DataFrame, *total_exprs: str) -> DataFrame:
    return Lookup(aggregate(arm_stats, ["main"], *total_exprs)).join(
        arm_stats, ["main"], by="sub"
    )
