"""Upper confidence bound (UCB) scoring: expected click rate plus an exploration bonus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pacewright.functions.matrices import (
    dot,
    matrix_columns,
    quadratic_form,
    vector_columns,
)
from pacewright.operators.arms import explode_arms
from pacewright.operators.feedback import DIM, context, parse_valid_features
from pacewright.operators.frames import aggregate, create_local_df, in_predicate
from pacewright.operators.linucb import warm_start
from pacewright.operators.pacing import PACING_KEY
from pacewright.operators.skew import Lookup

# The weight of the exploration bonus.
ALPHA = 0.2


def expected_rate_expr(dim: int = DIM) -> str:
    return dot(vector_columns("theta", dim), context(dim))


def confidence_width_expr(dim: int = DIM) -> str:
    """Return SQL for ``sqrt(x'Mx)`` with stored inverse M, or 0 if a bad M gives ``x'Mx < 0``."""
    return f"sqrt(greatest({quadratic_form('inv', context(dim))}, 0D))"


def build_arm_menu(
    catalog_version: DataFrame, models: DataFrame, dim: int = DIM
) -> DataFrame:
    """Return each campaign's eligible arms with the model parameters needed to score them."""
    catalog_arms = explode_arms(catalog_version, "job_id").distinct()
    return warm_start(catalog_arms, models, dim=dim).select(
        *catalog_arms.columns, *_scoring_columns(dim)
    )


def build_arm_menus(
    catalog: DataFrame,
    model_history: DataFrame,
    ts_pairs: Sequence[tuple[str | None, str | None]],
    dim: int = DIM,
) -> DataFrame:
    """Like :func:`build_arm_menu`, for each (catalog version, model snapshot) timestamp pair.

    The ``menu`` column holds the index of the pair.
    """
    indexed_pairs = create_local_df(
        catalog.sparkSession,
        ((menu_id, *pair) for menu_id, pair in enumerate(ts_pairs)),
        "menu int, ts string, model_ts string",
    )
    versions, snapshots = ([pair[i] for pair in ts_pairs if pair[i]] for i in (0, 1))
    catalog_arms = explode_arms(
        catalog.filter(in_predicate("ts", versions)), "ts", "job_id"
    ).distinct()
    models = model_history.filter(in_predicate("ts", snapshots)).withColumnRenamed(
        "ts", "model_ts"
    )
    warm_started = warm_start(
        catalog_arms.join(indexed_pairs, "ts"), models, ["model_ts"], dim
    )
    return warm_started.select("menu", "job_id", "template_id", *_scoring_columns(dim))


def deduplicate_arms(menu: DataFrame) -> Lookup:
    """Deduplicate a menu's arms by model parameters, storing each group's size in ``n_alike``.

    Arms with identical models, such as all untrained arms, always tie, so only the one with the
    smallest id can be selected.
    """
    group_keys = menu.drop("template_id").columns
    return Lookup(
        aggregate(
            menu, group_keys, "min(template_id) AS template_id", "count(*) AS n_alike"
        )
    )


def score_arms(
    candidates: DataFrame, menu: DataFrame, alpha: float = ALPHA, dim: int = DIM
) -> DataFrame:
    """Score each candidate that has a valid feature against its campaign's arms in ``menu``."""
    scores = _join_and_score(
        parse_valid_features(candidates, dim), Lookup(menu), alpha, dim
    )
    return scores.select("candidate_id", "template_id", "mean", "width", "score")


def select_best_arms(
    candidates: DataFrame, arms: Lookup, alpha: float = ALPHA, dim: int = DIM
) -> DataFrame:
    """Select each candidate's highest-scoring arm, breaking ties by the smallest id.

    ``arms`` comes from :func:`deduplicate_arms`. If it spans several menus, ``candidates`` must
    have a ``menu`` column.

    The first pass finds the maximum score and the second finds its arm. Spark can aggregate a
    numeric maximum as scores are computed, whereas carrying the id along would force it to sort
    every score. The only shuffle comes first, to distribute a many-armed campaign across all tasks.
    """
    valid_candidates = parse_valid_features(candidates.repartition("candidate_id"), dim)
    max_scores = aggregate(
        _join_and_score(valid_candidates, arms, alpha, dim),
        valid_candidates.columns,
        "max(score) AS top",
        "sum(n_alike) AS n",
    )
    passthrough_cols = candidates.drop("feature").columns
    return aggregate(
        _join_and_score(max_scores, arms, alpha, dim).filter("score = top"),
        valid_candidates.columns,
        "min(template_id) AS template_id",
        "max(top) AS score",
        "max(n) AS n_arms",
    ).select(*passthrough_cols, "template_id", "score", "n_arms")


def build_offers(
    candidates: DataFrame,
    arms: Lookup,
    pacing_terms: Lookup,
    alpha: float = ALPHA,
    dim: int = DIM,
) -> DataFrame:
    """Return each candidate's best arm if it scores above 0, with the ``pacing_terms`` columns.

    Candidates with a null user or a key missing from ``pacing_terms`` are dropped before scoring.
    """
    non_null = candidates.select(
        "candidate_id", "user_id", *PACING_KEY, "feature"
    ).dropna()
    return select_best_arms(
        pacing_terms.join(non_null, PACING_KEY), arms, alpha, dim
    ).filter("score > 0")


def _scoring_columns(dim: int) -> list[str]:
    return [*matrix_columns("inv", dim), *vector_columns("theta", dim)]


def _join_and_score(
    candidates: DataFrame, arms: Lookup, alpha: float, dim: int
) -> DataFrame:
    join_keys = [key for key in ("menu", "job_id") if key in arms.rows.columns]
    return (
        arms.join(candidates, join_keys, by="candidate_id")
        .selectExpr(
            "*",
            f"{expected_rate_expr(dim)} AS mean",
            f"{confidence_width_expr(dim)} AS width",
        )
        .selectExpr("*", f"mean + {float(alpha)!r}D * width AS score")
    )
