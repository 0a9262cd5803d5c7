"""Allocation of scored candidates to a send list with one message per user."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.operators.frames import aggregate
from pacewright.operators.pacing import PACING_KEY, deduplicate_state
from pacewright.operators.skew import Lookup, shard_rows
from pacewright.sources.folders import (
    materialize_with_metrics,
    create_scratch_folder,
    stage,
)

OFFER_COLUMNS = ["user_id", "candidate_id", *PACING_KEY, "template_id", "score"]
SEND_SCHEMA = (
    "user_id bigint, candidate_id bigint, job_id bigint, iscons bigint, template_id string, "
    "priority double"
)

_ORDER_BY_SCORE = "ORDER BY score DESC, candidate_id"


def get_active_prices(knapsack_snapshot: DataFrame) -> Lookup:
    """Return the ``dual`` price of each pacing key that has a price and remaining budget."""
    state = deduplicate_state(knapsack_snapshot, "theta", "dual")
    return Lookup(state.filter("theta > 0 AND dual IS NOT NULL").drop("theta"))


def get_remaining_capacities(knapsack_snapshot: DataFrame) -> Lookup:
    """Return the ``capacity`` of each pacing key that still has messages to send."""
    active_keys = knapsack_snapshot.filter("need_sent_cnt > 0 AND theta > 0")
    return Lookup(active_keys.selectExpr(*PACING_KEY, "need_sent_cnt AS capacity"))


def add_priority(priced_offers: DataFrame) -> DataFrame:
    """Weight each offer's score by its campaign's dual price to favour under-delivering ones."""
    return priced_offers.selectExpr(
        *OFFER_COLUMNS, "score * dual AS priority", "1L AS n_eligible"
    )


def best_offer_per_user(offers: DataFrame, *further: str) -> DataFrame:
    """Return each user's highest-priority offer and their number of eligible offers.

    Ties go to the smallest ``candidate_id``. Columns named in ``further`` are passed through.
    The output is itself a valid input, so send lists can be merged by the same rule.
    """
    columns = [*OFFER_COLUMNS[1:-1], *further]
    sort_key = f"struct(-priority AS cost, {', '.join(columns)})"
    best_offers = aggregate(
        offers, ["user_id"], f"min({sort_key}) AS best", "sum(n_eligible) AS n_eligible"
    )
    return best_offers.selectExpr(
        "user_id",
        *(f"best.{c}" for c in columns),
        "-best.cost AS priority",
        "n_eligible",
    )


def allocate_within_capacity(offers: DataFrame) -> DataFrame:
    """Greedily accept offers by descending score, up to one per user and ``capacity`` per key.

    The greedy algorithm is sequential, but most of its decisions can be made in parallel. A user's
    best open offer is flagged as ``favourite``. A favourite is accepted if its key has capacity for
    it and every open offer ranked above it. Any offer is refused if higher-ranked favourites fill
    its key. Each sweep resolves all such offers, and once a sweep refuses no favourite, all
    favourites are accepted.

    Most inputs converge in a few sweeps, but it takes one per key when users rank the keys
    similarly. Offers are therefore processed in tiers of descending score, and each sweep only
    touches its own tier.
    """
    winners_path = create_scratch_folder(offers.sparkSession).path
    read_winners = partial(
        offers.sparkSession.read.schema(offers[OFFER_COLUMNS].schema).parquet,
        winners_path,
    )
    for tier_index, tier in enumerate(_split_into_tiers(_deduplicate_offers(offers))):
        state = _filter_eligible_offers(tier, read_winners()) if tier_index else tier
        state = state.selectExpr("*", "false AS accepted", "false AS refused")
        refused_favourites = True
        # Every sweep accepts at least the best open offer, so no iteration limit is needed.
        while refused_favourites:
            state, (refused_favourites,) = materialize_with_metrics(
                _sweep(state), "count_if(favourite AND refused)"
            )
            new_winners = state.filter(
                "accepted" if refused_favourites else "favourite"
            ).select(*OFFER_COLUMNS)
            new_winners.write.mode("append").parquet(winners_path)
    return read_winners()


def _deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Keep the best offer per user and pacing key.

    The others can never win, and dropping them bounds the number of open offers per user.
    """
    group_keys = ["user_id", *PACING_KEY, "capacity"]
    sort_key = "struct(-score AS cost, candidate_id, template_id)"
    best_offers = aggregate(offers, group_keys, f"min({sort_key}) AS best")
    return best_offers.selectExpr(
        *group_keys, "best.candidate_id", "best.template_id", "-best.cost AS score"
    )


def _split_into_tiers(offers: DataFrame) -> list[DataFrame]:
    """Range-partition offers by descending score into shard-sized bands, grouped into tiers.

    A tier has at least one band per core. It also has roughly as many offers as there are users, or
    more, so the anti-join against already served users costs no more than the tier itself.
    """
    spark = offers.sparkSession
    rows_per_band = shard_rows(offers)
    count_exprs = ("count(*)", "approx_count_distinct(user_id)")
    offers, (n_offers, n_users) = materialize_with_metrics(offers, *count_exprs)
    n_bands = max(ceil(n_offers / rows_per_band), 1)
    bands_per_tier = max(
        spark.sparkContext.defaultParallelism, ceil(n_users / rows_per_band)
    )
    partitioned = offers.repartitionByRange(n_bands, F.desc("score"), "candidate_id")
    banded = partitioned.selectExpr(
        "*", "spark_partition_id() AS band", f"band div {bands_per_tier} AS tier"
    )
    staged = stage(banded, "tier")
    return [
        staged.filter(f"tier = {tier}")
        for tier in range(ceil(n_bands / bands_per_tier))
    ]


def _filter_eligible_offers(tier: DataFrame, winners: DataFrame) -> DataFrame:
    """Drop offers for served users or full keys, and set ``capacity`` to what the key has left."""
    used_capacity = Lookup(aggregate(winners, PACING_KEY, "count(*) AS taken"))
    joined = used_capacity.join(tier, PACING_KEY, "left", by="candidate_id")
    remaining = joined.selectExpr(
        *OFFER_COLUMNS, "capacity - coalesce(taken, 0) AS capacity", "band"
    )
    return remaining.filter("capacity > 0").join(winners, "user_id", "left_anti")


def _sweep(state: DataFrame) -> DataFrame:
    """Drop the offers resolved by the previous sweep and evaluate those still open.

    An offer's rank within its key is its rank within its band plus the counts of earlier bands,
    which avoids a window over all the offers of a key.
    """
    flagged = state.filter("NOT refused").selectExpr(
        *OFFER_COLUMNS,
        "capacity",
        "band",
        "accepted",
        "NOT bool_or(accepted) OVER (PARTITION BY user_id) AS open",
        f"row_number() OVER (PARTITION BY user_id {_ORDER_BY_SCORE}) = 1 AS favourite",
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_bands_window = (
        f"OVER (PARTITION BY job_id, iscons ORDER BY band {preceding_frame})"
    )
    band_counts = aggregate(
        flagged,
        [*PACING_KEY, "band"],
        "count_if(accepted) AS n_accepted",
        "count_if(open) AS n_open",
        "count_if(open AND favourite) AS n_favourites",
    ).selectExpr(
        *PACING_KEY,
        "band",
        "sum(n_accepted) OVER (PARTITION BY job_id, iscons) AS taken",
        f"coalesce(sum(n_open) {prior_bands_window}, 0) AS open_before",
        f"coalesce(sum(n_favourites) {prior_bands_window}, 0) AS favourites_before",
    )
    band_window = (
        f"OVER (PARTITION BY job_id, iscons, band {_ORDER_BY_SCORE} {preceding_frame})"
    )
    return (
        flagged.filter("open")
        .join(band_counts, [*PACING_KEY, "band"])
        .selectExpr(
            *OFFER_COLUMNS,
            "capacity - taken AS capacity",
            "band",
            "favourite",
            f"favourite AND open_before + count(*) {band_window} < capacity - taken AS accepted",
            f"favourites_before + count_if(favourite) {band_window} >= capacity - taken AS refused",
        )
    )
