"""Test the capacity-constrained allocators against sequential references on adversarial inputs."""

import random

import pytest

from pacewright.operators import allocation
from pacewright.operators.allocation import allocate_within_capacity
from pacewright.operators.clearing import compute_clearing_prices
from tests.brute_force import (
    assert_prices_clear,
    compute_optimal_score,
    greedy_assignment,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import make_df

OFFERS_SCHEMA = (
    "user_id bigint, candidate_id bigint, job_id bigint, iscons bigint, template_id string, "
    "score double, capacity bigint"
)


def make_offers(bids, capacities):
    columns = [field.split()[0] for field in OFFERS_SCHEMA.split(", ")]
    return [
        dict(
            zip(
                columns,
                (user_id, candidate_id, job_id, 10, "m:s", score, capacities[job_id]),
                strict=True,
            )
        )
        for candidate_id, (user_id, job_id, score) in enumerate(bids)
    ]


def make_oversubscribed_market(score_fn):
    """Build offers from 60 users (one is a hot key) for one large campaign and five small ones."""
    rng = random.Random(7)
    user_ids = [rng.choice([0, *rng.sample(range(60), 3)]) for _ in range(240)]
    bids = [
        (user_id, rng.choice([0, 0, 0, 1, 2, 3, 4, 5]), score_fn(rng))
        for user_id in user_ids
    ]
    return make_offers(bids, [22, 1, 3, 5, 8, 90])


MARKETS = {
    "distinct scores": make_oversubscribed_market(lambda rng: rng.random()),
    "tied scores": make_oversubscribed_market(lambda rng: rng.choice([0.25, 0.5])),
    "chain of displacement": make_offers(
        [((n + 1) // 2, n // 2, 1 - n / 100) for n in range(60)], [1] * 30
    ),
}


@pytest.mark.parametrize("market", MARKETS)
def test_allocation_matches_greedy_reference(spark, market):
    accepted_df = allocate_within_capacity(
        make_df(spark, OFFERS_SCHEMA, MARKETS[market])
    )
    assert_same_rows(collect_rows(accepted_df), greedy_assignment(MARKETS[market]))


@pytest.mark.usefixtures("tiny_shards")
def test_allocation_matches_greedy_reference_when_keys_span_many_bands(spark):
    offers = MARKETS["tied scores"]
    accepted_df = allocate_within_capacity(make_df(spark, OFFERS_SCHEMA, offers))
    assert_same_rows(collect_rows(accepted_df), greedy_assignment(offers))


@pytest.mark.usefixtures("tiny_shards")
def test_identical_user_rankings_do_not_cause_full_scan_per_key(spark, monkeypatch):
    n_keys, n_users, scanned_counts = 24, 50, []
    bids = [
        (user_id, job_id, 99 - job_id - user_id / 99)
        for user_id in range(n_users)
        for job_id in range(n_keys)
    ]
    offers = make_offers(bids, [2] * n_keys)
    original_sweep = allocation._sweep
    monkeypatch.setattr(
        allocation,
        "_sweep",
        lambda df: scanned_counts.append(df.count()) or original_sweep(df),
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    accepted_df = allocate_within_capacity(make_df(spark, OFFERS_SCHEMA, offers))
    assert_same_rows(collect_rows(accepted_df), greedy_assignment(offers))
    assert sum(scanned_counts) < 4 * len(offers)


@pytest.mark.parametrize("market", ["distinct scores", "tied scores"])
def test_clearing_prices_are_within_half_a_percent_of_optimum(spark, market):
    prices_df = compute_clearing_prices(make_df(spark, OFFERS_SCHEMA, MARKETS[market]))
    assert_prices_clear(collect_rows(prices_df), MARKETS[market])


def test_price_search_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not clear"):
        compute_clearing_prices(
            make_df(spark, OFFERS_SCHEMA, MARKETS["tied scores"]), max_passes=1
        )


def test_reference_solver_finds_optimum_when_greedy_is_suboptimal():
    offers = make_offers([(1, 0, 1.0), (1, 1, 0.9), (2, 0, 0.8), (3, 1, 0.1)], [1, 1])
    assert compute_optimal_score(offers) == pytest.approx(1.7)
