"""Shadow prices for assigning users to capacity-constrained campaigns.

For any prices, ``sum(capacity * price)`` plus each user's maximum surplus is an upper bound on the
total score of any assignment, and the bound is tight at the optimal prices. It is not
differentiable where a user is indifferent, so it is smoothed: each user is allocated across their
offers by a softmax of surplus, with an annealed temperature. Each pass over the offers then
updates every price by a Newton step toward the point where demand equals capacity.

The same pass yields a feasible fractional assignment: the softmax shares, scaled down for keys
over capacity. Its score is a lower bound, so the solver terminates with a certified duality gap.
"""

from pyspark.sql import DataFrame

from pacewright.operators.frames import aggregate, agg_exprs
from pacewright.operators.pacing import PACING_KEY
from pacewright.operators.skew import Lookup
from pacewright.sources.folders import materialize_with_metrics

# Initial temperature as a fraction of the mean score, and its decay factor.
_START_TEMPERATURE = 0.1
_COOLING_RATE = 0.4
# Maximum Newton step, in multiples of the temperature. Local curvature is unreliable beyond it.
_TRUST_RADIUS = 3

_STATE_COLUMNS = ["capacity", "n_offers", "price", "velocity", "streak"]


def compute_clearing_prices(
    offers: DataFrame, tolerance: float = 0.005, max_passes: int = 500
) -> DataFrame:
    """Compute a price per key such that the upper bound is within ``tolerance`` of its minimum."""
    bids, bid_metrics = materialize_with_metrics(
        aggregate(
            offers,
            ["user_id", *PACING_KEY, "capacity"],
            "max(score) AS score",
            "count(*) AS n",
        ),
        "coalesce(avg(score), 1D) AS mean_score",
    )
    temperature = _START_TEMPERATURE * bid_metrics["mean_score"]
    prices = Lookup(
        aggregate(
            bids,
            [*PACING_KEY, "capacity"],
            "sum(n) AS n_offers",
            "avg(score) * greatest(1 - capacity / count(*), 0D) AS price",
        ).selectExpr("*", "0D AS velocity", "0 AS streak")
    )
    lower_bound = 0.0
    for _ in range(max_passes):
        demand = Lookup(
            _compute_demand(bids, prices, temperature),
            "coalesce(sum(capacity * price + surplus), 0D) AS upper_bound",
            "coalesce(sum(value * least(capacity / demand, 1D)), 0D) AS assigned",
            "sum(surplus + price * demand - value) AS smoothing_loss",
        )
        upper_bound = demand.measured["upper_bound"]
        feasible_score = demand.measured["assigned"]
        lower_bound = max(lower_bound, feasible_score)
        if upper_bound <= (1 + tolerance) * lower_bound:
            return demand.rows.select(*PACING_KEY, "capacity", "n_offers", "price")
        prices = _update_prices(demand, temperature)
        # Low temperatures slow convergence, so anneal only while smoothing adds much to the gap.
        smoothing_loss = demand.measured["smoothing_loss"]
        if smoothing_loss > max(
            (upper_bound - feasible_score) / 4, _COOLING_RATE * tolerance * lower_bound
        ):
            temperature *= _COOLING_RATE
    raise RuntimeError(
        f"prices did not clear to within {tolerance:.2%} in {max_passes} passes"
    )


def _compute_demand(bids: DataFrame, prices: Lookup, temperature: float) -> DataFrame:
    """Return each key's state with its softmax demand, that demand's score and slope, and surplus.

    Bids are unique per user and key, which bounds the size of each user's window partition.
    """
    user_window = "OVER (PARTITION BY user_id)"
    shares = (
        prices.narrowed(*PACING_KEY, "price")
        .join(bids.select("user_id", *PACING_KEY, "score"), PACING_KEY)
        .selectExpr("*", f"greatest(max(score - price) {user_window}, 0D) AS best")
        .selectExpr("*", f"exp((score - price - best) / {temperature!r}D) AS weight")
        .selectExpr(
            *PACING_KEY,
            "score",
            f"weight / (sum(weight) {user_window} + exp(-best / {temperature!r}D)) AS share",
            f"best / count(*) {user_window} AS surplus",
        )
    )
    return aggregate(
        shares.unionByName(prices.rows, allowMissingColumns=True),
        PACING_KEY,
        *agg_exprs("max", _STATE_COLUMNS),
        "greatest(sum(share), 1e-100) AS demand",
        "greatest(sum(share * (1 - share)), 1e-100) AS slope",
        "sum(share * score) AS value",
        "sum(surplus) AS surplus",
    )


def _update_prices(demand: Lookup, temperature: float) -> Lookup:
    """Apply a clipped Newton step with momentum. A reversal resets momentum and halves the step."""
    newton_step = "ln(demand / capacity) * demand / slope"
    step = f"({temperature!r}D * least(greatest({newton_step}, -{_TRUST_RADIUS}), {_TRUST_RADIUS}))"
    streak = f"if({step} * velocity > 0, streak + 1, 0)"
    delta = f"{step} / if({step} * velocity < 0, 2, 1) + velocity * {streak} / ({streak} + 2)"
    new_price = f"if(n_offers > capacity, greatest(price + {delta}, 0D), 0D)"
    return demand.narrowed(
        *PACING_KEY,
        "capacity",
        "n_offers",
        f"{new_price} AS price",
        f"{new_price} - price AS velocity",
        f"{streak} AS streak",
    )
