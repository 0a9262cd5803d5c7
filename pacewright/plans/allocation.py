"""Jobs that score queued candidates and allocate messages to users.

When given the update jobs' ``state_dir``, they use the models and prices stored there.
"""

from pyspark.sql import DataFrame, SparkSession

from pacewright.functions.clock import DEFAULT_CLOCK
from pacewright.operators import allocation, clearing, scoring
from pacewright.operators.controllers import KNAPSACK
from pacewright.operators.scoring import ALPHA, build_offers
from pacewright.operators.skew import Lookup
from pacewright.plans.inputs import PACING_TICK, read_pacing_inputs
from pacewright.plans.registry import job
from pacewright.session import run_together
from pacewright.sources.folders import Folder, resolve_state_folder
from pacewright.sources.partitioned import SnapshotTable
from pacewright.sources.tables import (
    DataDir,
    check_schemas,
    read_latest,
    read_table,
    resolve_controller_inputs,
)
from pacewright.state.view import StateView


@job
def ucb_scores(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    alpha: float = ALPHA,
    state_dir: str | None = None,
) -> DataFrame:
    """Score every candidate against its campaign's arms: click rate plus exploration bonus."""
    active_arms = read_menu(StateView(spark, data_dir, state_dir), tick)
    return scoring.score_arms(
        read_table(spark, data_dir, "send_candidates"), active_arms, alpha
    )


@job
def best_arm(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    alpha: float = ALPHA,
    state_dir: str | None = None,
) -> DataFrame:
    """Select the arm with the highest upper confidence bound for each candidate."""
    active_arms = read_menu(StateView(spark, data_dir, state_dir), tick)
    candidates = read_table(spark, data_dir, "send_candidates").drop("queued_at")
    return scoring.select_best_arms(
        candidates, scoring.deduplicate_arms(active_arms), alpha
    )


@job
def paced_allocation(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Write the tick's send list: each user's offer with the highest score times dual price."""
    arms, prices = read_arms_and_prices(spark, data_dir, tick, state_dir)
    offers = build_offers(read_table(spark, data_dir, "send_candidates"), arms, prices)
    return write_send_list(offers, tick, resolve_state_folder(spark, state_dir)).drop(
        "score"
    )


@job
def capped_allocation(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Greedily allocate one message per user by score, up to each key's remaining capacity."""
    offers = _build_open_offers(StateView(spark, data_dir, state_dir), tick)
    return allocation.allocate_within_capacity(offers)


@job
def clearing_prices(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    state_dir: str | None = None,
) -> DataFrame:
    """Solve for the prices at which the queued audience fits every key's remaining budget."""
    return clearing.compute_clearing_prices(
        _build_open_offers(StateView(spark, data_dir, state_dir), tick)
    )


def read_arms_and_prices(
    spark: SparkSession, data_dir: DataDir, tick: str, state_dir: str | None
) -> list[Lookup]:
    """Validate the tick and input schemas, then read the arm and price lookups for a send list."""
    DEFAULT_CLOCK.tick(tick)
    input_tables = (
        "send_candidates",
        "template_catalog",
        "linucb_state",
        "knapsack_state",
    )
    check_schemas(spark, data_dir, *input_tables, tracking=True)
    state = StateView(spark, data_dir, state_dir)
    return run_together(
        spark,
        lambda: scoring.deduplicate_arms(read_menu(state, tick)),
        lambda: allocation.get_active_prices(
            state.newest("knapsack_state", before=tick)
        ),
    )


def read_menu(state: StateView, tick: str) -> DataFrame:
    """Read the active arms and their models as of ``tick``."""
    DEFAULT_CLOCK.tick(tick)
    (_, catalog), models = run_together(
        state.spark,
        lambda: read_latest(
            state.spark, state.data_dir, "template_catalog", through=tick
        ),
        lambda: state.newest("linucb_state", through=tick),
    )
    return scoring.build_arm_menu(catalog, models)


def write_send_list(priced_offers: DataFrame, tick: str, folder: Folder) -> DataFrame:
    """Overwrite the tick's send list with each user's best offer and return the stored rows."""
    schema = f"{allocation.SEND_SCHEMA}, score double, ts string"
    send_list_table = SnapshotTable(folder / "send_list", schema)
    offers = allocation.add_priority(priced_offers)
    send_list_table.write_snapshot(
        allocation.best_offer_per_user(offers, "score"), tick
    )
    return send_list_table.snapshot(tick).drop("ts")


def _build_open_offers(state: StateView, tick: str) -> DataFrame:
    parsed_tick = DEFAULT_CLOCK.tick(tick)
    spark = state.spark
    data_dir = state.data_dir

    def compute_capacities() -> Lookup:
        inputs = read_pacing_inputs(
            spark,
            resolve_controller_inputs(data_dir, KNAPSACK.name),
            span=(parsed_tick, parsed_tick),
        )
        previous_state = state.newest(KNAPSACK.state_table, before=tick)
        return allocation.get_remaining_capacities(
            KNAPSACK.step(inputs, parsed_tick, previous_state)
        )

    arms, capacities = run_together(
        spark,
        lambda: scoring.deduplicate_arms(read_menu(state, tick)),
        compute_capacities,
    )
    return build_offers(
        read_table(spark, data_dir, "send_candidates"), arms, capacities
    )
