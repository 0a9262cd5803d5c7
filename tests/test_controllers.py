"""Test both controllers on hand-computed cases, and their histories against sequential steps."""

import pytest

from pacewright.functions.clock import DEFAULT_CLOCK
from pacewright.operators.controllers import KNAPSACK, PID
from pacewright.operators.pacing import PacingInputs
from pacewright.sources.buckets import parse_bucket_config
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import CONFIG, generate_edge_case_tables, make_df

NOON = "20240116040000"
MIDNIGHT = "20240115160000"

# Values are (target, count, previous (dual, shortfall, weight)). Every bucket's budget is 100.
CAMPAIGNS = {
    "behind": (495, 10, (1.0, 30, 0.5)),
    "unknown": (500, None, None),
    "spent": (500, 100, (1.0, 30, 0.5)),
    "ahead": (500, 60, (0.1, 30, 0.5)),
    "on target": (500, 50, None),
    "spent earlier": (500, 10, (0.0, -50, 0.0)),
    "no target": (None, 10, (1.0, 30, 0.5)),
}


def run_controller_step(spark, controller, ts, columns):
    plan_rows = [(99, 1000, 500, "20240113", 6, 0)]
    consumption_rows = []
    state_rows = []
    for job_id, (target, count, previous_state) in enumerate(CAMPAIGNS.values()):
        plan_rows += [
            (job_id, 1000, target, "20240113", *slot)
            for slot in ((0, 0), (12, 0), (23, 45))
        ]
        if count is not None:
            consumption_rows.append((job_id, 10, ts[:8], int(ts[8:10]), 0, count, None))
        if previous_state:
            values = dict(zip(("dual", "p_t", "theta"), previous_state, strict=True))
            state_rows.append({"job_id": job_id, "iscons": 10} | values)
    inputs = PacingInputs(
        make_df(spark, "delivery_plan", plan_rows),
        make_df(spark, "consumption", consumption_rows),
        parse_bucket_config("10:0.01:0.005:0.5:10"),
    )
    previous_state = make_df(spark, controller.state_table, state_rows)
    result_df = controller.step(inputs, DEFAULT_CLOCK.tick(ts), previous_state)
    return [
        tuple(row) for row in result_df.orderBy("job_id").select(*columns).collect()
    ]


@pytest.mark.parametrize(
    ("ts", "duals", "changes"),
    [
        (NOON, [1.45, 1.25, 0, -0.2, 0.5, 0.85, None], [10, 50, -80, -40, 0, 90, None]),
        (MIDNIGHT, [0.9, 1.0, 0, 0.4, 0.5, 0.9, None], [0] * 7),
    ],
)
def test_pid_step(spark, ts, duals, changes):
    dual, p_t, d_t = zip(
        *run_controller_step(spark, PID, ts, ["dual", "p_t", "d_t"]), strict=True
    )
    assert p_t == (40, 50, -50, -10, 0, 40, None)
    assert list(d_t) == changes
    assert list(dual) == pytest.approx(duals)


@pytest.mark.parametrize(
    ("ts", "weights", "duals"),
    [
        (
            NOON,
            [0.407164642, 0.830610731, 0, 0.5, 1, 0, 0.5],
            [1.686808969, 5.9035617, 1, 2, None, 1, 2],
        ),
        (
            MIDNIGHT,
            [0.814329283, 0.830610731, 0, 1, 1, 0.814329283, 1],
            [5.385878917, 5.9035617, 1, None, None, 5.385878917, None],
        ),
    ],
)
def test_knapsack_step(spark, ts, weights, duals):
    rows = run_controller_step(
        spark, KNAPSACK, ts, ["need_sent_cnt", "epsilon", "theta", "dual"]
    )
    shortfall, epsilon, theta, dual = map(list, zip(*rows, strict=True))
    assert shortfall == [40, 50, -50, -10, 0, 40, None]
    assert epsilon == pytest.approx(
        [0.22800447, 0.203933398, 0, 0, 0, 0.22800447, 0], abs=1e-9
    )
    assert theta == pytest.approx(weights, abs=1e-9)
    assert dual == pytest.approx(duals, abs=1e-9)


@pytest.mark.parametrize(
    "controller", [PID, KNAPSACK], ids=lambda controller: controller.name
)
def test_history_matches_sequential_steps_across_midnight(spark, controller):
    tables = generate_edge_case_tables(seed=1)
    inputs = PacingInputs(
        make_df(spark, "delivery_plan", tables["delivery_plan"]),
        make_df(spark, "consumption", tables["consumption"]),
        parse_bucket_config(CONFIG),
    )
    ticks = [
        t
        for t in controller.ticks(inputs)
        if "20241103143000" <= t.ts <= "20241103153000"
    ]
    snapshots = [
        [row for row in tables[controller.state_table] if row[-1] == "20241103104500"]
    ]
    for tick in ticks:
        previous_df = make_df(spark, controller.state_table, snapshots[-1])
        snapshots.append(collect_rows(controller.step(inputs, tick, previous_df)))

    history_df = controller.history(
        inputs, ticks, make_df(spark, controller.state_table, snapshots[0])
    )
    assert len(ticks) >= 4
    assert_same_rows(
        collect_rows(history_df),
        [row for rows in snapshots[1:] for row in rows],
        rel=1e-12,
    )


@pytest.mark.usefixtures("tiny_shards")
@pytest.mark.parametrize(
    "controller", [PID, KNAPSACK], ids=lambda controller: controller.name
)
def test_task_size_stays_bounded_with_many_campaigns(spark, controller):
    n_jobs = 60 * spark.sparkContext.defaultParallelism
    plan_rows = [(job_id, 1000, 500, "20240113", 23, 45) for job_id in range(n_jobs)]
    tables = make_df(spark, "delivery_plan", plan_rows), make_df(
        spark, "consumption", []
    )
    inputs = PacingInputs(*tables, parse_bucket_config(CONFIG))
    history_df = controller.history(inputs, controller.ticks(inputs)[-1:], None)
    task_ids = [
        row.task
        for row in history_df.selectExpr("*", "spark_partition_id() task").collect()
    ]
    assert len(task_ids) == 2 * n_jobs
    assert max(map(task_ids.count, set(task_ids))) <= 75
