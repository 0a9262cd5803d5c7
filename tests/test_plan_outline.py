"""Tests that a stream derives its ticks and campaign counts from a single delivery plan scan."""

from dataclasses import replace
from math import log

import pytest

from pacewright.operators.controllers import KNAPSACK, PID
from pacewright.operators.pacing import PacingInputs, PlanDaySummary, outline_plan
from pacewright.sources.buckets import parse_bucket_config
from pacewright.sources.changing import StreamedTable
from pacewright.streaming import controllers
from pacewright.streaming.controllers import PacingStream
from tests.made_up import CONFIG, make_df

DAY = "20241031"
NEXT_DAY = "20241101"
EARLY_TICK = "20241102153000"

# Synthetic data: duplicates, null keys and amounts, and slots that no tick reads.
EDGE_CASE_PLAN = [
    (1, 1000, 300, DAY, 0, 15),
    (1, 1000, 900, DAY, 23, 45),
    (1, 1000, 900, DAY, 23, 45),
    (2, None, None, DAY, 23, 45),
    (3, 1000, 300, DAY, 0, 7),
    (4, 1000, 300, DAY, None, None),
    (None, 1000, 300, DAY, 0, 30),
    (1, 1000, 300, NEXT_DAY, 0, 15),
    (None, 1000, 900, NEXT_DAY, 23, 45),
    (None, 1000, 900, "20241102", 23, 45),
    (5, 1000, 300, None, 0, 7),
]


def make_streamed_plan(spark, folder, rows):
    plan = StreamedTable("delivery_plan", folder / "plan")
    plan.add(make_df(spark, "delivery_plan", rows), 0)
    return plan


def test_outline_counts_distinct_campaigns_across_all_slots(spark):
    assert outline_plan(make_df(spark, "delivery_plan", EDGE_CASE_PLAN)) == {
        DAY: PlanDaySummary({(0, 15), (23, 45), (0, 7), (None, None)}, 4),
        NEXT_DAY: PlanDaySummary({(0, 15)}, 1),
    }
    assert outline_plan(make_df(spark, "delivery_plan", [])) == {}


@pytest.mark.parametrize(
    "controller", [PID, KNAPSACK], ids=lambda controller: controller.name
)
def test_precomputed_outline_gives_same_ticks_and_prices(spark, controller):
    plan_df = make_df(spark, "delivery_plan", EDGE_CASE_PLAN)
    reports_df = make_df(spark, "consumption", [])
    base_inputs = PacingInputs(plan_df, reports_df, parse_bucket_config(CONFIG))
    inputs_with_outline = replace(base_inputs, outline=outline_plan(plan_df))
    ticks = controller.ticks(base_inputs)
    assert ticks and controller.ticks(inputs_with_outline) == ticks
    expected_df, actual_df = (
        controller.history(inputs, ticks, None).orderBy("ts", "job_id", "iscons")
        for inputs in (base_inputs, inputs_with_outline)
    )
    assert actual_df.collect() == expected_df.collect()


def test_rebuild_query_scans_plan_once(spark, folder, monkeypatch, capsys):
    plan = make_streamed_plan(spark, folder, EDGE_CASE_PLAN[:-1])
    stream = PacingStream([KNAPSACK], plan, parse_bucket_config(CONFIG), folder)
    monkeypatch.setattr(
        stream.states[KNAPSACK], "replace", lambda df: df.explain("formatted")
    )
    stream.advance(EARLY_TICK)
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("Location:")
    ]
    assert sum("/plan/" in line for line in scans) == 1


def test_campaign_added_to_processed_day_is_counted(spark, folder):
    buckets = parse_bucket_config(CONFIG)
    new_campaign_rows = [(6, 1000, 300, DAY, 0, 15)]
    plan = make_streamed_plan(spark, folder, EDGE_CASE_PLAN[:-1])
    stream = PacingStream([KNAPSACK], plan, buckets, folder)
    stream.advance(EARLY_TICK)
    epsilon_before = stream.states[KNAPSACK].read().groupBy().max("epsilon").first()[0]
    plan.add(make_df(spark, "delivery_plan", new_campaign_rows), 1)
    stream.advance()
    epsilon_after = stream.states[KNAPSACK].read().groupBy().max("epsilon").first()[0]
    assert (epsilon_after / epsilon_before) ** 2 == pytest.approx(log(5) / log(4))


def test_controllers_share_each_plan_outline_scan(spark, folder, monkeypatch):
    days_per_call = []

    def outline_plan_spy(plan_df):
        outline = outline_plan(plan_df)
        days_per_call.append(sorted(outline))
        return outline

    monkeypatch.setattr(controllers, "outline_plan", outline_plan_spy)
    plan = make_streamed_plan(spark, folder, [])
    stream = PacingStream([PID, KNAPSACK], plan, parse_bucket_config(CONFIG), folder)
    stream.advance()
    plan.add(make_df(spark, "delivery_plan", EDGE_CASE_PLAN[:-1]), 1)
    stream.advance(EARLY_TICK)
    plan.add(make_df(spark, "delivery_plan", [(6, 1000, 300, NEXT_DAY, 0, 15)]), 2)
    stream.advance()
    stream.advance()
    assert days_per_call == [[], [DAY, NEXT_DAY], [NEXT_DAY]]
    assert stream.states[PID].partitions() == ["20241102151500"]
    assert stream.states[KNAPSACK].newest() == EARLY_TICK
