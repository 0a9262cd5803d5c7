"""Scalability tests: physical plan shapes, and correctness when hot keys are salted."""

import re

import pytest

from pacewright.functions.clock import DEFAULT_CLOCK
from pacewright.operators.controllers import KNAPSACK, PID
from pacewright.operators.feedback import arm_sums
from pacewright.operators.linucb import linucb_step
from pacewright.operators.skew import Lookup, KeySharder
from pacewright.operators.timeline import latest_snapshot
from pacewright.plans.inputs import read_latest_models, read_pacing_inputs
from pacewright.plans.registry import get_all_jobs
from pacewright.session import configured
from pacewright.sources.tables import TableLocations, read_table, get_time_column
from tests.brute_force import check_result
from tests.comparison import collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "controller", [PID, KNAPSACK], ids=lambda controller: controller.name
)
def test_single_tick_pushes_down_slot_filters(spark, sample_dir, plan_of, controller):
    tick = DEFAULT_CLOCK.tick("20241103110000")
    plan = plan_of(controller.step(read_pacing_inputs(spark, sample_dir), tick, None))
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    for day, hour in (("20241031", 20 if controller is PID else 23), ("20241103", 11)):
        assert any(
            f"EqualTo(ds,{day})" in line and f"EqualTo(hh,{hour})" in line
            for line in pushed_filters
        )


def test_pid_history_uses_two_shuffles(spark, sample_dir, plan_of):
    inputs = read_pacing_inputs(spark, sample_dir)
    plan = plan_of(PID.history(inputs, PID.ticks(inputs), None), "simple")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "controller", [PID, KNAPSACK], ids=lambda controller: controller.name
)
def test_resuming_from_large_snapshot_adds_no_shuffle(
    spark, sample_dir, plan_of, controller
):
    inputs = read_pacing_inputs(spark, sample_dir)
    previous_df = latest_snapshot(read_table(spark, sample_dir, controller.state_table))
    ticks = controller.ticks(inputs)[1:]
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        fresh_plan, resumed_plan = (
            plan_of(controller.history(inputs, ticks, initial_state), "simple")
            for initial_state in (None, previous_df)
        )
    assert resumed_plan.count("Exchange hashpartitioning") == fresh_plan.count(
        "Exchange hashpartitioning"
    )


def test_model_update_scans_three_feedback_columns_once_in_jvm(
    spark, sample_dir, plan_of
):
    _, previous_df = read_latest_models(spark, sample_dir)
    catalog_df = latest_snapshot(read_table(spark, sample_dir, "template_catalog"))
    sums_df = arm_sums(read_table(spark, sample_dir, "feedback"))
    plan = plan_of(linucb_step(catalog_df, sums_df, previous_df))
    assert re.findall(r"ReadSchema: (.*feature.*)", plan) == [
        "struct<template_id:string,feature:string,is_clicked:bigint>"
    ]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["linucb_update", "parameter_refresh"])
def test_update_prunes_older_feedback_partitions(spark, one_day_dir, tmp_path, name):
    feedback_dir = tmp_path / "feedback"
    read_table(spark, one_day_dir, "feedback").write.partitionBy("ts").parquet(
        str(feedback_dir)
    )
    # Deliberately corrupt file: any scan of the history would fail on it.
    (feedback_dir / "ts=20241102150000/unreadable.parquet").write_text("not Parquet")
    result_df = get_all_jobs()[name](
        spark, TableLocations(one_day_dir, {"feedback": str(feedback_dir)})
    )
    check_result(name, collect_rows(result_df), one_day_dir)


@pytest.mark.parametrize("name", ["parameter_refresh", "linucb_catch_up", "best_arm"])
def test_tick_skips_file_listing_for_older_partitions(
    spark, one_day_dir, tmp_path, name
):
    partitioned_tables = (
        "feedback",
        "template_catalog",
        "delivery_plan",
        "consumption",
    )
    for table in partitioned_tables:
        column = get_time_column(table)
        path = tmp_path / table
        read_table(spark, one_day_dir, table).write.partitionBy(column).parquet(
            str(path)
        )
        # Deliberately invalid layout: partition discovery fails if Spark lists this directory.
        invalid_partition = (
            path / f"{column}=20200101{'000000' * (column == 'ts')}" / "stray=1"
        )
        invalid_partition.mkdir(parents=True)
        (invalid_partition / "part.parquet").write_text("not Parquet")
    inputs = TableLocations(
        one_day_dir, {table: str(tmp_path / table) for table in partitioned_tables}
    )
    with pytest.raises(Exception, match="Conflicting partition column names"):
        read_table(spark, inputs, "feedback")
    check_result(name, collect_rows(get_all_jobs()[name](spark, inputs)), one_day_dir)


def test_policy_value_avoids_sorting_scores_and_exploding_duplicates(
    spark, sample_dir, plan_of
):
    plan = plan_of(get_all_jobs()["policy_value"](spark, sample_dir), "simple")
    assert "Sort" not in plan[: plan.index("FlatMapCoGroupsInArrow")]
    assert "n_copies" not in plan and "SortAggregate" not in plan


def test_best_arm_shuffles_only_candidates_once(spark, sample_dir, plan_of):
    plan = plan_of(get_all_jobs()["best_arm"](spark, sample_dir), "simple")
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("BroadcastHashJoin") < plan.index("Exchange hashpartitioning")


@pytest.mark.parametrize(
    "name", ["arm_statistics", "policy_match", "best_arm", "pacing_errors"]
)
def test_generated_code_stays_under_jit_method_size_limit(
    spark, sample_dir, plan_of, name
):
    result_df = get_all_jobs()[name](spark, sample_dir)
    result_df.collect()
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result_df, "codegen"))
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.usefixtures("tiny_shards")
def test_duplicate_and_null_keys_are_distributed_across_shards(spark):
    fact_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(-1, 50).selectExpr("id AS key", "id * 2 AS value")
    sharder = KeySharder(fact_df, ["key"])
    assert (
        sharder.deal(fact_df)
        .groupBy(*sharder.keys)
        .count()
        .groupBy()
        .max("count")
        .first()[0]
        < 60
    )
    joined_df = Lookup(lookup_df).join(fact_df, ["key"], "left")
    assert joined_df.count() == 3000
    assert joined_df.exceptAll(fact_df.join(lookup_df, "key", "left")).isEmpty()


@pytest.mark.usefixtures("tiny_shards")
@pytest.mark.parametrize(
    "name",
    [
        *("policy_match", "paced_allocation", "click_calibration", "wide_confidence"),
        *("policy_value", "serving_cycle", "model_promotion"),
    ],
)
def test_result_is_unchanged_without_broadcast_joins(spark, one_day_dir, name):
    check_result(
        name, collect_rows(get_all_jobs()[name](spark, one_day_dir)), one_day_dir
    )
