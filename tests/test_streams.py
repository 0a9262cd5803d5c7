"""Tests for streams that fail before committing a batch and for out-of-order input."""

from dataclasses import replace
from datetime import datetime
from functools import partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pacewright.operators.controllers import KNAPSACK, PID
from pacewright.operators.models import entry_columns
from pacewright.plans import allocation, operations, streams
from pacewright.plans.inputs import read_pacing_inputs
from pacewright.session import configured
from pacewright.sources.partitioned import PartitionedTable
from pacewright.sources.tables import read_table, resolve_table_path
from pacewright.sources.warehouse import BucketedJournal
from pacewright.state.models import ModelState
from pacewright.streaming.monitors import ReachMonitor
from tests.comparison import assert_same_rows, collect_rows, run_reference_sql
from tests.made_up import append_input, make_df, inbox, write_tables
from tests.stops import list_data_files, stop_after

SENT_AT = datetime(2024, 11, 3, 10, 40)


@pytest.mark.parametrize(
    ("name", "source", "table"),
    [
        ("pid_stream", "consumption", "pid_state"),
        ("knapsack_stream", "consumption", "knapsack_state"),
        ("linucb_stream", "feedback", "linucb_state"),
        ("reach_stream", "feedback", "current"),
        ("arm_clicks_stream", "feedback", "current"),
        ("exhaustion_stream", "consumption", "current"),
        ("allocation_stream", "send_candidates", "layers"),
    ],
)
def test_new_files_are_counted_exactly_once_when_batch_is_replayed(
    spark, one_day_dir, tmp_path, folder, name, source, table
):
    job = getattr(streams, name)
    inputs = inbox(one_day_dir, tmp_path, source)
    first_df, second_df = read_table(spark, one_day_dir, source).randomSplit(
        [0.5, 0.5], seed=1
    )
    append_input(first_df, inputs, source)
    job(spark, inputs, state_dir=folder.path)
    append_input(second_df, inputs, source)
    with stop_after(
        PartitionedTable, "replace", when=lambda t, *_: t.folder.path.endswith(table)
    ):
        job(spark, inputs, state_dir=folder.path)
    assert_same_rows(
        collect_rows(job(spark, inputs, state_dir=folder.path)),
        run_reference_sql(one_day_dir, name),
    )


@pytest.mark.parametrize(
    "controller", [PID, KNAPSACK], ids=lambda controller: controller.name
)
def test_snapshots_reflect_out_of_order_reports(
    spark, one_day_dir, tmp_path, folder, controller
):
    pacing = read_pacing_inputs(spark, one_day_dir)
    name = f"{controller.name}_stream"
    job = getattr(streams, name)
    inputs = inbox(one_day_dir, tmp_path, "consumption")
    arrival_batch_expr = "if(hh >= 12, 0, 1 + pmod(hash(consumed_uv_num), 2))"
    for batch_id in (0, 1):
        append_input(
            pacing.consumption.filter(f"{arrival_batch_expr} = {batch_id}"),
            inputs,
            "consumption",
        )
    partial_inputs = replace(
        pacing, consumption=pacing.consumption.filter(f"{arrival_batch_expr} <= 1")
    )
    expected_interim = collect_rows(
        controller.history(partial_inputs, controller.ticks(pacing), None)
    )
    assert_same_rows(
        collect_rows(job(spark, inputs, batch_bytes=1, state_dir=folder.path)),
        expected_interim,
    )

    append_input(
        pacing.consumption.filter(f"{arrival_batch_expr} = 2"), inputs, "consumption"
    )
    assert_same_rows(
        collect_rows(job(spark, inputs, state_dir=folder.path)),
        run_reference_sql(one_day_dir, name),
    )
    assert (folder / "checkpoints" / name / "commits").names() == ["0", "1", "2"]


def test_handles_out_of_order_partitioned_feedback(
    spark, one_day_dir, tmp_path, folder
):
    feedback_df = read_table(spark, one_day_dir, "feedback")
    inputs = inbox(one_day_dir, tmp_path, "feedback")
    for negation in ("NOT", ""):
        batch_df = feedback_df.filter(
            f"{negation} (ts < '20241103100000' AND impression_id % 2 = 0)"
        )
        batch_df.write.mode("append").partitionBy("ts").parquet(
            resolve_table_path(inputs, "feedback")
        )
        streams.linucb_stream(spark, inputs, state_dir=folder.path)
    snapshots_df = ModelState(folder).read().filter("ts > '20241102150000'")
    history_df = snapshots_df.selectExpr("ts", "template_id", *entry_columns())
    assert_same_rows(
        collect_rows(history_df), run_reference_sql(one_day_dir, "linucb_backfill")
    )


def test_rejects_modified_single_file_source(spark, tmp_path, folder):
    feedback_rows = [(1, "a:s", "1,1", 1, 1, 10, 7, SENT_AT, "20241103110000")]
    data_dir = write_tables(tmp_path / "data", feedback=feedback_rows)
    for _ in range(2):
        hourly_df = streams.arm_clicks_stream(spark, data_dir, state_dir=folder.path)
        assert hourly_df.first().n_impressions == 1
    assert "state" not in (folder / "checkpoints/arm_clicks_stream").names()
    write_tables(tmp_path / "data", feedback=feedback_rows * 2)
    with pytest.raises(ValueError, match="has changed"):
        streams.arm_clicks_stream(spark, data_dir, state_dir=folder.path)


@pytest.mark.parametrize("name", ["reach_stream", "allocation_stream"])
def test_equal_sized_batches_write_equal_row_counts(
    spark, tmp_path, folder, monkeypatch, name
):
    source = "feedback" if name == "reach_stream" else "send_candidates"
    data_dir = write_tables(
        tmp_path / "data",
        template_catalog=[(1, 0, "a", "s", "20241103090000")],
        knapsack_state=[(1, 10, 5, 0.5, 0.1, 2.0, "20241103090000")],
    )
    inputs = inbox(data_dir, tmp_path, source)
    common_fields = {"job_id": 1, "iscons": 10, "feature": "1,1"}
    for user_ids in (range(start, start + 20) for start in range(0, 200, 20)):
        rows = [
            common_fields | {"user_id": i, "candidate_id": i, "sent_at": SENT_AT}
            for i in user_ids
        ]
        append_input(make_df(spark, source, rows), inputs, source)

    row_counts = []

    def write_and_count_rows(table, write, *args):
        existing_files = list_data_files(folder)
        write(table, *args)
        new_files = (
            Path(folder.path, file) for file in list_data_files(folder) - existing_files
        )
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in new_files))

    for table_cls, method in ((PartitionedTable, "_write"), (BucketedJournal, "add")):
        monkeypatch.setattr(
            table_cls,
            method,
            partialmethod(write_and_count_rows, getattr(table_cls, method)),
        )
    getattr(streams, name)(spark, inputs, batch_bytes=1, state_dir=folder.path)
    assert (
        row_counts == row_counts[: len(row_counts) // 10] * 10 and max(row_counts) == 20
    )


def test_reach_batch_does_not_shuffle_stored_users(spark, one_day_dir, folder, capsys):
    streams.reach_stream(spark, one_day_dir, state_dir=folder.path)
    monitor = ReachMonitor(folder)
    monitor.users.add = lambda new_users_df, _: new_users_df.explain()
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        monitor._count(read_table(spark, one_day_dir, "feedback"), 1)
    plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in plan
        and "Exchange" not in plan[: plan.index("reached_users")]
    )


def test_second_tick_gets_separate_send_list(spark, sample_dir, folder):
    second_tick_options = {"tick": "20241103151500", "state_dir": folder.path}
    streams.allocation_stream(spark, sample_dir, state_dir=folder.path)
    streams.allocation_stream(spark, sample_dir, **second_tick_options)
    operations.parameter_refresh(spark, sample_dir, state_dir=folder.path)
    streamed_df = streams.allocation_stream(
        spark, sample_dir, **second_tick_options
    ).drop("n_eligible")
    batch_df = allocation.paced_allocation(spark, sample_dir, **second_tick_options)
    assert_same_rows(collect_rows(streamed_df), collect_rows(batch_df))
