"""Tests for batch jobs that persist output: argument validation, idempotency and crash recovery."""

from itertools import pairwise

import pytest

from pacewright.functions.clock import DEFAULT_CLOCK
from pacewright.operators.controllers import KNAPSACK, PID
from pacewright.plans import loading, models, operations, pacing
from pacewright.plans.registry import get_all_jobs
from pacewright.sources.buckets import ConfigError
from pacewright.sources.folders import Folder
from pacewright.sources.partitioned import SnapshotTable
from pacewright.sources.tables import (
    SCHEMAS,
    TableLocations,
    read_table,
    resolve_table_path,
)
from pacewright.state.consumption import ConsumptionTable
from pacewright.state.controllers import ControllerState
from pacewright.state.models import ModelState
from tests.comparison import (
    assert_same_rows,
    run_duckdb,
    collect_rows,
    run_reference_sql,
)
from tests.made_up import make_df, write_tables
from tests.stops import list_data_files, stop_after

TICK = "20241103110000"
TICK_JOBS = [
    name for name, job in get_all_jobs().items() if "tick" in (job.__kwdefaults__ or {})
]


@pytest.mark.parametrize("name", TICK_JOBS)
def test_malformed_tick_is_rejected(spark, one_day_dir, name):
    with pytest.raises(ValueError, match="malformed"):
        get_all_jobs()[name](spark, one_day_dir, tick="20241103110700")


@pytest.mark.parametrize(
    "name",
    [
        "knapsack_update",
        "parameter_refresh",
        "pacing_restart",
        "pid_backfill",
        "knapsack_backfill",
    ],
)
def test_malformed_config_fails_before_anything_is_written(
    spark, tmp_path, folder, name
):
    data_dir = write_tables(tmp_path / "data", bucket_config=[("10:1:1:1:0",)])
    with pytest.raises(ConfigError):
        get_all_jobs()[name](spark, data_dir, state_dir=folder.path)
    assert not folder.exists()


def test_update_overwrites_only_its_tick_partition(spark, one_day_dir, folder):
    first_run = collect_rows(
        pacing.knapsack_update(spark, one_day_dir, state_dir=folder.path)
    )
    files_before = list_data_files(folder)
    second_run = collect_rows(
        pacing.knapsack_update(spark, one_day_dir, state_dir=folder.path)
    )
    assert_same_rows(second_run, first_run, rel=0, absolute=0)
    assert all(f"ts={TICK}" in name for name in files_before ^ list_data_files(folder))
    other_rows = run_duckdb(one_day_dir, f"FROM knapsack_state WHERE ts <> '{TICK}'")
    assert_same_rows(
        collect_rows(ControllerState(KNAPSACK, folder).read()), first_run + other_rows
    )


def test_update_continues_from_previous_stored_state(spark, one_day_dir, folder):
    for tick in (TICK, "20241103111500"):
        result_df = pacing.knapsack_update(
            spark, one_day_dir, tick=tick, state_dir=folder.path
        )
    reference_rows = run_reference_sql(one_day_dir, "knapsack_runs")
    expected = [
        row for row in reference_rows if (row.pop("since"), row["ts"]) == (TICK, tick)
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_refresh_is_idempotent_after_crash(spark, sample_dir, folder):
    with stop_after(
        SnapshotTable, "seed", when=lambda table, _: "linucb" in table.folder.path
    ):
        operations.parameter_refresh(spark, sample_dir, state_dir=folder.path)
    assert ControllerState(KNAPSACK, folder).newest() == "20241103150000"
    assert ModelState(folder).newest() == "20241102150000"
    report_df = operations.parameter_refresh(spark, sample_dir, state_dir=folder.path)
    assert_same_rows(
        collect_rows(report_df), run_reference_sql(sample_dir, "parameter_refresh")
    )


def test_restart_resumes_from_last_committed_snapshot(spark, one_day_dir, folder):
    restart_ts = "20241103104500"
    options = {"tick": restart_ts, "ticks_per_commit": 9, "state_dir": folder.path}
    uninterrupted = collect_rows(
        pacing.pacing_restart(spark, one_day_dir, tick=restart_ts)
    )
    ControllerState(PID, folder).seed(read_table(spark, one_day_dir, "pid_state"))
    with stop_after(
        Folder, "mark", when=lambda target, *_: "knapsack_state/_restart" in target.path
    ):
        pacing.pacing_restart(spark, one_day_dir, **options)
    committed_files = list_data_files(folder)

    assert_same_rows(
        collect_rows(pacing.pacing_restart(spark, one_day_dir, **options)),
        uninterrupted,
    )
    assert committed_files < list_data_files(folder)
    state_df = ControllerState(PID, folder).read()
    earlier_rows = run_duckdb(one_day_dir, f"FROM pid_state WHERE ts < '{restart_ts}'")
    assert_same_rows(
        collect_rows(state_df.filter(state_df.ts < restart_ts)), earlier_rows
    )
    assert state_df.count() == len(earlier_rows) + sum(
        row["controller"] == "pid" for row in uninterrupted
    )


def test_repair_persists_corrected_history_and_is_idempotent(
    spark, one_day_dir, folder
):
    assert pacing.late_report_repair(spark, one_day_dir, state_dir=folder.path).count()
    repaired_df = ControllerState(PID, folder).read()
    assert_same_rows(
        collect_rows(repaired_df), run_reference_sql(one_day_dir, "pid_backfill")
    )
    files_before = list_data_files(folder)
    assert pacing.late_report_repair(
        spark, one_day_dir, state_dir=folder.path
    ).isEmpty()
    assert list_data_files(folder) == files_before


def test_late_report_invalidates_only_remaining_ticks_of_its_day(folder):
    day_ticks = [
        DEFAULT_CLOCK.ticks_steered_by(day)[:3]
        for day in ("20240601", "20240602", "20240603")
    ]
    ticks = [tick for day in day_ticks for tick in day]
    state = ControllerState(PID, folder)
    state.replace(
        make_df(folder.spark, "pid_state", [{"ts": tick.ts} for tick in ticks])
    )
    assert state.outdated(ticks) == []
    assert state.outdated(ticks, [day_ticks[0][1].ts]) == day_ticks[0][1:]
    assert (
        state.outdated(ticks, [day_ticks[0][2].ts, day_ticks[2][1].ts])
        == day_ticks[0][2:] + day_ticks[2]
    )


def test_catch_up_applies_each_batch_exactly_once(spark, one_day_dir, folder):
    for tick in (
        "20241103030000",
        "20241105090000",
        "20241105210000",
        "20241105210000",
    ):
        result_df = models.linucb_catch_up(
            spark, one_day_dir, tick=tick, state_dir=folder.path
        )
    single_run_rows = [
        row
        for row in run_reference_sql(one_day_dir, "linucb_catch_up")
        if row["template_id"] == "ALL"
    ]
    # The last run found no new batch, so it reports the previous snapshot.
    expected = [row | {"feedback_ts": "20241105090000"} for row in single_run_rows]
    assert_same_rows(collect_rows(result_df.filter("template_id = 'ALL'")), expected)
    load_summary = run_reference_sql(one_day_dir, "feedback_load")
    backlog = [row for row in load_summary if "20241102150000" < row["ts"] <= tick]
    n_rejected = sum(row["n_rows"] for row in backlog if row["status"] != "ok")
    assert (
        sum(row.n_copies for row in ModelState(folder).rejected.read().collect())
        == n_rejected
    )


def test_retention_copies_only_retained_snapshots_and_is_idempotent(
    spark, one_day_dir, folder
):
    operations.state_retention(spark, one_day_dir, state_dir=folder.path)
    files_before = list_data_files(folder)
    operations.state_retention(spark, one_day_dir, state_dir=folder.path)
    assert list_data_files(folder) == files_before
    for name, cutoff in (
        ("pid_state", "20241027110000"),
        ("linucb_state", "20241020110000"),
    ):
        retained_df = SnapshotTable(
            folder / "retained" / TICK / name, SCHEMAS[name]
        ).read()
        assert_same_rows(
            collect_rows(retained_df),
            run_duckdb(one_day_dir, f"FROM {name} WHERE ts >= '{cutoff}'"),
        )


def test_reloading_batch_overwrites_it_in_feedback_and_quarantine(
    spark, tmp_path, folder
):
    def load_feedback(name, *rows):
        feedback = [
            {"impression_id": 1, "ts": ts, "feature": feature} for ts, feature in rows
        ]
        data_dir = write_tables(tmp_path / name, feedback=feedback)
        loading.feedback_load(spark, data_dir, state_dir=folder.path)

    load_feedback("first", ("1", "1,2"), ("1", "bad"), ("2", "3,4"), ("2", "5"))
    load_feedback("corrected", ("2", "5,6"))
    parsed_df = spark.read.parquet((folder / "feedback").path)
    assert sorted(parsed_df.select("f1", "f2").collect()) == [(1, 2), (5, 6)]
    quarantine_df = spark.read.parquet((folder / "feedback_quarantine").path)
    assert quarantine_df.select("feature", "status").collect() == [("bad", "malformed")]


def test_reloading_plan_day_overwrites_only_that_day(spark, tmp_path, folder):
    initial_plan = [
        (1, 9, 1, "20241101", 0, 0),
        (1, 9, 2, "20241102", 0, 0),
        (1, 9, 2, "20241102", 0, 7),
    ]
    for name, plan in (
        ("first", initial_plan),
        ("second", [(2, 9, 3, "20241102", 0, 0)]),
    ):
        data_dir = write_tables(tmp_path / name, delivery_plan=plan)
        loading.plan_load(spark, data_dir, state_dir=folder.path)
    slots_df = spark.read.parquet((folder / "delivery_plan").path)
    assert sorted(slots_df.select("job_id", "target_num").collect()) == [(1, 1), (2, 3)]
    assert spark.read.parquet((folder / "plan_quarantine").path).isEmpty()


def test_upsert_is_idempotent_regardless_of_batching(spark, one_day_dir, folder):
    loading.consumption_upsert(spark, one_day_dir, loads=2, state_dir=folder.path)
    files_before = list_data_files(folder / "consumption")
    loading.consumption_upsert(spark, one_day_dir, loads=2, state_dir=folder.path)
    assert list_data_files(folder / "consumption") == files_before

    merged_df = loading.consumption_upsert(
        spark, one_day_dir, loads=3, state_dir=folder.path
    )
    assert_same_rows(
        collect_rows(merged_df), run_reference_sql(one_day_dir, "consumption_upsert")
    )
    is_valid = "job_id IS NOT NULL AND iscons IS NOT NULL AND consumed_uv_num >= 0"
    rejected_sql = f"SELECT *, count(*) AS n_copies FROM consumption WHERE ({is_valid}) IS NOT TRUE"
    quarantine_rows = collect_rows(ConsumptionTable(folder).quarantine.read())
    assert_same_rows(
        quarantine_rows, run_duckdb(one_day_dir, f"{rejected_sql} GROUP BY ALL")
    )


def test_upsert_splits_single_slot_into_multiple_loads(spark, tmp_path, folder):
    reports = [(job_id, 10, "20241103", 11, 0, 5, None) for job_id in range(30)]
    data_dir = write_tables(tmp_path / "data", consumption=reports)
    assert (
        loading.consumption_upsert(spark, data_dir, state_dir=folder.path).count() == 30
    )
    assert len((folder / "consumption/merged").names()) == 3


def test_completed_restart_is_not_resumed(spark, tmp_path, folder):
    plan = [(1, 1000, 500, "20241031", hh, mm) for hh, mm in ((20, 0), (23, 45))]
    for consumed in (5, 20):
        reports = [(1, 10, "20241103", 11, 0, consumed, None)]
        data_dir = write_tables(
            tmp_path / str(consumed), delivery_plan=plan, consumption=reports
        )
        result_df = pacing.pacing_restart(spark, data_dir, state_dir=folder.path)
        shortfall_df = result_df.filter(f"ts = '{TICK}' AND iscons = 10").select(
            "shortfall"
        )
        assert shortfall_df.collect() == [(50 - consumed,)] * 2


def test_catch_up_without_new_batches_reports_previous_snapshot(
    spark, tmp_path, folder
):
    feedback = [{"template_id": "a:s", "feature": "1,1", "ts": "20241105210000"}]
    data_dir = write_tables(tmp_path / "data", feedback=feedback)
    for previous_ts, tick in pairwise(
        ["20241105210000", "20241105211500", "20241105213000"]
    ):
        result_df = models.linucb_catch_up(
            spark, data_dir, tick=tick, state_dir=folder.path
        )
        assert result_df.select("a00", "feedback_ts").collect() == [(2, previous_ts)]


@pytest.mark.parametrize(
    "name", ["pid_backfill", "knapsack_backfill", "linucb_backfill"]
)
def test_backfill_overwrites_previous_result(
    spark, one_day_dir, tmp_path, folder, name
):
    empty_dir = write_tables(tmp_path / "empty")
    overrides = {
        table: resolve_table_path(empty_dir, table)
        for table in ("consumption", "feedback")
    }
    get_all_jobs()[name](
        spark, TableLocations(one_day_dir, overrides), state_dir=folder.path
    )
    result_df = get_all_jobs()[name](spark, one_day_dir, state_dir=folder.path)
    assert_same_rows(collect_rows(result_df), run_reference_sql(one_day_dir, name))
