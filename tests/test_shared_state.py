"""Tests for multiple jobs sharing one state directory, as they do in production."""

import pytest

from pacewright.operators.controllers import KNAPSACK
from pacewright.operators.models import import_models
from pacewright.plans import allocation, models, operations, pacing_reports
from pacewright.sources.published import read_published
from pacewright.sources.tables import TableLocations, resolve_table_path
from pacewright.state.controllers import ControllerState
from pacewright.state.models import ModelState
from tests.brute_force import check_result
from tests.comparison import assert_same_rows, collect_rows, run_reference_sql
from tests.made_up import write_tables
from tests.stops import list_data_files, stop_after

REFRESHED = "20241103150000"
NEXT_TICK = "20241103151500"


def test_downstream_jobs_read_refreshed_state(spark, sample_dir, folder):
    options = {"tick": NEXT_TICK, "state_dir": folder.path}
    stale_rows = collect_rows(allocation.best_arm(spark, sample_dir, **options))
    operations.parameter_refresh(
        spark, sample_dir, tick=REFRESHED, state_dir=folder.path
    )

    prices_df = operations.dual_publish(spark, sample_dir, **options)
    assert prices_df.selectExpr("min(pid_ts)", "min(knapsack_ts)").first() == (
        REFRESHED,
        REFRESHED,
    )
    scores_df = allocation.best_arm(spark, sample_dir, **options)
    assert not {row["score"] for row in stale_rows} & {
        row.score for row in scores_df.collect()
    }
    sent_df = allocation.paced_allocation(spark, sample_dir, **options)
    joined_df = sent_df.join(prices_df, ["job_id", "iscons"]).join(
        scores_df, "candidate_id"
    )
    assert (
        joined_df.filter("priority = score * knapsack_dual").count()
        == sent_df.count()
        > 0
    )

    audit_df = pacing_reports.state_audit(spark, sample_dir, state_dir=folder.path)
    assert audit_df.filter(audit_df.ts == REFRESHED).count() == 2
    retention_rows = operations.state_retention(spark, sample_dir, **options).collect()
    assert sum(row.ts == REFRESHED and row.kept for row in retention_rows) == 3
    retained_ts = sorted(
        row.ts
        for row in retention_rows
        if row.kept and row.state_table == "linucb_state"
    )
    assert (
        ModelState(folder).partitions() == retained_ts != ModelState(folder).folders()
    )


def test_scoring_uses_repaired_model(spark, tmp_path, folder):
    scaled_identity = "2,0,0,0,2,0,0,0,2"
    data_dir = write_tables(
        tmp_path / "data",
        template_catalog=[(1, 0, "a", "s", "20241103090000")],
        linucb_state=[
            (
                "a:s",
                scaled_identity,
                scaled_identity,
                "1,0,0",
                "9,0,0",
                "20241103090000",
            )
        ],
        send_candidates=[(1, 71, 1, 10, "0,0", None)],
    )
    assert (
        allocation.ucb_scores(spark, data_dir, state_dir=folder.path).first()["mean"]
        == 9
    )
    assert models.model_repair(spark, data_dir, state_dir=folder.path).count() == 1
    assert (
        allocation.ucb_scores(spark, data_dir, state_dir=folder.path).first()["mean"]
        == 0.5
    )
    assert models.model_repair(spark, data_dir, state_dir=folder.path).isEmpty()


def test_splitting_ticks_across_refreshes_gives_same_result(spark, one_day_dir, folder):
    def refresh(first_tick, last_tick):
        options = {"tick": first_tick, "last_tick": last_tick, "state_dir": folder.path}
        return operations.scheduled_refresh(spark, one_day_dir, **options)

    refresh("20241103110000", "20241103144500")
    with stop_after(ModelState, "run_versions"):
        refresh(REFRESHED, REFRESHED)
    refresh(REFRESHED, REFRESHED)
    files_before = list_data_files(folder / "linucb_state")
    refresh(NEXT_TICK, NEXT_TICK)
    assert list_data_files(folder / "linucb_state") == files_before
    check_result(
        "scheduled_refresh",
        collect_rows(refresh(REFRESHED, "20241105210000")),
        one_day_dir,
    )
    assert list_data_files(folder / "linucb_state") > files_before


@pytest.mark.parametrize(
    "job", [operations.scheduled_refresh, operations.serving_cycle]
)
def test_missed_midnight_tick_is_backfilled(spark, sample_dir, folder, job):
    for tick in ("20241103110000", NEXT_TICK):
        range_options = (
            {"last_tick": tick} if job is operations.scheduled_refresh else {}
        )
        job(spark, sample_dir, tick=tick, **range_options, state_dir=folder.path)
    reference_rows = [
        row
        for row in run_reference_sql(sample_dir, "knapsack_runs")
        if row["ts"] == NEXT_TICK
    ]
    uninterrupted = [
        row for row in reference_rows if row.pop("since") == "20241103110000"
    ]
    assert_same_rows(
        collect_rows(ControllerState(KNAPSACK, folder).snapshot(NEXT_TICK)),
        uninterrupted,
    )
    assert ModelState(folder).newest() == REFRESHED


def test_each_controller_can_have_its_own_plan(spark, tmp_path):
    def write_plan(n_campaigns):
        times = ((20, 0), (23, 45))
        slots = [
            (job_id, 9, 5, "20241031", *time)
            for job_id in range(n_campaigns)
            for time in times
        ]
        return write_tables(tmp_path / str(n_campaigns), delivery_plan=slots)

    inputs = TableLocations(
        write_plan(1),
        {"knapsack_plan": resolve_table_path(write_plan(3), "delivery_plan")},
    )
    report_df = operations.scheduled_refresh(spark, inputs, last_tick="20241103110000")
    row_counts = dict(report_df.select("state_table", "n_rows").collect())
    assert row_counts == {"pid_state": 2, "knapsack_state": 6}


def test_serving_cycle_recovers_from_crash(spark, one_day_dir, folder):
    with stop_after(operations, "publish"):
        operations.serving_cycle(spark, one_day_dir, state_dir=folder.path)
    result_df = operations.serving_cycle(spark, one_day_dir, state_dir=folder.path)
    check_result("serving_cycle", collect_rows(result_df), one_day_dir)
    published_df = read_published(folder / "dual_prices")
    assert published_df.selectExpr("max(knapsack_ts)").first() == ("20241103110000",)


def test_exports_do_not_modify_live_models(spark, one_day_dir, folder):
    models.linucb_update(spark, one_day_dir, state_dir=folder.path)
    files_before = list_data_files(folder / "linucb_state")
    retrained_df = models.model_export(spark, one_day_dir, state_dir=folder.path)
    check_result("model_export", collect_rows(retrained_df), one_day_dir)

    exported_df = models.snapshot_export(spark, one_day_dir, state_dir=folder.path)
    imported_df = import_models(exported_df)
    stored_df = ModelState(folder).snapshot("20241102210000")
    assert_same_rows(
        *(collect_rows(df.drop("feedback_ts")) for df in (imported_df, stored_df)), 0, 0
    )
    with pytest.raises(ValueError, match="no models for tick"):
        models.snapshot_export(
            spark, one_day_dir, tick=NEXT_TICK, state_dir=folder.path
        )
    assert list_data_files(folder / "linucb_state") == files_before


@pytest.mark.parametrize("dim", [1, 101, "13", 2.5])
def test_malformed_dimension_is_rejected(spark, one_day_dir, dim):
    with pytest.raises(ValueError, match="malformed dimension"):
        models.linucb_wide_update(spark, one_day_dir, dim=dim)
