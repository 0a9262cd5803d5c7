"""Test that expired snapshots are hidden from all readers and that jobs needing them fail."""

import uuid
from pathlib import Path

import pytest

from pacewright.operators.controllers import KNAPSACK, PID
from pacewright.plans import (
    model_reports,
    models,
    operations,
    pacing,
    pacing_reports,
    streams,
)
from pacewright.plans.registry import get_all_jobs
from pacewright.sources.folders import Folder
from pacewright.sources.partitioned import READY_MARKER, SnapshotTable
from pacewright.sources.snapshots import SnapshotExpiredError
from pacewright.sources.tables import (
    TableLocations,
    read_latest,
    read_span,
    read_table,
    list_table_timestamps,
)
from pacewright.sources.warehouse import Named, create_database
from pacewright.state.controllers import ControllerState
from pacewright.state.store import StateStore
from pacewright.state.view import StateView
from tests.made_up import make_df, write_tables
from tests.stops import list_data_files, stop_after

SNAPSHOT_TIMESTAMPS = ["20241001000000", "20241002000000", "20241003000000"]


@pytest.fixture
def table(spark, folder):
    state = ControllerState(PID, folder)
    state.replace(
        make_df(
            spark, "pid_state", [{"job_id": 1, "ts": ts} for ts in SNAPSHOT_TIMESTAMPS]
        )
    )
    return state


def read_published_snapshots(table):
    """Read snapshot timestamps directly from the ready marker, as an external consumer would."""
    return Path(table.folder.path, READY_MARKER).read_text().split()


def test_expired_snapshot_is_hidden_from_all_readers(spark, table):
    expired, *retained = SNAPSHOT_TIMESTAMPS
    assert read_published_snapshots(table) == SNAPSHOT_TIMESTAMPS
    table.expire(retained[0])
    assert read_published_snapshots(table) == table.partitions() == retained
    assert table.snapshot(expired).isEmpty() and table.history([expired]).isEmpty()
    assert table.newest(through=expired) is None

    read_args = (
        spark,
        TableLocations("", {"pid_state": table.folder.path}),
        "pid_state",
    )
    assert list_table_timestamps(*read_args) == sorted(
        row.ts for row in read_table(*read_args).collect()
    )
    assert (
        list_table_timestamps(*read_args) == retained
        and read_span(*read_args, None, expired).isEmpty()
    )
    assert read_latest(*read_args, before=retained[0])[0] is None


def test_writes_do_not_restore_expired_snapshot(spark, table):
    table.expire(SNAPSHOT_TIMESTAMPS[1])
    files_before = list_data_files(table.folder)
    expired_df = make_df(spark, "pid_state", [{"ts": SNAPSHOT_TIMESTAMPS[0]}])
    with pytest.raises(SnapshotExpiredError):
        table.write_snapshot(expired_df, SNAPSHOT_TIMESTAMPS[0])
    table.replace(expired_df, covering=SNAPSHOT_TIMESTAMPS[:1])
    table.seed(expired_df)
    assert (
        list_data_files(table.folder) == files_before
        and read_published_snapshots(table) == SNAPSHOT_TIMESTAMPS[1:]
    )


def test_ready_marker_is_repaired_after_failure(spark, table):
    with stop_after(SnapshotTable, "record"):
        table.expire(SNAPSHOT_TIMESTAMPS[1])
    assert table.partitions() == SNAPSHOT_TIMESTAMPS[1:]
    table.expire(SNAPSHOT_TIMESTAMPS[1])
    assert read_published_snapshots(table) == SNAPSHOT_TIMESTAMPS[1:]

    snapshot_df = make_df(spark, "pid_state", [{"job_id": 1}])
    with stop_after(Folder, "mark"):
        table.write_snapshot(snapshot_df, "20241004000000")
    table.write_snapshot(snapshot_df, "20241005000000")
    table.write_snapshot(snapshot_df.limit(0), SNAPSHOT_TIMESTAMPS[2])
    assert read_published_snapshots(table) == [
        SNAPSHOT_TIMESTAMPS[1],
        "20241004000000",
        "20241005000000",
    ]


def test_jobs_do_not_return_or_recompute_expired_snapshots(spark, one_day_dir, folder):
    options = {"state_dir": folder.path}
    retained_ts = "20241102210000"
    models.linucb_update(spark, one_day_dir, **options)
    pacing.knapsack_update(spark, one_day_dir, **options)
    assert not models.snapshot_export(
        spark, one_day_dir, tick="20241019150000", **options
    ).isEmpty()
    operations.state_retention(spark, one_day_dir, tick="20241201000000", **options)

    with pytest.raises(ValueError, match="no models for tick"):
        models.snapshot_export(spark, one_day_dir, tick="20241019150000", **options)
    model_audit_df = model_reports.model_audit(spark, one_day_dir, **options)
    assert {row.ts for row in model_audit_df.collect()} == {retained_ts}
    assert model_reports.model_drift(spark, one_day_dir, **options).isEmpty()
    state_audit_df = pacing_reports.state_audit(spark, one_day_dir, **options)
    assert (
        state_audit_df.filter("ts < '20241103110000'")
        .groupBy("ts")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    for update_job in (models.linucb_update, pacing.knapsack_update):
        with pytest.raises(SnapshotExpiredError):
            update_job(spark, one_day_dir, **options)


@pytest.mark.parametrize("place", ["state folder", "input folder", "named table"])
def test_as_of_read_raises_when_snapshot_has_expired(spark, tmp_path, folder, place):
    data_dir = write_tables(
        tmp_path / "data", pid_state=[{"ts": ts} for ts in SNAPSHOT_TIMESTAMPS]
    )
    if place == "named table":
        database = Named(f"test_{uuid.uuid4().hex}")
        create_database(database, folder / "warehouse")
        data_dir = TableLocations(data_dir, {"pid_state": database / "prices"})
    store = StateStore(spark, data_dir, folder.path)
    table = store.controller(PID, None)
    view = store.view()
    table.replace(
        make_df(spark, "pid_state", [{"ts": ts} for ts in SNAPSHOT_TIMESTAMPS])
    )
    if place == "input folder":
        view = StateView(spark, TableLocations("", {"pid_state": table.folder.path}))
    assert view.in_force("pid_state", before=SNAPSHOT_TIMESTAMPS[0])[0] is None

    table.expire("20241001120000")
    for bound in (
        {"before": SNAPSHOT_TIMESTAMPS[1]},
        {"through": SNAPSHOT_TIMESTAMPS[0]},
        {"through": "20241001180000"},
    ):
        with pytest.raises(SnapshotExpiredError, match="before 20241001120000"):
            view.in_force("pid_state", **bound)
    assert (
        view.in_force("pid_state", through=SNAPSHOT_TIMESTAMPS[1])[0]
        == SNAPSHOT_TIMESTAMPS[1]
    )
    assert view.during(
        "pid_state", SNAPSHOT_TIMESTAMPS[0], SNAPSHOT_TIMESTAMPS[1]
    ).stamps == [SNAPSHOT_TIMESTAMPS[1]]
    table.expire("20241004000000", keep_newest=False)
    assert view.in_force("pid_state", before="20241005000000")[0] is None


def test_rerun_for_expired_tick_raises_and_preserves_published_output(
    spark, one_day_dir, folder
):
    jobs = get_all_jobs()
    options = {"state_dir": folder.path}
    assert not jobs["dual_publish"](spark, one_day_dir, **options).isEmpty()
    assert not jobs["paced_allocation"](spark, one_day_dir, **options).isEmpty()
    knapsack_state = StateStore(spark, one_day_dir, folder.path).controller(KNAPSACK)
    knapsack_state.write_snapshot(
        knapsack_state.snapshot(knapsack_state.newest()), "20241201000000"
    )
    knapsack_state.expire("20241124000000")
    files_before = list_data_files(folder)
    for name in (
        "dual_publish",
        "paced_allocation",
        "capped_allocation",
        "allocation_stream",
    ):
        with pytest.raises(SnapshotExpiredError, match="knapsack_state"):
            jobs[name](spark, one_day_dir, **options)
    assert list_data_files(folder) == files_before


def test_model_promotion_fails_when_previous_snapshot_has_expired(
    spark, sample_dir, folder
):
    table = StateStore(spark, sample_dir, folder.path).models(name="wide_state", dim=13)
    latest_ts = table.expire("20241201000000")
    with pytest.raises(SnapshotExpiredError, match="wide_state"):
        get_all_jobs()["model_promotion"](
            spark, sample_dir, tick=latest_ts, state_dir=folder.path
        )
    assert not (folder / "served_models").exists()


def test_initial_refresh_does_not_copy_snapshots_outside_retention(
    spark, one_day_dir, folder
):
    report = operations.scheduled_refresh(
        spark, one_day_dir, state_dir=folder.path
    ).collect()
    for name in operations.RETENTION_DAYS:
        partitions_on_disk = {
            entry.name[3:] for entry in Path(folder.path, name).glob("ts=*")
        }
        assert partitions_on_disk == {
            row.ts for row in report if row.state_table == name
        }


def test_stream_skips_expired_ticks(spark, tmp_path, folder):
    plan_rows = [(job_id, 1000, 900, "20241031", 23, 45) for job_id in (1, 2)]
    reports_dir = tmp_path / "reports"
    inputs = TableLocations(
        write_tables(tmp_path, delivery_plan=plan_rows),
        {"consumption": str(reports_dir)},
    )

    def ingest_reports(*slots):
        rows = [(1, 10, "20241102", *slot, 5, None) for slot in slots]
        make_df(spark, "consumption", rows).write.parquet(str(reports_dir), "append")
        return streams.knapsack_stream(spark, inputs, state_dir=folder.path)

    ingest_reports((16, 0))
    state = ControllerState(KNAPSACK, folder)
    state.expire("20241102154500")
    files_before = list_data_files(state.folder)
    tick_times = {row.ts[8:12] for row in ingest_reports((15, 0), (16, 15)).collect()}
    assert (
        tick_times == {"1545", "1600", "1615"}
        and list_data_files(state.folder) > files_before
    )
