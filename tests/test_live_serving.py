"""Test live serving with state written by other jobs, catalog tables and snapshot expiry."""

import uuid
from datetime import datetime

import pytest

from pacewright.operators.controllers import KNAPSACK
from pacewright.plans import operations, streams
from pacewright.sources.folders import Folder
from pacewright.sources.tables import SCHEMAS, TableLocations, read_table
from pacewright.sources.warehouse import Named, CatalogSnapshotTable, create_database
from pacewright.state.store import StateStore
from tests.brute_force import check_result
from tests.comparison import collect_rows
from tests.made_up import append_input, make_df, write_tables
from tests.stops import list_data_files
from tests.test_running_streams import staying_up

STATE_TABLES = ("pid_state", "knapsack_state", "linucb_state")


@pytest.fixture
def named(spark, tmp_path):
    """Create a new database and return a qualified name in it for each state table."""
    database = Named(f"test_{uuid.uuid4().hex}")
    create_database(database, Folder(spark, tmp_path / "warehouse"))
    return {name: database / name for name in STATE_TABLES}


def enqueue_candidates(spark, inputs, *times):
    """Append one candidate for campaign 1 at each given (day, hour, minute) in November 2024."""
    queued_times = [datetime(2024, 11, *time) for time in times]
    rows = [
        (int(f"{queued_at:%d%H%M}"), 7, 1, 10, "1,1", queued_at)
        for queued_at in queued_times
    ]
    append_input(make_df(spark, "live_candidates", rows), inputs, "live_candidates")


def price(ts, dual=2.0):
    return (1, 10, 5, 0.5, 0.1, dual, ts)


def test_running_query_picks_up_refreshed_state(spark, tmp_path, folder):
    versions = ("20241103090000", "20241103110000")
    clicks = [("a:s", 0), ("new:s", 1)] * 9
    data_dir = write_tables(
        tmp_path / "data",
        delivery_plan=[(job_id, 1000, 900, "20241031", 23, 45) for job_id in (1, 2)],
        knapsack_state=[price("20241103100000")],
        feedback=[
            (0, arm, "1,1", click, 1, 10, 9, None, versions[1]) for arm, click in clicks
        ],
    )
    incremental_tables = ("template_catalog", "live_candidates")
    inputs = TableLocations(
        data_dir, {name: str(tmp_path / name) for name in incremental_tables}
    )
    catalog_df = make_df(
        spark, "template_catalog", [(1, 0, "a", "s", ts) for ts in versions]
    )
    append_input(
        catalog_df.filter(catalog_df.ts == versions[0]), inputs, "template_catalog"
    )
    enqueue_candidates(spark, inputs, (3, 10, 20))
    with staying_up(spark, 1, streams.live_serving, inputs, state_dir=folder.path) as (
        wait_until_idle,
        log_future,
    ):
        wait_until_idle()
        assert folder.names() == ["serving"]
        new_version_df = catalog_df.filter(catalog_df.ts == versions[1]).replace(
            "a", "a,new"
        )
        append_input(new_version_df, inputs, "template_catalog")
        tick_range = {"tick": versions[1], "last_tick": versions[1]}
        operations.scheduled_refresh(spark, inputs, state_dir=folder.path, **tick_range)
        files_after_refresh = [list_data_files(folder / name) for name in STATE_TABLES]
        enqueue_candidates(spark, inputs, (3, 11, 14), (3, 11, 15))
        wait_until_idle()
    decisions_df = log_future.result().orderBy("candidate_id")
    assert decisions_df.select(
        "decision", "template_id", "model_ts", "price_ts"
    ).collect() == [
        ("send", "a:s", None, "20241103100000"),
        ("send", "new:s", versions[1], "20241103100000"),
        ("send", "new:s", versions[1], versions[1]),
    ]
    assert [
        list_data_files(folder / name) for name in STATE_TABLES
    ] == files_after_refresh


def test_serving_handles_updated_deleted_and_stale_prices_from_another_session(
    spark, tmp_path, folder, named
):
    data_dir = write_tables(
        tmp_path, template_catalog=[(1, 0, "a", "s", "20241103090000")]
    )
    table = named["knapsack_state"]
    inputs = TableLocations(
        data_dir, {"knapsack_state": table, "live_candidates": f"{tmp_path}/inbox"}
    )
    writer_session = spark.newSession()
    knapsack_state = StateStore(writer_session, inputs).controller(KNAPSACK)
    timestamps = ("20241103100000", "20241103101500")
    knapsack_state.replace(
        make_df(
            writer_session,
            "knapsack_state",
            [price(timestamps[0]), price(timestamps[1], 9.0)],
        )
    )
    enqueue_candidates(spark, inputs, (3, 10, 20))
    streams.live_serving(spark, inputs, max_price_ticks=3, state_dir=folder.path)

    knapsack_state.replace(
        make_df(writer_session, "knapsack_state", [price(timestamps[0], 4.0)]),
        covering=timestamps,
    )
    enqueue_candidates(spark, inputs, (3, 10, 59), (3, 11, 0))
    log_df = streams.live_serving(
        spark, inputs, max_price_ticks=3, state_dir=folder.path
    )
    decisions_df = log_df.orderBy("candidate_id").selectExpr(
        "decision", "price_ts", "priority / score"
    )
    assert decisions_df.collect() == [
        *[("send", timestamps[0], 4.0)] * 2,
        ("ineligible", None, None),
    ]
    with pytest.raises(ValueError, match="-1 ticks"):
        streams.live_serving(spark, inputs, max_price_ticks=-1)


def test_allocation_overwrites_invalid_catalog_table_snapshot_only_once(
    spark, one_day_dir, tmp_path, folder, named
):
    for name in STATE_TABLES[1:]:
        CatalogSnapshotTable(spark, named[name], SCHEMAS[name]).seed(
            read_table(spark, one_day_dir, name)
        )
    inputs = TableLocations(one_day_dir, named)
    invalid_df = make_df(
        spark, "knapsack_state", [price("20241103110000"), price("20241103110100")]
    )
    StateStore(spark, inputs).controller(KNAPSACK).replace(invalid_df)
    streams.live_allocation(spark, inputs, state_dir=folder.path)
    files_after_first_run = list_data_files(Folder(spark, tmp_path / "warehouse"))
    log_df = streams.live_allocation(spark, inputs, state_dir=folder.path)
    check_result("live_allocation", collect_rows(log_df), one_day_dir)
    assert (
        list_data_files(Folder(spark, tmp_path / "warehouse")) == files_after_first_run
    )
    assert not {*STATE_TABLES} & {*folder.names()}


def test_snapshot_expiry_follows_candidate_time_not_report_time(
    spark, tmp_path, folder
):
    days = (12, 13, 14, 15)
    data_dir = write_tables(
        tmp_path / "data",
        delivery_plan=[(job_id, 1000, 900, "20241114", 23, 45) for job_id in (1, 2)],
        consumption=[(1, 10, "20241116", 16, 15, 5, None)],
        template_catalog=[(1, 0, "a", "s", f"202411{day}090000") for day in days],
        knapsack_state=[price(f"202411{day}100000") for day in days],
    )
    inputs = TableLocations(data_dir, {"live_candidates": str(tmp_path / "inbox")})
    options = {"tick": "20241116160000", "keep_days": 1, "state_dir": folder.path}
    view = StateStore(spark, inputs, folder.path).view()
    # The last candidate arrives late, after the snapshots for its event time have expired.
    for times, oldest_day in (
        ([(12, 11)], 12),
        ([(12, 12), (15, 11)], 13),
        ([(12, 13)], 13),
    ):
        enqueue_candidates(spark, inputs, *times)
        log_df = streams.live_allocation(spark, inputs, **options)
        assert [view.stamps(name)[0][6:8] for name in STATE_TABLES[1:]] == [
            str(oldest_day)
        ] * 2
        assert view.stamps("knapsack_state")[-1] == "20241116161500"
    assert log_df.orderBy("candidate_id").select(
        "decision", "model_ts", "price_ts"
    ).collect() == [
        *[("send", "20241112090000", "20241112100000")] * 2,
        ("ineligible", None, None),
        ("send", "20241115090000", "20241115100000"),
    ]
