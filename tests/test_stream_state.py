"""Tests for streaming state stored in catalog tables and for state retention."""

import uuid

import pytest

from pacewright.operators.controllers import KNAPSACK
from pacewright.plans import streams
from pacewright.sources.folders import Folder
from pacewright.sources.tables import TableLocations
from pacewright.sources.warehouse import Named, create_database
from pacewright.state.controllers import ControllerState
from pacewright.state.models import ModelState
from tests.brute_force import check_result
from tests.comparison import assert_same_rows, collect_rows, run_reference_sql
from tests.made_up import append_input, make_df, write_tables

DAYS = [f"2024110{day}150000" for day in range(1, 6)]
CATALOG = [(1, 0, "a,b", "s", ts) for ts in DAYS]
FEEDBACK = [
    {
        "impression_id": i,
        "template_id": "a:s",
        "feature": f"{i},1",
        "is_clicked": i % 2,
        "ts": ts,
    }
    for i, ts in enumerate([*DAYS, DAYS[3]])
]
PLAN = [
    (1, 1000, 500, f"2024111{day}", 1, minute) for day in range(4) for minute in (0, 15)
]
# The last report arrives late: it is dated one day before the latest report.
REPORTS = [(1, 10, f"2024111{day}", 17, 0, day, None) for day in (2, 3, 5, 4)]


@pytest.fixture
def database(spark, tmp_path):
    name = Named(f"test_{uuid.uuid4().hex}")
    create_database(name, Folder(spark, tmp_path / "warehouse"))
    return name


def collect_timestamps(df):
    return sorted(row.ts for row in df.select("ts").distinct().collect())


@pytest.mark.parametrize("named", [True, False])
def test_models_expire_by_feedback_time_and_include_late_rows(
    spark, tmp_path, folder, database, named
):
    data_dir = write_tables(
        tmp_path / "data", template_catalog=CATALOG, feedback=FEEDBACK
    )
    locations = {"feedback": str(tmp_path / "inbox")}
    inputs = TableLocations(
        data_dir, locations | ({"linucb_state": database / "models"} if named else {})
    )
    for rows, retained_days in (
        (FEEDBACK[:1], DAYS),
        (FEEDBACK[1:5], DAYS[2:]),
        (FEEDBACK[5:], DAYS[2:]),
    ):
        append_input(make_df(spark, "feedback", rows), inputs, "feedback")
        latest_df = streams.linucb_stream(
            spark, inputs, keep_days=1, state_dir=folder.path
        )
        state_df = (
            spark.table(f"{database}.models") if named else ModelState(folder).read()
        )
        assert collect_timestamps(state_df) == retained_days
    check_result("linucb_stream", collect_rows(latest_df), data_dir)
    assert (folder / "linucb_state").exists() != named


def test_prices_are_corrected_and_expire_in_catalog_table(
    spark, tmp_path, folder, database
):
    data_dir = write_tables(tmp_path / "data", delivery_plan=PLAN, consumption=REPORTS)
    locations = {
        "consumption": str(tmp_path / "inbox"),
        "pid_state": database / "prices",
    }
    inputs = TableLocations(data_dir, locations)
    for rows in (REPORTS[:3], REPORTS[3:]):
        append_input(make_df(spark, "consumption", rows), inputs, "consumption")
        streams.pid_stream(spark, inputs, keep_days=1, state_dir=folder.path)
    all_rows = run_reference_sql(data_dir, "pid_stream")
    retained_rows = [row for row in all_rows if row["ts"] >= "20241113171500"]
    assert 0 < len(retained_rows) < len(all_rows)
    assert_same_rows(collect_rows(spark.table(f"{database}.prices")), retained_rows)


def test_continuous_refresh_updates_three_catalog_tables(
    spark, tmp_path, folder, database
):
    data_dir = write_tables(
        tmp_path / "data",
        delivery_plan=[
            (1, 1000, 500, "20241110", *slot) for slot in ((1, 0), (23, 45))
        ],
        consumption=REPORTS[:1],
        template_catalog=CATALOG,
        feedback=FEEDBACK,
    )
    tables = {
        name: database / name
        for name in ("pid_state", "knapsack_state", "linucb_state")
    }
    result = streams.continuous_refresh(
        spark, TableLocations(data_dir, tables), state_dir=folder.path
    )
    check_result("continuous_refresh", collect_rows(result), data_dir)
    assert not any(spark.table(str(table)).isEmpty() for table in tables.values())
    assert not ControllerState(KNAPSACK, folder).partitions()


def test_stream_fails_fast_when_retention_cannot_be_applied(spark, tmp_path, database):
    state_df = make_df(spark, "pid_state", [(1, 10, 0.5, 1, 1, "20240101000000")])
    state_df.write.partitionBy("ts").saveAsTable(f"{database}.managed")
    data_dir = write_tables(tmp_path / "data", delivery_plan=PLAN, consumption=REPORTS)
    inputs = TableLocations(data_dir, {"pid_state": database / "managed"})
    with pytest.raises(ValueError, match="would delete its files"):
        streams.pid_stream(spark, inputs, keep_days=7)
    with pytest.raises(ValueError, match="-1 days"):
        streams.pid_stream(spark, data_dir, keep_days=-1)
    assert spark.table(f"{database}.managed").count() == 1
