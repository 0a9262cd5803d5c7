"""Tests for jobs that use tables registered in Spark's in-memory catalog."""

import uuid
from pathlib import Path

import pytest

from pacewright.cli import main
from pacewright.operators.models import import_models
from pacewright.plans import models, operations, pacing, streams
from pacewright.plans.registry import get_all_jobs
from pacewright.plans.warehouse import register_tables, warehouse_refresh
from pacewright.sources.buckets import ConfigError
from pacewright.sources.folders import Folder
from pacewright.sources.tables import SCHEMAS, TableLocations, SchemaError, read_table
from pacewright.sources.warehouse import Named, CatalogSnapshotTable, create_database
from pacewright.state.models import ModelState
from tests.brute_force import check_result
from tests.comparison import assert_same_rows, run_duckdb, collect_rows
from tests.made_up import make_df, write_tables

SCHEMA = "n bigint, ts string"


@pytest.fixture
def database(spark, tmp_path):
    """Create an empty database at a path that requires quoting."""
    name = Named(f"test_{uuid.uuid4().hex}")
    create_database(name, Folder(spark, tmp_path / "it's here"))
    return name


def test_refresh_is_idempotent_and_leaves_input_files_unchanged(
    spark, one_day_dir, folder
):
    input_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(one_day_dir).rglob("*")
    }
    options = {"database": "rerun", "state_dir": folder.path}
    for _ in range(2):
        result = warehouse_refresh(spark, one_day_dir, **options)
        check_result("warehouse_refresh", collect_rows(result), one_day_dir)
    assert {
        path: path.stat().st_mtime_ns for path in Path(one_day_dir).rglob("*")
    } == input_mtimes
    assert_same_rows(
        collect_rows(spark.table("rerun.feedback")),
        run_duckdb(one_day_dir, "FROM feedback"),
    )
    assert spark.sql("SELECT min(ts) FROM rerun.pid_state").first() == (
        "20241027110000",
    )
    assert not spark.table("rerun.linucb_state_rejected").isEmpty()

    models.linucb_update(spark, one_day_dir, state_dir=folder.path)
    numeric_df = ModelState(folder).snapshot("20241102210000")
    parsed_df = import_models(
        spark.sql("FROM rerun.linucb_state SELECT * WHERE ts > '202411022'")
    )
    assert_same_rows(
        *(collect_rows(df.drop("feedback_ts")) for df in (parsed_df, numeric_df)),
        1e-13,
        1e-15,
    )


@pytest.mark.parametrize(
    "name", ["scheduled_refresh", "serving_cycle", "pacing_restart"]
)
def test_jobs_match_reference_on_partitioned_catalog_tables(
    spark, one_day_dir, tmp_path, folder, database, name
):
    partition_cols_by_table = {"feedback": ["ts"], "delivery_plan": ["ds", "hh"]}
    for table, partition_cols in partition_cols_by_table.items():
        df = read_table(spark, one_day_dir, table)
        df.write.partitionBy(*partition_cols).parquet(str(tmp_path / table))
    file_inputs = TableLocations(
        one_day_dir, {table: str(tmp_path / table) for table in partition_cols_by_table}
    )
    catalog_inputs = TableLocations(
        one_day_dir, register_tables(file_inputs, database, folder).tables
    )
    check_result(
        name, collect_rows(get_all_jobs()[name](spark, catalog_inputs)), one_day_dir
    )
    assert (
        spark.table(f"{database}.knapsack_state")
        .filter("ts = '20241103110000'")
        .count()
        > 3
    )


def test_update_creates_catalog_table_and_resumes_from_it(spark, tmp_path, database):
    plan = [(1, 1000, 500, "20241031", 20, minute) for minute in (0, 15)]
    make_df(spark, "delivery_plan", plan).write.saveAsTable(f"{database}.curves")
    for tick in ("20241103110000", "20241103111500"):
        main(
            [
                *("pid_update", write_tables(tmp_path / "data"), "--tick", tick),
                *("--table", "delivery_plan", f"warehouse:{database.name}.curves"),
                *("--table", "pid_state", f"warehouse:{database.name}.prices"),
            ]
        )
    duals = spark.sql(f"SELECT dual FROM {database}.prices ORDER BY ts").collect()
    assert [row.dual for row in duals] == pytest.approx([10e-6, 15e-6])


def test_write_overwrites_one_snapshot_and_failed_write_changes_nothing(
    spark, database
):
    table = CatalogSnapshotTable(spark, database / "t", SCHEMA)
    original_conf = spark.conf.getAll
    table.replace(make_df(spark, SCHEMA, [(1, "1"), (2, "2"), (3, "3")]))
    table.write_snapshot(table.snapshot("1").selectExpr("n + 10 AS n"), "2")
    table.write_snapshot(table.snapshot(None), "3")
    with pytest.raises(Exception, match="stopped on purpose"):
        table.write_snapshot(
            spark.range(1).selectExpr("raise_error('stopped on purpose') n"), "1"
        )
    assert sorted(spark.table(f"{database}.t").collect()) == [(1, "1"), (11, "2")]
    assert table.newest() == "2" and spark.conf.getAll == original_conf


def test_expired_snapshots_are_not_recovered_when_table_is_recreated(spark, database):
    table = CatalogSnapshotTable(spark, database / "t", SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, "1"), (2, "2")]))
    table.expire("2")
    assert spark.table(f"{database}.t").collect() == [(2, "2")]
    spark.sql(f"DROP TABLE {database}.t")
    assert "ts=1" in CatalogSnapshotTable(spark, database / "t", SCHEMA).folder.names()
    assert spark.table(f"{database}.t").collect() == [(2, "2")]


def test_rejects_invalid_tables_before_writing(spark, tmp_path, database, folder):
    def make_inputs(state_table):
        return TableLocations(
            write_tables(tmp_path / "data"), {"pid_state": database / state_table}
        )

    state_df = make_df(spark, "pid_state", [(1, 10, 0.5, 1, 1, "20240101000000")])
    state_df.drop("p_t").write.saveAsTable(f"{database}.narrow")
    state_df.write.saveAsTable(f"{database}.flat")
    state_df.write.partitionBy("ts").saveAsTable(f"{database}.managed")
    with pytest.raises(SchemaError, match="p_t is missing"):
        pacing.pid_update(spark, make_inputs("narrow"))
    with pytest.raises(ValueError, match="partitioned by ts"):
        pacing.pid_update(spark, make_inputs("flat"))
    with pytest.raises(ValueError, match="would delete its files"):
        operations.state_retention(spark, make_inputs("managed"))
    with pytest.raises(SchemaError, match="the warehouse has no"):
        pacing.pid_update(spark, database)
    with pytest.raises(ValueError, match="malformed table"):
        Named("a; DROP TABLE b")
    with pytest.raises(ConfigError):
        malformed_dir = write_tables(tmp_path / "malformed", bucket_config=[("10:1",)])
        warehouse_refresh(spark, malformed_dir, state_dir=folder.path)
    assert spark.table(f"{database}.managed").count() == 1 and not folder.exists()


def test_stream_reads_catalog_table_incrementally(spark, one_day_dir, database, folder):
    spark.sql(f"CREATE TABLE {database}.log ({SCHEMAS['feedback']}) USING parquet")
    for parity in (0, 1):
        batch_df = read_table(spark, one_day_dir, "feedback").filter(
            f"impression_id % 2 = {parity}"
        )
        batch_df.write.insertInto(f"{database}.log")
        inputs = TableLocations(one_day_dir, {"feedback": database / "log"})
        result = streams.arm_clicks_stream(spark, inputs, state_dir=folder.path)
    check_result("arm_clicks_stream", collect_rows(result), one_day_dir)
