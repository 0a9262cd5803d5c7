"""Tests for reading inputs and for table idempotency and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from pacewright.sources.folders import (
    materialize,
    get_shared_root,
    resolve_state_folder,
)
from pacewright.sources.merged import LayeredTable, MergedTable
from pacewright.sources.partitioned import Journal, PartitionedTable, SnapshotTable
from pacewright.sources.published import publish, read_published
from pacewright.sources.tables import SchemaError, read_validated, resolve_table_path
from tests.made_up import make_arrow_table, make_df
from tests.stops import list_data_files, stop_after

SCHEMA = "n bigint, ts string"


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after most tasks have written their output."""
    return spark.range(0, 40, 1, 4).selectExpr(
        "if(id = 39, raise_error('stopped on purpose'), id) AS n", "'2' AS ts"
    )


def test_reads_input_partitioned_by_day(spark, tmp_path):
    plan_df = make_df(spark, "delivery_plan", [(1, 5, 3, "20241031", 0, 15)])
    plan_df.write.partitionBy("ds", "hh").parquet(
        resolve_table_path(tmp_path, "delivery_plan")
    )
    assert read_validated(spark, tmp_path, "delivery_plan")[0].first().ds == "20241031"


def test_missing_and_mistyped_columns_are_reported(spark, tmp_path):
    arrow_table = make_arrow_table("template_id string, dim string, dot string", [])
    pq.write_table(arrow_table, resolve_table_path(tmp_path, "model_terms"))
    with pytest.raises(SchemaError, match="dim is string, not int; b_x is missing"):
        read_validated(spark, tmp_path, "model_terms")


def test_tracking_columns_are_required_only_on_request(spark, tmp_path):
    arrow_table = make_arrow_table(
        "template_id string, feature string, is_clicked bigint, ts string", []
    )
    pq.write_table(arrow_table, resolve_table_path(tmp_path, "feedback"))
    assert read_validated(spark, tmp_path, "feedback")[0].isEmpty()
    with pytest.raises(SchemaError, match="user_id is missing"):
        read_validated(spark, tmp_path, "feedback", tracking=True)


def test_replace_overwrites_only_target_partitions(spark, folder):
    table = SnapshotTable(folder, SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, "01"), (2, "02"), (3, "03")]))
    table.replace(make_df(spark, SCHEMA, [(9, "02")]), covering=["02", "03"])
    assert sorted(table.read().collect()) == [(1, "01"), (9, "02")]
    assert [table.newest(before) for before in (None, "02", "01")] == ["02", "01", None]


def test_failed_write_leaves_no_partial_snapshot(spark, folder):
    table = SnapshotTable(folder, SCHEMA)
    table.write_snapshot(make_df(spark, SCHEMA, [(1, "1")]), "1")
    with pytest.raises(Exception, match="stopped on purpose"):
        table.write_snapshot(make_failing_df(spark), "2")
    assert table.newest() == "1"
    assert table.read().collect() == [(1, "1")]


def test_partition_without_success_marker_is_ignored_until_rewritten(spark, folder):
    table = SnapshotTable(folder, SCHEMA)
    PartitionedTable(folder, SCHEMA, "ts").replace(
        make_df(spark, SCHEMA, [(0, "2"), (0, "3")])
    )
    assert table.newest() is None
    table.replace(make_df(spark, SCHEMA, [(1, "1"), (2, "2")]))
    assert table.newest() == "2"
    assert sorted(table.read().collect()) == [(1, "1"), (2, "2")]


def test_seed_preserves_existing_snapshots(spark, folder):
    table = SnapshotTable(folder, SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, "2")]))
    table.seed(make_df(spark, SCHEMA, [(7, "1"), (7, "2")]))
    table.seed(make_df(spark, SCHEMA, [(8, "3")]))
    assert sorted(table.read().collect()) == [(1, "2"), (7, "1")]


def test_session_conf_is_unchanged(spark, folder):
    original_conf = spark.conf.getAll
    table = SnapshotTable(folder, SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, "1")]))
    table.read()
    assert spark.conf.getAll == original_conf


def test_rejects_externally_written_folder(spark, folder):
    make_df(spark, SCHEMA, [(1, "1")]).write.partitionBy("ts").parquet(folder.path)
    with pytest.raises(FileExistsError):
        SnapshotTable(folder, SCHEMA)


def test_failed_publish_keeps_previous_release(spark, folder):
    publish(make_df(spark, SCHEMA, [(1, "1"), (2, "1")]), folder)
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(make_failing_df(spark), folder)
    assert read_published(folder).count() == 2
    publish(make_df(spark, SCHEMA, [(3, "3")]), folder)
    assert read_published(folder).collect() == [(3, "3")]


@pytest.mark.parametrize("stop", [(Journal, "add"), (PartitionedTable, "replace")])
def test_upsert_is_idempotent_at_each_failure_point(spark, folder, stop):
    def sum_by_ts(df):
        return df.groupBy("ts").sum("n").toDF("ts", "n")

    table = MergedTable(folder, SCHEMA, "ts", sum_by_ts)
    table.upsert(make_df(spark, SCHEMA, [(1, "1"), (1, "2")]), "first")
    untouched_files = list_data_files(folder / "current" / "ts=1")
    second_batch_df = make_df(spark, SCHEMA, [(10, "2"), (10, "3")])
    with stop_after(*stop):
        table.upsert(second_batch_df, "second")
    table.upsert(second_batch_df, "second")
    table.upsert(second_batch_df, "second")
    assert sorted(table.read().collect()) == [(1, "1"), (10, "3"), (11, "2")]
    assert list_data_files(folder / "current" / "ts=1") == untouched_files


def test_layered_upsert_is_idempotent_across_compactions_and_failures(spark, folder):
    table = LayeredTable(
        folder, SCHEMA, lambda df: df.groupBy("ts").sum().toDF("ts", "n"), 2
    )
    for batch_id in range(5):
        changes_df = make_df(spark, SCHEMA, [(10**batch_id, "1")])
        with stop_after(PartitionedTable, "replace", call=1 + batch_id % 2):
            table.upsert(changes_df, batch_id)
        table.upsert(changes_df, batch_id)
    table.upsert(changes_df, batch_id)
    assert table.read().collect() == [("1", 11111)]
    assert len(table.read().inputFiles()) == 2


def test_expire_keeps_latest_snapshot_and_deletes_no_files(spark, folder):
    table = SnapshotTable(folder, SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, "1"), (2, "2"), (3, "3")]))
    files = list_data_files(folder)
    assert (table.expire("2"), table.partitions(), table.newest("2")) == (
        "2",
        ["2", "3"],
        None,
    )
    assert (table.expire("9"), table.read().collect()) == ("3", [(3, "3")])
    assert list_data_files(folder) == files


def test_checkpoints_and_state_are_stored_under_shared_root(spark):
    materialize(spark.range(3))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    root = Path(spark.conf.get("spark.checkpoint.dir", str(checkpoint_dir)))
    assert any(checkpoint_dir.glob("rdd-*/part-*")) and checkpoint_dir.is_relative_to(
        root
    )
    assert Path(resolve_state_folder(spark).path.removeprefix("file:")).is_relative_to(
        root
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
