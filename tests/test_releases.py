"""Tests for monitoring and promoting the models stored by the update jobs."""

import re

import pytest

from pacewright.operators import evaluation
from pacewright.plans import experiments, model_reports, models, releases
from pacewright.sources.folders import Folder
from pacewright.sources.partitioned import SnapshotTable
from pacewright.sources.published import read_published
from tests.brute_force import check_result
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import write_tables
from tests.stops import list_data_files, stop_after

OLD = "20241102150000"
NEW = "20241102210000"
LATER = "20241103030000"


def write_release_scenario(output_dir, best_later):
    """Write inputs where the stored models favor arm ``a`` and the update batch favors ``b``.

    ``best_later`` is the arm that gets the clicks in the following batch.
    """
    a_matrix = "99,0,0,99"
    model_rows = [
        ("a:s", a_matrix, "50,0", "0.505,0", OLD),
        ("b:s", a_matrix, "10,0", "0.101,0", OLD),
    ]
    feedback = [
        (0, arm, "0", int(arm == best_arm), 1, 0.5, ts)
        for ts, best_arm in ((NEW, "b:s"), (LATER, best_later))
        for arm in ["a:s", "b:s"] * 100
    ]
    catalog = [(1, 0, "a,b", "s", NEW)]
    return write_tables(
        output_dir,
        wide_state=model_rows,
        wide_feedback=feedback,
        template_catalog=catalog,
    )


@pytest.mark.parametrize(("best_later", "served"), [("b:s", NEW), ("a:s", OLD)])
def test_significantly_worse_models_are_not_promoted(
    spark, tmp_path, folder, best_later, served
):
    data_dir = write_release_scenario(tmp_path / "data", best_later)
    options = {"dim": 2, "state_dir": folder.path}
    models.linucb_wide_update(spark, data_dir, **options)
    files_before = list_data_files(folder / "wide_state")
    overall = (
        releases.model_promotion(spark, data_dir, **options)
        .filter("campaign = 'ALL'")
        .first()
    )
    assert (overall.n_changed, overall.published_ts) == (200, served)
    assert {row.ts for row in read_published(folder / "served_models").collect()} == {
        served
    }
    assert list_data_files(folder / "wide_state") == files_before

    values_df = experiments.policy_value(spark, data_dir, **options)
    assert (
        values_df.filter("campaign = 'ALL' AND policy = 'mild'").first().dr
        == overall.new_dr
    )
    with pytest.raises(ValueError, match="no models for tick"):
        releases.model_promotion(spark, data_dir, tick=LATER, **options)


def test_failed_promotion_preserves_previous_release(
    spark, tmp_path, folder, monkeypatch
):
    options = {"dim": 2, "state_dir": folder.path}
    releases.model_promotion(
        spark, write_release_scenario(tmp_path / "first", "a:s"), **options
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "mark", None)
        releases.model_promotion(
            spark, write_release_scenario(tmp_path / "second", "b:s"), **options
        )
    assert len((folder / "served_models").names()) == 2
    assert read_published(folder / "served_models").first().ts == OLD


def test_monitoring_recovers_from_crash_and_rerun_preserves_state(
    spark, one_day_dir, folder
):
    options = {"state_dir": folder.path}
    with stop_after(SnapshotTable, "seed"):
        releases.model_monitoring(spark, one_day_dir, **options)
    releases.model_monitoring(spark, one_day_dir, **options)
    files_before = list_data_files(folder / "linucb_state")
    result_df = releases.model_monitoring(spark, one_day_dir, **options)
    check_result("model_monitoring", collect_rows(result_df), one_day_dir)
    assert list_data_files(folder / "linucb_state") == files_before
    for name, job in (
        ("audit", model_reports.model_audit),
        ("drift", model_reports.model_drift),
    ):
        live_df = job(spark, one_day_dir, **options)
        stored_df = spark.read.schema(live_df.schema).parquet(
            (folder / "model_reports" / name).path
        )
        assert_same_rows(collect_rows(stored_df), collect_rows(live_df))


def test_reports_reflect_latest_model_update(spark, one_day_dir, folder):
    options = {"state_dir": folder.path}
    models.linucb_update(spark, one_day_dir, **options)
    assert (
        not model_reports.model_audit(spark, one_day_dir, **options)
        .filter(f"ts = {NEW}")
        .isEmpty()
    )
    for job in (experiments.click_calibration, experiments.policy_match):
        stale_df, live_df = (
            job(spark, one_day_dir, **kwargs) for kwargs in ({}, options)
        )
        assert (
            live_df.groupBy().sum("n_rows").first()
            < stale_df.groupBy().sum("n_rows").first()
        )
    pooled_filter = f"ts = '{LATER}' AND template_id = 'ALL'"
    stale_df, live_df = (
        model_reports.warm_start_priors(spark, one_day_dir, **kwargs)
        for kwargs in ({}, options)
    )
    assert (
        live_df.filter(pooled_filter).first().a00
        > stale_df.filter(pooled_filter).first().a00
    )


@pytest.mark.usefixtures("tiny_shards")
def test_monitoring_replays_all_snapshots_with_one_feedback_shuffle(
    spark, one_day_dir, monkeypatch, capsys
):
    original_replay = evaluation.replay_policies

    def replay_and_explain(*args):
        replay_df = original_replay(*args)
        replay_df.explain("formatted")
        return replay_df

    monkeypatch.setattr(evaluation, "replay_policies", replay_and_explain)
    result_rows = collect_rows(releases.model_monitoring(spark, one_day_dir))
    assert len(re.findall(r"\) Exchange\nInput .* f1#", capsys.readouterr().out)) == 1
    check_result("model_monitoring", result_rows, one_day_dir)
