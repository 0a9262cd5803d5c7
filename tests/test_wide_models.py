"""Tests that wide models match NumPy and that query plans don't grow with the feature count."""

import numpy as np
import pytest

from pacewright.operators import packed_history, packed_sums
from pacewright.operators.feedback import (
    arm_sums,
    compute_packed_terms,
    split_terms_exprs,
    parse_valid_contexts,
)
from pacewright.operators.linucb import linucb_step
from pacewright.operators.models import MODEL_SCHEMA, recompute_models
from pacewright.operators.ridge import discounted_models
from pacewright.plans import experiments, models, streams
from pacewright.sources.arrivals import catch_up
from pacewright.sources.changing import WatchedTable
from pacewright.sources.snapshots import SnapshotExpiredError
from pacewright.state.models import ModelState
from pacewright.streaming.models import ModelStream
from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import make_df, format_vector, write_tables

STORED = "20241102150000"
TICK = "20241102210000"
LATER = "20241103030000"
CATALOG = [(1, 0, "hot,rare,new,idle", "s", ts) for ts in (STORED, TICK, LATER)]


def make_messages(dim, n=300):
    """Generate feedback skewed to one arm, so only that arm is aggregated by matrix products."""
    rng = np.random.default_rng(dim)
    arms = ["hot:s"] * 26 + ["rare:s", "new:s", "unlisted:s", None]
    return [
        {
            "impression_id": i,
            "job_id": 1,
            "propensity": 0.25,
            "ts": TICK if i % 7 else LATER,
        }
        | {"template_id": arms[i % 30], "is_clicked": int(rng.random() < 0.3)}
        | {"feature": format_vector(rng.normal(size=dim - 1 - (i % 50 == 1)))}
        for i in range(n)
    ]


def write_wide_tables(folder, dim, catalog=CATALOG):
    state_rows = []
    for arm, n_samples in (("ALL", 30), ("rare:s", 5), ("idle:s", 0), ("retired:s", 2)):
        x = np.random.default_rng(n_samples).normal(size=(n_samples, dim))
        a, b = np.eye(dim) + x.T @ x, x[::2].sum(axis=0)
        state_rows.append(
            (
                arm,
                format_vector(a),
                format_vector(b),
                format_vector(np.linalg.solve(a, b)),
                STORED,
            )
        )
    messages = make_messages(dim)
    return write_tables(
        folder,
        template_catalog=catalog,
        wide_state=state_rows,
        wide_feedback=messages,
        feedback=messages,
    )


def assert_models_match(actual, expected):
    assert sorted(row["template_id"] for row in actual) == sorted(expected)
    for row in actual:
        a, b, theta = expected[row["template_id"]]
        for name, value in {
            "a": a,
            "ani": np.linalg.inv(a),
            "b": b,
            "theta": theta,
        }.items():
            np.testing.assert_allclose(row[f"param_{name}"], value.ravel(), atol=1e-9)


@pytest.mark.parametrize("dim", [4, 65, 100])
def test_update_and_policy_values_match_numpy(spark, tmp_path, folder, dim):
    data_dir = write_wide_tables(tmp_path / "data", dim)
    models.linucb_wide_update(spark, data_dir, dim=dim, state_dir=folder.path)
    state = ModelState(folder, dim, "wide_state", "wide_feedback")
    expected = brute_force.compute_wide_update(data_dir, dim)
    assert_models_match(collect_rows(state.snapshot(TICK)), expected)
    assert_models_match(
        collect_rows(recompute_models(state.snapshot(TICK), dim)), expected
    )
    assert state.rejected.read().groupBy("status").count().collect() == [
        ("wrong_length", 6)
    ]
    policy_values_df = experiments.policy_value(spark, data_dir, dim=dim)
    brute_force.policy_value(collect_rows(policy_values_df), data_dir, dim)


@pytest.mark.parametrize("dim", [2, 100])
def test_discounted_and_ridge_fits_match_numpy(spark, tmp_path, dim):
    data_dir = write_wide_tables(tmp_path, dim)
    for name in ("wide_ridge_search", "linucb_wide_discounted"):
        result = getattr(experiments, name)(spark, data_dir, dim=dim)
        getattr(brute_force, name)(collect_rows(result), data_dir, dim)


@pytest.mark.parametrize(("dim", "numbers_at_once"), [(5, 60), (100, 2**22)])
def test_history_handles_removed_readded_and_untrained_arms(
    spark, tmp_path, folder, monkeypatch, dim, numbers_at_once
):
    monkeypatch.setattr(packed_history, "_NUMBERS_AT_ONCE", numbers_at_once)
    main_ids_by_ts = {
        "20241102180000": "rare,idle",
        "20241103000000": "idle",
        "20241103060000": "hot,idle",
    }
    catalog = [
        *CATALOG,
        *((1, 0, main_ids, "s", ts) for ts, main_ids in main_ids_by_ts.items()),
    ]
    data_dir = write_wide_tables(tmp_path / "data", dim, catalog)
    options = {"after": STORED, "dim": dim}
    result = models.linucb_wide_backfill(
        spark, data_dir, state_dir=folder.path, **options
    )
    brute_force.linucb_wide_backfill(collect_rows(result), data_dir, **options)
    state = ModelState(folder, dim, "wide_state", "wide_feedback")
    expected = brute_force.build_wide_history(data_dir, TICK, dim)[LATER]
    assert_models_match(collect_rows(state.snapshot(LATER)), expected)


def test_backfill_overwrites_stream_output_unless_base_snapshot_expired(
    spark, tmp_path, folder
):
    data_dir = write_wide_tables(tmp_path / "data", 6)
    options = {"dim": 6, "state_dir": folder.path}
    streamed_df = streams.linucb_wide_stream(spark, data_dir, **options)
    brute_force.linucb_wide_stream(collect_rows(streamed_df), data_dir, 6)

    corrected_dir = write_wide_tables(tmp_path / "corrected", 6, CATALOG[::2])
    backfilled_df = models.linucb_wide_backfill(
        spark, corrected_dir, after=STORED, **options
    )
    brute_force.linucb_wide_backfill(
        collect_rows(backfilled_df), corrected_dir, STORED, 6
    )
    state = ModelState(folder, 6, "wide_state", "wide_feedback")
    assert state.partitions() == [STORED, LATER]
    state.expire(LATER)
    with pytest.raises(SnapshotExpiredError):
        models.linucb_wide_backfill(spark, corrected_dir, after=STORED, **options)


def test_stream_trains_wide_models(spark, tmp_path, folder):
    data_dir = write_wide_tables(tmp_path / "data", 20)
    messages = make_messages(20)
    catalog = WatchedTable(data_dir, "template_catalog", folder / "watched")
    stream = ModelStream(catalog, folder, STORED, 20)
    catch_up(stream.query, data_dir, "feedback", folder / "followed")
    expected = {}
    catalog_arms = [
        {"template_id": f"{main_id}:s"} for main_id in ("hot", "rare", "new", "idle")
    ]
    for ts in (TICK, LATER):
        batch = [message for message in messages if message["ts"] == ts]
        expected = brute_force.update_models(expected, catalog_arms, batch, 20)
        assert_models_match(collect_rows(stream.state.snapshot(ts)), expected)


@pytest.mark.parametrize("dim", [3, 5])
def test_packed_terms_store_upper_triangle_in_row_major_order(spark, dim):
    x = np.arange(1.0, dim + 1)
    df = make_df(
        spark,
        "feedback",
        [{"feature": format_vector(x[1:]), "is_clicked": r} for r in (1, 2)],
    )
    upper_triangle = list(np.outer(x, x)[np.triu_indices(dim)])
    assert_same_rows(
        collect_rows(
            compute_packed_terms(df, ["is_clicked"], dim).selectExpr(
                "is_clicked", *split_terms_exprs(dim)
            )
        ),
        [
            {"is_clicked": r, "a": upper_triangle, "b": list(x * (r == 1))}
            for r in (1, 2)
        ],
    )


def test_column_based_fit_accepts_packed_sums(spark):
    messages = [message for message in make_messages(5) if message["ts"] == TICK]
    fitted_df = discounted_models(
        arm_sums(make_df(spark, "feedback", messages), ["ts"], 5), TICK, dim=5
    )
    _, _, theta = brute_force.update_models({}, [], messages, 5)["ALL"]
    assert fitted_df.filter("template_id = 'ALL'").first()[2:] == pytest.approx(theta)


def test_query_plan_size_does_not_grow_with_feature_count(spark, capsys):
    feedback_df = make_df(spark, "feedback", make_messages(4))
    catalog_df = make_df(spark, "template_catalog", CATALOG)
    previous_df = make_df(spark, MODEL_SCHEMA, [{"template_id": "ALL"}])
    plan_sizes = []
    for dim in (13, 100):
        linucb_step(
            catalog_df, arm_sums(feedback_df, dim=dim), previous_df, dim
        ).explain("formatted")
        plan_sizes.append(len(capsys.readouterr().out))
    assert plan_sizes[1] < 1.1 * plan_sizes[0]


def test_partial_aggregates_never_exceed_input_size(spark, monkeypatch):
    monkeypatch.setattr(packed_sums, "_SLAB_BYTES", 1)
    contexts_df = parse_valid_contexts(
        make_df(spark, "feedback", make_messages(40, 900)), 40
    )
    for key, max_ratio in (("impression_id", 1), ("template_id", 0.5)):
        partial_sums_df = packed_sums.partial_aggregate(contexts_df, [key], 40)
        assert (
            partial_sums_df.selectExpr("sum(size(coalesce(terms, x)))").first()[0]
            <= max_ratio * 900 * 40
        )


def test_partial_aggregate_limits_rows_buffered_per_task(spark):
    contexts_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "0 AS key", "array_repeat(1D, 13) AS x", "1D r"
    )
    partial_sums_df = packed_sums.partial_aggregate(contexts_df, ["key"], 13)
    counts = [count for (count,) in partial_sums_df.selectExpr("terms[0]").collect()]
    assert sum(counts) == 100_000 and max(counts) <= 30_000
