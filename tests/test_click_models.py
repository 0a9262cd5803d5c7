"""Test click model training: a hand-computed case, other dimensions and numerical stability."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from pacewright.operators.feedback import arm_sums, aggregate_batches, sum_columns
from pacewright.operators.linucb import linucb_history, linucb_step
from pacewright.operators.logistic import fit_logistic
from pacewright.operators.models import MODEL_SCHEMA, import_models, solve
from pacewright.operators.timeline import filter_at_timestamp
from pacewright.plans.experiments import click_prediction
from tests.brute_force import TRAIN_THROUGH, assert_logistic_optimum
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import generate_edge_case_tables, make_df, write_tables

SUMS_SCHEMA = ", ".join(f"{column} double" for column in sum_columns())


def make_model_row(arm, a00, b0, theta0):
    a = np.diag([a00, 1.0, 1.0])
    return (
        arm,
        a.ravel(),
        np.linalg.inv(a).ravel(),
        [b0, 0, 0],
        [theta0, 0, 0],
        None,
        None,
    )


def feedback(spark, *rows):
    columns = ("template_id", "feature", "is_clicked", "ts")
    return make_df(
        spark, "feedback", [dict(zip(columns, row, strict=False)) for row in rows]
    )


def collect_by_arm(models_df):
    return {row["template_id"]: row for row in collect_rows(models_df)}


def test_step_updates_trained_arms_and_warm_starts_the_rest(spark):
    catalog_rows = [(1, 0, "m1,m2,m3", "s1", "t"), (1, 1, "m7", "s1", "t")]
    previous_models = [
        make_model_row("ALL", 4, 1, 0.25),
        make_model_row("m1:s1", 2, 1, 0.5),
        make_model_row("m3:s1", 1, 0.9, 0.9),
        make_model_row("m8:s1", 2, 0, 0),
    ]
    batch = [
        ("m1:s1", "1,0", 1),
        ("m1:s1", "0,1", 0),
        ("m2:s1", "2,0", None),
        ("m9:s1", "0,2", 1),
    ]
    models = collect_by_arm(
        linucb_step(
            make_df(spark, "template_catalog", catalog_rows),
            arm_sums(feedback(spark, *batch)),
            make_df(spark, MODEL_SCHEMA, previous_models),
        )
    )
    expected = {
        "m1:s1": ([4, 1, 1, 1, 2, 0, 1, 0, 2], [2, 1, 0], [1 / 2, 1 / 4, -1 / 4]),
        "m2:s1": ([2, 2, 0, 2, 5, 0, 0, 0, 1], [1 / 4, 0, 0], [5 / 24, -1 / 12, 0]),
        "m3:s1": ([1, 0, 0, 0, 1, 0, 0, 0, 1], [1 / 4, 0, 0], [1 / 4, 0, 0]),
        "ALL": ([8, 3, 3, 3, 6, 0, 3, 0, 6], [3, 1, 2], [3 / 10, 1 / 60, 11 / 60]),
    }
    assert models.keys() == expected.keys()
    for arm, (a, b, theta) in expected.items():
        assert (models[arm]["param_a"], models[arm]["param_b"]) == (a, b)
        assert models[arm]["param_theta"] == pytest.approx(theta)
        inverse = np.linalg.inv(np.reshape(a, (3, 3)))
        assert models[arm]["param_ani"] == pytest.approx(inverse.ravel())


@pytest.mark.parametrize("dim", [2, 6])
def test_step_supports_non_default_dimensions(spark, dim):
    rng = np.random.default_rng(dim)
    x = np.c_[np.ones(40), rng.normal(size=(40, dim - 1))]
    rewards = rng.integers(0, 2, 40)
    batch = [
        ("m:s", ",".join(map(str, row[1:])), click)
        for row, click in zip(x, rewards, strict=True)
    ]
    catalog_df = make_df(spark, "template_catalog", [(1, 0, "m", "s", "t")])
    sums_df = arm_sums(feedback(spark, *batch), dim=dim)
    models_df = linucb_step(catalog_df, sums_df, make_df(spark, MODEL_SCHEMA, []), dim)
    theta = np.linalg.solve(np.eye(dim) + x.T @ x, x.T @ rewards)
    assert [row["param_theta"] for row in collect_rows(models_df)] == [
        pytest.approx(theta)
    ] * 2


def test_history_matches_sequential_steps_with_idle_removed_and_readded_arms(spark):
    main_ids_by_ts = {
        "1": "old,idle,away",
        "2": "old,idle",
        "3": "old,idle,away",
        "4": "idle,away",
    }
    catalog_df = make_df(
        spark,
        "template_catalog",
        [(1, 0, ids, "s", ts) for ts, ids in main_ids_by_ts.items()],
    )
    feedback_df = feedback(
        spark,
        *(
            (arm, f"{ts},0.5", 1, ts)
            for arm in ("old:s", "away:s", None)
            for ts in main_ids_by_ts
        ),
        ("idle:s", "1,-1", 0, "3"),
    )
    initial_models = [
        make_model_row("ALL", 4, 1, 0.7),
        make_model_row("old:s", 2, 1, 0),
    ]
    previous_df = initial_df = make_df(spark, MODEL_SCHEMA, initial_models)
    expected = []
    for ts in main_ids_by_ts:
        step_df = linucb_step(
            filter_at_timestamp(catalog_df, ts),
            arm_sums(filter_at_timestamp(feedback_df, ts)),
            previous_df,
        )
        snapshot = [
            row | {"feedback_ts": ts, "ts": ts} for row in collect_rows(step_df)
        ]
        expected += snapshot
        previous_df = make_df(spark, MODEL_SCHEMA, snapshot)
    history_df = linucb_history(
        catalog_df, aggregate_batches(feedback_df), initial_df, list(main_ids_by_ts)
    )
    assert_same_rows(collect_rows(history_df), expected)


def test_singular_model_has_null_inverse_and_coefficients(spark):
    (row,) = collect_rows(
        solve(make_df(spark, SUMS_SCHEMA, [(1, 1, 0, 1, 0, 1, 1, 2, 3)])).drop(
            *sum_columns()
        )
    )
    assert set(row.values()) == {None}


def test_solve_stays_accurate_when_all_messages_share_one_context(spark):
    n, x = 100_000_007, [1, 0.625, 2.75]
    a = [n * x[i] * x[j] + (i == j) for i in range(3) for j in range(i, 3)]
    (row,) = collect_rows(
        solve(make_df(spark, SUMS_SCHEMA, [(*a, *(n / 4 * entry for entry in x))]))
    )
    scale = Fraction(n, 4) / (1 + n * sum(Fraction(entry) ** 2 for entry in x))
    assert [row[f"theta{i}"] for i in range(3)] == pytest.approx(
        [scale * v for v in x], rel=1e-6
    )


def test_import_rejects_serialized_vector_of_wrong_length(spark):
    identity_csv = ",".join("100010001")
    state_df = make_df(
        spark,
        "linucb_state",
        [("m:s", identity_csv, identity_csv, "1,2", "1,2,3", "20241102150000")],
    )
    with pytest.raises(SparkRuntimeException, match="param_b of m:s at 20241102150000"):
        import_models(state_df).collect()


def test_logistic_fit_handles_outliers_and_single_class_or_separable_arms(spark):
    rng = random.Random(3)
    rows = [
        ("wild", rng.gauss(0, 1), rng.random(), rng.random() < 0.3) for _ in range(60)
    ]
    rows += [("wild", 900.0, -40.0, False), ("only clicks", 0.5, 0.5, True)]
    rows += [("separable", v, 0.0, v > 0) for v in (-30.0, -20.0, 20.0, 30.0)]
    feedback_df = feedback(
        spark, *((arm, f"{f1},{f2}", int(clicked)) for arm, f1, f2, clicked in rows)
    )
    messages = [
        dict(zip(("template_id", "f1", "f2", "r"), row, strict=True)) for row in rows
    ]
    assert_logistic_optimum(collect_rows(fit_logistic(feedback_df)), messages)


def test_labels_after_training_cutoff_do_not_leak_into_predictions(spark, tmp_path):
    feedback_rows = generate_edge_case_tables()["feedback"]
    relabelled_rows = [
        (*row[:3], 1, *row[4:]) if row[-1] > TRAIN_THROUGH else row
        for row in feedback_rows
    ]
    baseline_df = click_prediction(
        spark, write_tables(tmp_path / "logged", feedback=feedback_rows)
    )
    relabelled_df = click_prediction(
        spark, write_tables(tmp_path / "relabelled", feedback=relabelled_rows)
    )
    assert not baseline_df.isEmpty()
    assert_same_rows(
        collect_rows(baseline_df.drop("clicked")),
        collect_rows(relabelled_df.drop("clicked")),
    )
