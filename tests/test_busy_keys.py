"""Test skew handling when the models are too large to broadcast.

Only the messages of cold arms should be shuffled, and task sizes should stay bounded.
"""

from collections import Counter

import pytest

from pacewright.operators.evaluation import with_prediction
from pacewright.operators.skew import BROADCAST_BYTES_SETTING, Lookup
from pacewright.plans.releases import model_monitoring
from pacewright.session import configured
from tests.brute_force import check_result
from tests.comparison import collect_rows


def predict_with_task_ids(spark, n_messages, arm_expr, n_models):
    """Return predictions tagged with their input (`reader`) and output (`task`) partition IDs.

    The models are built so that arm n predicts n.
    """
    messages_df = spark.range(0, n_messages, 1, 4).selectExpr(
        f"{arm_expr} AS arm",
        f"string({arm_expr}) AS template_id",
        "'0.5,0.25' AS feature",
        f"id * 4 div {n_messages} AS reader",
    )
    models_df = spark.range(n_models).selectExpr(
        "string(id) AS template_id", "array(double(id), 1D, -2D) AS param_theta"
    )
    rows = (
        with_prediction(messages_df, models_df)
        .selectExpr("*", "spark_partition_id() task")
        .collect()
    )
    assert len(rows) == n_messages and all(row.prediction == row.arm for row in rows)
    return rows


def test_hot_arm_messages_are_not_shuffled(spark):
    with configured(spark, BROADCAST_BYTES_SETTING, 10_000):
        rows = predict_with_task_ids(
            spark, 4000, "if(id % 10 = 0, id + 10, id % 10)", 4010
        )
    partition_pair_counts = Counter(
        (row.reader, row.task) for row in rows if row.arm < 10
    )
    assert list(partition_pair_counts.values()) == [900] * 4
    assert len({task for _, task in partition_pair_counts}) == 4


@pytest.mark.usefixtures("tiny_shards")
def test_task_size_stays_bounded_with_many_cold_arms(spark):
    n_arms = 100 * spark.sparkContext.defaultParallelism
    rows_per_task = Counter(
        row.task for row in predict_with_task_ids(spark, n_arms, "id", n_arms)
    )
    assert max(rows_per_task.values()) <= 50


@pytest.mark.usefixtures("tiny_shards")
@pytest.mark.parametrize(
    ("limit", "n_facts"), [(-1, 900), (800, 900), (8000, 900), (100_000, 900), (800, 0)]
)
def test_attach_matches_left_join_with_null_duplicate_and_missing_keys(
    spark, limit, n_facts
):
    facts_df = spark.range(n_facts).selectExpr(
        "id % 7 AS fact",
        "nullif(id % 2, 1) AS kind",
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN int(sqrt(id)) * 3 - 20 END AS key",
    )
    lookup_df = spark.range(2000).selectExpr(
        "0L AS kind", "nullif(int(id / 2), 0) AS key", "id value"
    )
    with configured(spark, BROADCAST_BYTES_SETTING, limit):
        joined_df = Lookup(lookup_df).attach(facts_df, ["kind", "key"])
    expected_df = facts_df.join(lookup_df, ["kind", "key"], "left")
    assert joined_df.dtypes == expected_df.dtypes
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_monitoring_matches_reference_with_partial_broadcast(spark, one_day_dir):
    with configured(spark, BROADCAST_BYTES_SETTING, 1500):
        result = collect_rows(model_monitoring(spark, one_day_dir))
    check_result("model_monitoring", result, one_day_dir)
