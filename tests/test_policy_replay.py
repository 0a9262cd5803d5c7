"""Tests that policy replay shuffles each logged message once, regardless of the number of arms."""

import re

import pytest

from pacewright.operators import evaluation
from pacewright.operators.models import MODEL_SCHEMA
from pacewright.operators.skew import KeySharder
from pacewright.plans.experiments import policy_match
from tests.made_up import make_df

VERSION = "20241101090000"
BATCH = "20241102090000"


def run_replay(spark, feedback_df):
    catalog_df = make_df(spark, "template_catalog", [(1, 0, "a,b", "x", VERSION)])
    empty_models_df = spark.createDataFrame([], MODEL_SCHEMA)
    return evaluation.replay_policies(
        feedback_df, catalog_df, empty_models_df, {BATCH: VERSION}
    )


@pytest.mark.usefixtures("tiny_shards")
def test_messages_are_shuffled_once_for_all_policies(spark, one_day_dir, capsys):
    policy_match(spark, one_day_dir).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    feature_exchanges = [exchange for exchange in exchanges if " f1#" in exchange]
    assert len(feature_exchanges) == 1 and "policy#" not in feature_exchanges[0]


@pytest.mark.usefixtures("tiny_shards")
def test_shards_and_tasks_are_sized_in_one_feedback_scan(spark):
    # Synthetic data: a hot campaign with exact duplicates, plus null or uncataloged keys.
    messages = [("a:x", "1,1", 1)] * 60 + [
        ("b:x", "1,1", 1),
        (None, "1,1", 1),
        ("a:x", None, 1),
    ]
    messages += [("a:x", "1,1", None), ("a:x", "1,1", 2)]
    rows = [
        (7, arm, feature, 1, job_id, 10, 1, None, BATCH)
        for arm, feature, job_id in messages
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    log_df = make_df(spark, "feedback", rows)
    replay_df = run_replay(
        spark, spark.createDataFrame(log_df.rdd.map(count_row), log_df.schema)
    )
    assert rows_read.value == len(rows)
    counts = replay_df.select(
        "job_id", "n_rows", "n_matched", "n_matched_clicks"
    ).collect()
    assert counts == [(1, 62, 60, 60)] * len(evaluation.POLICIES)


def test_empty_feedback_returns_empty_result(spark):
    assert run_replay(spark, make_df(spark, "feedback", [])).isEmpty()


def test_preaggregated_counts_give_same_shards_as_raw_rows(spark):
    fact_df = spark.createDataFrame([(1,)] * 7 + [(None,)] * 4 + [(2,)], "key int")
    count_sharder = KeySharder(
        fact_df.groupBy("key").count(), ["key"], 3, size="sum(count)"
    )
    row_sharder = KeySharder(fact_df, ["key"], 3)
    actual, expected = (
        sharder.replicate(fact_df.distinct()).collect()
        for sharder in (count_sharder, row_sharder)
    )
    assert len(actual) == 6 and set(actual) == set(expected)
