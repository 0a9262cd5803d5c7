"""Tests for the large-input code paths, where lookup tables are not broadcast and hot keys are split."""

import numpy as np
import pytest

from pacewright.llm import embedding_dedup, quality, queries, simhash
from pacewright.sources.folders import stage
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.support import documents, prose, with_clashing_columns
from tests.made_up import make_df


def hot_documents(spark):
    """Return skewed documents: a third are duplicates of one text, and half come from one source."""
    texts = [prose(n if n % 3 else 0, 40) for n in range(240)] + ["| " * 99, None]
    sources = [f"s{n % 8}" if n % 2 else "hot" for n in range(len(texts))]
    return stage(with_clashing_columns(documents(spark, texts, source=sources)))


def hot_embeddings(spark):
    vectors = np.random.default_rng(0).normal(size=(240, 16))
    vectors[::3] = vectors[0] + vectors[::3] / 10
    return stage(
        make_df(
            spark, "embeddings", [(n, v, 0) for n, v in enumerate(vectors.tolist())]
        )
    )


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (quality.drop_low_quality, hot_documents),
        (simhash.drop_near_duplicates, hot_documents),
        (lambda docs: queries.build_weighted_mix(docs).documents(), hot_documents),
        (embedding_dedup.near_duplicates, hot_embeddings),
    ],
    ids=["quality", "simhash", "mixing", "embeddings"],
)
def test_result_is_the_same_without_broadcasts(spark, request, operator, table):
    df = table(spark)
    expected = collect_rows(operator(df))
    request.getfixturevalue("tiny_shards")
    assert_same_rows(collect_rows(operator(df)), expected)


def test_mixing_uses_only_equi_joins(spark, monkeypatch, capsys):
    docs = hot_documents(spark)
    checkpoint = type(docs).checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    monkeypatch.setattr(type(docs), "checkpoint", explain_and_checkpoint)
    queries.build_weighted_mix(docs).documents().explain()
    plans = capsys.readouterr().out
    assert "HashJoin" in plans
    assert "NestedLoopJoin" not in plans and "CartesianProduct" not in plans
