import random
from collections import Counter
from math import log1p

import pytest
from pyspark.sql import functions as F

from pacewright.llm import queries
from pacewright.llm.mixing import DataMix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    tokenize_words,
)
from tests.made_up import make_df

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan, docs):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in docs.collect():
        sizes[row.source] += len(tokenize_words(row.text))
    targets = reference_targets(sizes)
    assert len(plan) == docs.count()
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size <= 3 * row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[s] - target) <= max_doc_sizes[s] / 2 + 1e-6
        for s, target in targets.items()
    )


def reference_pareto_sample(rows, uniform_draws):
    """Return the IDs of one source's documents that Pareto sampling selects for an extra copy."""
    remaining = rows[0].target % rows[0].source_size
    low = 0
    high = 2
    for _ in range(80):
        scale = (low + high) / 2
        expected_size = sum(min(scale * log1p(row.size), 1) * row.size for row in rows)
        low, high = (scale, high) if expected_size < remaining else (low, scale)

    def pareto_rank(row):
        probability = min(scale * log1p(row.size), 1)
        draw = uniform_draws[row.doc_id]
        return draw * (1 - probability) / ((1 - draw) * probability), row.doc_id

    selected_ids, overshoot = set(), None
    for row in sorted(rows, key=pareto_rank):
        if row.size <= remaining:
            selected_ids = selected_ids | {row.doc_id}
            remaining = remaining - row.size
        elif not overshoot:
            overshoot = row.size - remaining, selected_ids | {row.doc_id}
    return overshoot[1] if overshoot[0] < remaining else selected_ids


def test_sampling_matches_reference_pareto_sample(spark, sample_dir):
    docs = queries.read_corpus(spark, sample_dir)
    hashes = docs.selectExpr(
        "doc_id", "xxhash64(0, struct(doc_id, xxhash64(text)))"
    ).collect()
    uniform_draws = {
        doc_id: ((value % 2**64 >> 12) + 0.5) / 2**52 for doc_id, value in hashes
    }
    plan = queries.source_mix(spark, sample_dir).collect()
    for source in {row.source for row in plan}:
        rows = [row for row in plan if row.source == source and row.size]
        epochs, sampled_ids = rows[0].target // rows[
            0
        ].source_size, reference_pareto_sample(rows, uniform_draws)
        assert [row.copies for row in rows] == [
            epochs + (row.doc_id in sampled_ids) for row in rows
        ]


def test_sample_meets_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert_meets_targets(plan, queries.read_corpus(spark, sample_dir))


@pytest.mark.usefixtures("many_partitions")
def test_mix_of_edge_case_and_skewed_sources_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    sources = ["hot"] * 400 + rng.choices([None, "", "Z", "\uff5e", "\U0001f600"], k=90)
    texts = (
        ["w " * rng.randint(1, 60) for _ in sources] + EDGE_CASE_TEXTS + ["", "w " * 5]
    )
    sources += ["odd"] * len(EDGE_CASE_TEXTS) + ["void", "tiny"]
    docs = with_clashing_columns(documents(spark, texts, source=sources))
    plan = queries.build_weighted_mix(docs).plan().collect()
    assert_meets_targets(plan, docs)
    mixed = queries.build_weighted_mix(docs.repartition(5)).documents()
    assert mixed.columns == docs.columns
    copies = Counter(row.doc_id for row in mixed.collect())
    assert copies == {row.doc_id: row.copies for row in plan if row.copies}


def test_documents_are_sampled_in_proportion_to_their_preference(spark):
    docs = documents(spark, ["w"] * 3000 + ["w w w"] * 1000 + ["w " * 50] * 20)
    mix = DataMix(
        docs,
        make_df(spark, WEIGHTS_SCHEMA, [("web", 1)]),
        scale=0.4,
        preference=lambda size: size,
    )
    rates = dict(mix.plan().groupBy("size").agg(F.avg("copies")).collect())
    assert rates == {
        1: pytest.approx(0.15, abs=0.02),
        3: pytest.approx(0.45, abs=0.02),
        50: 1,
    }


def test_oversized_document_at_cutoff_is_skipped_for_smaller_documents(spark):
    docs = documents(spark, ["w " * 900] + ["w " * 5] * 20)
    weights = make_df(spark, WEIGHTS_SCHEMA, [("web", 1)])
    mix = DataMix(docs, weights, scale=0.08, preference=lambda size: size * size)
    assert mix.plan().groupBy().sum("taken").first()[0] == 80


@pytest.mark.parametrize("sizes", [[5] * 200, [30] * 30 + [7] * 10 + [1] * 30])
def test_large_shortfall_is_filled_from_all_documents_that_fit(spark, sizes):
    docs = documents(spark, ["w " * size for size in [9000, *sizes]])
    weights = make_df(spark, WEIGHTS_SCHEMA, [("web", 1)])
    mix = DataMix(docs, weights, scale=0.08, preference=lambda size: size**4)
    assert mix.plan().groupBy().sum("taken").first()[0] == 800


def test_handles_duplicate_rows_null_ids_and_edge_case_weights(spark):
    docs = documents(
        spark, ["a b"] * 4, [1, 1, None, 2], source=["web", "web", "web", "spam"]
    )
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("web", 1), ("web", 2), ("spam", None), ("absent", 9)]
    )
    plan = DataMix(docs, weights, scale=1.5).plan().orderBy("doc_id")
    expected = [(None, 12, 2), (1, 12, 2), (1, 12, 2), (2, 0, 0)]
    assert plan.select("doc_id", "target", "copies").collect() == expected


def test_empty_input(spark):
    assert queries.build_weighted_mix(documents(spark, [])).plan().isEmpty()
