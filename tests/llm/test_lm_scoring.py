import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pacewright.llm import lm_scoring, maxent, parcels, queries, sql
from pacewright.sources.tables import resolve_table_path
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    run_duckdb,
    prose,
    with_clashing_columns,
    tokenize_words,
)

SMALL_SHARDS = {"shard_tokens": 1000, "shard_rows": 512}


def test_sample_matches_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    rows = collect_rows(queries.lm_scores(spark, sample_dir))
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
    assert all(row.pop("score") < 0 for row in rows)
    assert_same_rows(rows, run_duckdb(sql.UNIGRAM_SCORES, sample_dir))


def test_handles_edge_case_texts_and_column_collisions(spark, tmp_path):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS * 2, *map(prose, range(20)), prose(99, 20_000)]
    )
    with_clashing_columns(docs_df).write.parquet(
        resolve_table_path(tmp_path, "documents")
    )
    rows = collect_rows(queries.lm_scores(spark, str(tmp_path)))
    assert all(-np.inf < row.pop("score") < 0 for row in rows)
    assert_same_rows(rows, run_duckdb(sql.UNIGRAM_SCORES, documents=docs_df))


def reference_scores(texts, training_texts, model):
    """Compute each text's log10 probability token by token, with dense softmaxes over all slots."""
    layout = model.layout
    counts = Counter(word for t in training_texts for word in [*tokenize_words(t), ""])
    weights_by_shard = dict(
        model.shards.dropna(subset="weights").select("shard", "weights").collect()
    )
    shard_models = [
        maxent.MaxEnt(model.slot_masses, model.shard_rows, weights_by_shard.get(shard))
        for shard in range(layout.n_shards)
    ]
    masses = model.slot_masses.reshape(shard_models[0].branches, -1)
    scores = []
    for text in texts:
        tokens = ["", "", "", *tokenize_words(text), ""]
        log_prob = 0
        hashes = parcels.hash_words(pa.array(tokens))
        slots, first_shards, shard_counts = layout.locate(hashes)
        for i in range(3, len(tokens)):
            shard_offset = (int(hashes[i - 2]) >> 8) % shard_counts[i - 1]
            shard_model = shard_models[
                (first_shards[i - 1] + shard_offset) % layout.n_shards
            ]
            class_idx, member_idx = divmod(slots[i], len(masses))
            history = np.array(
                [[hashes[i - 1]], [slots[i - 2]], [slots[i - 3]]], np.uint64
            )
            weight_rows = shard_model.rows(history, np.array([class_idx]))[:, :, 0]
            exp_logits = np.exp(
                shard_model.steps[weight_rows].sum(axis=1, dtype=float)
                * maxent.WEIGHT_STEP
            )
            class_scores = masses.sum(axis=1) * exp_logits[0]
            member_scores = masses[class_idx] * exp_logits[1]
            prob_in_slot = (counts[tokens[i]] + 0.1) / masses[class_idx, member_idx]
            log_prob += np.log10(
                class_scores[class_idx]
                / sum(class_scores)
                * member_scores[member_idx]
                / sum(member_scores)
            )
            log_prob += np.log10(prob_in_slot)
        scores.append(log_prob)
    return scores


def make_skewed_corpus():
    """Build a corpus where about half the texts are duplicates and one repeated word dominates."""
    return [*map(prose, range(40)), *["again " * 500] * 40, *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def sharded(spark):
    return lm_scoring.train(documents(spark, make_skewed_corpus()), **SMALL_SHARDS)


def test_scores_match_dense_reference_model(spark, sharded):
    texts = [prose(3), prose(3), prose(77), "again " * 3000, *EDGE_CASE_TEXTS]
    rows = lm_scoring.score(
        documents(spark, texts, [None] * len(texts)), sharded
    ).collect()
    expected = reference_scores(texts, make_skewed_corpus(), sharded)
    assert sorted(row.score for row in rows) == pytest.approx(
        sorted(expected), rel=1e-5
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, sharded):
    shuffled_df = (
        documents(spark, make_skewed_corpus())
        .repartition(7)
        .sortWithinPartitions("text")
    )
    retrained = lm_scoring.train(shuffled_df, **SMALL_SHARDS)
    assert_same_rows(collect_rows(retrained.shards), collect_rows(sharded.shards))


def test_group_count_scales_with_corpus_and_group_size_stays_bounded(spark, sharded):
    texts_df = lm_scoring._prepare_texts(
        documents(spark, make_skewed_corpus()), "doc_id", "text"
    )
    replicas = lm_scoring._plan_replicas(
        texts_df, spark.sparkContext.broadcast(sharded.layout), 1000
    )
    arrow_table = texts_df.toArrow().combine_chunks()
    token_block = parcels.TokenBlock(arrow_table["text"].chunk(0), sharded.layout)
    _, owners = token_block.parcels(replicas, arrow_table["lot"].to_numpy())
    assert (
        sharded.layout.n_shards > sharded.n_tokens // 1000 and max(replicas.counts) > 16
    )
    assert max(len(payload) // 2 for payload in owners.to_pylist()) <= 3000


def test_slot_count_grows_with_vocabulary_size(spark):
    vocab_dfs = (
        spark.range(n).selectExpr("string(id) word", "1L n") for n in (9, 2_000_000)
    )
    assert [lm_scoring._layout(df, 2**22)[0].n_slots for df in vocab_dfs] == [
        32**2,
        53**2,
    ]


def test_learns_word_order_from_bigrams_and_skip_grams(spark):
    rng = random.Random(1)

    def make_text(bigram_offset, skip_offset):
        starts = rng.choices(range(9), k=150)
        return " ".join(
            f"a{n} b{(n + bigram_offset) % 9} and c{(n + bigram_offset + skip_offset) % 9}"
            for n in starts
        )

    model = lm_scoring.train(documents(spark, [make_text(0, 0) for _ in range(300)]))
    scored_df = lm_scoring.score(
        documents(spark, [make_text(0, 0), make_text(1, 0), make_text(0, 1)]), model
    )
    in_distribution, wrong_bigrams, wrong_skip_grams = scored_df.orderBy(
        "doc_id"
    ).collect()
    assert in_distribution.score > 0.5 * in_distribution.base_score
    assert (
        in_distribution.score > max(wrong_bigrams.score, wrong_skip_grams.score) + 100
    )


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    masses = rng.random(40**2)
    slots = np.arange(40**2)
    model = maxent.MaxEnt(
        masses, 500, rng.integers(-127, 128, 500 * 40, np.int8).tobytes()
    )
    log_lifts = model.log_lifts(
        np.array([[7], [3], [0]], np.uint64).repeat(len(slots), axis=1), slots
    )
    assert np.exp(log_lifts) @ masses / masses.sum() == pytest.approx(1, abs=1e-5)


def test_word_hash_uses_all_bytes_and_ignores_adjacent_words():
    similar_words = {
        "a" * n + suffix for n in range(40) for suffix in ("", "b", "\0", "é")
    }
    words = [*sorted(similar_words), *map(str, range(50_000))]
    hashes = parcels.hash_words(pa.array(words))
    assert len(set(hashes)) == len(words) and not len(
        parcels.hash_words(pa.array(words)[:0])
    )
    assert list(hashes[:200]) == [
        parcels.hash_words(pa.array([word]))[0] for word in words[:200]
    ]
    for shift in (0, 8, 32):
        bucket_sizes = np.bincount(
            ((hashes >> np.uint64(shift)) % np.uint64(16)).astype(int)
        )
        assert bucket_sizes.max() < 1.15 * bucket_sizes.min()


def test_empty_input(spark):
    model = lm_scoring.train(documents(spark, []))
    assert lm_scoring.score(documents(spark, []), model).isEmpty()
    oov_row = lm_scoring.score(documents(spark, ["new"]), model).first()
    assert oov_row[:4] == pytest.approx((0, 2, 0, 0))
