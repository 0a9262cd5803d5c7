from itertools import product

import numpy as np
import pytest

from pacewright.llm import embedding_dedup, queries
from pacewright.llm.cap_filters import CapCode
from pacewright.sources.folders import materialize
from tests.llm.support import label_connected_components, with_clashing_columns
from tests.made_up import make_df


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_matches(spark, vectors, labels, **options):
    vectors = vectors.astype(np.float32)
    df = make_df(
        spark, "embeddings", zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    actual = sorted(embedding_dedup.near_duplicates(df, **options).collect())
    unit_vectors = normalize(vectors.astype(float))
    return actual, (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)


def test_sample_has_no_near_duplicates(spark, sample_dir):
    rows = queries.embedding_duplicates(spark, sample_dir).collect()
    assert len(rows) == queries.read_corpus(spark, sample_dir, "embeddings").count()
    assert all(row[1:] == (0, row.vec_id, True) for row in rows)


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(1500, 64)))
    neighbors = [
        rotate_vectors(rng, base[:1000], 0.93001),
        rotate_vectors(rng, base[1000:], 0.92999),
    ]
    actual, adjacency = get_actual_and_expected_matches(
        spark, np.vstack([base, *neighbors]), np.zeros(3000, int)
    )
    n_links = np.array([row.n_links for row in actual])
    assert (n_links <= adjacency.sum(axis=1) - 1).all()
    assert n_links.sum() / 2000 >= 0.96


@pytest.mark.parametrize("typical_cosine", [0.5, 0.7])
def test_candidate_count_scales_near_linearly_for_anisotropic_vectors(
    spark, monkeypatch, typical_cosine
):
    rng = np.random.default_rng(5)
    candidate_counts = []
    original_screened = embedding_dedup._screened

    def count_and_screen(pairs_df, *args):
        pairs_df = materialize(pairs_df)
        candidate_counts.append(pairs_df.count())
        return original_screened(pairs_df, *args)

    monkeypatch.setattr(embedding_dedup, "_screened", count_and_screen)
    for n in (500, 2000):
        noise = rng.normal(size=(n, 64)) * np.sqrt((1 - typical_cosine) / 64)
        base = normalize(np.sqrt(typical_cosine / 64) + noise)
        vectors = np.vstack([base, rotate_vectors(rng, base[: n // 2], 0.93001)])
        actual, adjacency = get_actual_and_expected_matches(
            spark, vectors, np.zeros(len(vectors), int)
        )
        assert sum(row.n_links for row in actual) >= 0.96 * (
            adjacency.sum() - len(vectors)
        )
        assert candidate_counts[-1] < len(vectors)
    assert candidate_counts[1] < 6 * candidate_counts[0]


def test_recall_holds_for_vectors_at_label_centroid(spark):
    rng = np.random.default_rng(6)
    vectors = normalize(
        1 + rng.choice([0, 0.2, 0.3, 0.4], (300, 1)) * rng.normal(size=(300, 64))
    )
    actual, adjacency = get_actual_and_expected_matches(
        spark, vectors, np.zeros(300, int)
    )
    assert sum(row.n_links for row in actual) >= 0.99 * (adjacency.sum() - 300)


@pytest.mark.parametrize(("n_vectors", "length"), [(10**8, 64), (10**4, 768)])
def test_recall_holds_with_three_blocks_and_for_projected_vectors(n_vectors, length):
    rng = np.random.default_rng(7)
    code = CapCode.sized_for(n_vectors, 0.93, 0.98, 0)
    base = normalize(rng.normal(size=(400, length)))
    left_keys, right_keys = (
        set(zip(*code.decode(side))) for side in (base, rotate_vectors(rng, base, 0.93))
    )
    assert len({pair_idx for pair_idx, _ in left_keys & right_keys}) >= 0.95 * len(base)


def test_dense_clusters_chains_and_labels_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centroids = normalize(rng.normal(size=(3, 64)))
    chain = [centroids[2:]]
    for _ in range(25):
        chain.append(rotate_vectors(rng, chain[-1], 0.95))
    cluster = centroids[:1].repeat(600, axis=0)
    vectors = np.vstack(
        [
            *(
                cluster[:300],
                rotate_vectors(rng, cluster, 0.995),
                rotate_vectors(rng, cluster[:30], 0.935),
            ),
            *(rotate_vectors(rng, centroids[1:2].repeat(80, axis=0), 0.965), *chain),
        ]
    )
    vectors = rng.permutation(vectors) * rng.choice([0.5, 1, 1, 40], (len(vectors), 1))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    actual, adjacency = get_actual_and_expected_matches(
        spark, vectors, labels, recall=0.9995
    )
    ids = list(range(len(vectors)))
    components = label_connected_components(ids, lambda a, b: adjacency[a, b])
    assert actual == [
        (i, adjacency[i].sum() - 1, components[i], i == components[i]) for i in ids
    ]


def test_sketch_quantization_error_does_not_change_matches(spark):
    # One coordinate dominates, so all the others quantize to zero.
    rng = np.random.default_rng(4)
    base = normalize(
        np.hstack([np.full((40, 1), 300.0), rng.choice([-1, 1], (40, 63))])
    )
    neighbors = [
        rotate_vectors(rng, base[:20], 0.93001),
        rotate_vectors(rng, base[20:], 0.92999),
    ]
    vectors = np.vstack([base, *neighbors])
    labels = np.tile(np.arange(40), 2)
    actual, adjacency = get_actual_and_expected_matches(
        spark, vectors, labels, recall=0.9995
    )
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()


def test_handles_invalid_vectors_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(31, [1e-30, 2e-30], 1), (30, [1e30, 2e30], 1), (31, [1e-30, 2e-30], 1)]
    df = with_clashing_columns(
        make_df(spark, "embeddings", [*rows, (None, [1.0, 2.1], 1)])
    )
    assert embedding_dedup.near_duplicates(df).orderBy("vec_id").collect() == [
        (None, 3, 30, False),
        *singletons,
        *[(30, 3, 30, True), (31, 3, 30, False), (31, 3, 30, False)],
    ]


def test_empty_input(spark):
    assert embedding_dedup.near_duplicates(make_df(spark, "embeddings", [])).isEmpty()


def test_list_decoding_returns_exactly_the_filters_meeting_threshold():
    code = CapCode(cosine=0.93, recall=0.98, n_blocks=3, n_words=12, seed=0)
    unit_vectors = normalize(np.random.default_rng(3).normal(size=(20, 64)))
    scores = code.scores(unit_vectors).astype(float)
    expected = {
        (vector_idx, filter_id)
        for vector_idx in range(len(unit_vectors))
        for filter_id, block_scores in enumerate(product(*scores[:, vector_idx]))
        if sum(block_scores)
        >= min(code.height(64), sum(scores[:, vector_idx].max(axis=1)))
    }
    assert set(zip(*code.decode(unit_vectors))) == expected
