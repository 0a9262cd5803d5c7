import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pacewright.llm import components, queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    label_connected_components,
    with_clashing_columns,
    tokenize_words,
)
from tests.made_up import make_df


def reference_fingerprint(text):
    words = tokenize_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(ids, texts):
    fingerprints = [reference_fingerprint(text) for text in texts]
    labels = label_connected_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return sorted(zip(ids, (f"{bits:016x}" for bits in fingerprints), labels))


def test_sample_matches_brute_force_reference(spark, sample_dir):
    ids, texts = zip(
        *queries.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert sorted(
        queries.simhash_dedup(spark, sample_dir).collect()
    ) == reference_groups(ids, texts)


def test_handles_edge_case_texts_near_duplicates_and_clashing_columns(spark):
    long_text = prose(1, 4000)
    texts = [
        *EDGE_CASE_TEXTS,
        "tied vote of four",
        long_text,
        long_text + " more",
        long_text.upper(),
        long_text,
        prose(2),
    ]
    ids = [-(2**62) + 5 * n for n in reversed(range(len(texts)))]
    actual = simhash.find_near_duplicates(
        with_clashing_columns(documents(spark, texts, ids))
    ).collect()
    assert sorted(actual) == reference_groups(ids, texts)
    assert len({row.component_id for row in actual}) == len(texts) - 5


def test_shingle_hash_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(F.xxhash64(F.lit("één two three"))).first()[0]
    assert simhash.fingerprints(pa.array(["één  Two\nthree"]), 3)[0].tolist() == [
        expected
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    texts = [prose(1)] * 4 + [prose(2)] * 2 + [prose(3), None, ""]
    docs = with_clashing_columns(
        documents(spark, texts, [7, 3, 3, None, None, None, 3, 9, 8])
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(3, prose(1)), (None, prose(2)), (3, prose(3)), (8, "")]
    assert Counter(deduplicated.select("doc_id", "text").collect()) == Counter(expected)


def test_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for base_mask in (0, simhash.build_covering_masks(0, 2)[3]):
        masks = [
            mask % 2**64 for mask in simhash.build_covering_masks(base_mask, radius)
        ]
        free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
        for bits in combinations(free_bits, radius):
            assert any(not mask & sum(bits) for mask in masks)


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(3)
    flips = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for _ in range(500)
    )
    nodes = sorted({(0x5DEECE66D ^ flip) - 2**63 for flip in flips})
    edges = simhash.find_spanning_edges(
        make_df(spark, "node bigint", zip(nodes)), 2, bucket_size=8
    )
    roots = dict(zip(*components.contract_to_stars(np.array(edges.collect()).T)))
    bits = [node % 2**64 for node in nodes]
    expected = label_connected_components(
        nodes, lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2
    )
    assert [roots.get(node, node) for node in nodes] == expected
    assert 1 < len(set(expected)) < len(nodes)


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = [*range(0, 300, 2), *range(299, 0, -2)]
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(300, 500)),
        (500, 500),
    ]
    nodes = spark.range(502).selectExpr("id AS node", "-id AS first_id")
    labeled = components.with_component_ids(
        nodes, make_df(spark, "a bigint, b bigint", edges)
    )
    sizes = labeled.groupBy("component_id").count().collect()
    assert dict(sizes) == {-299: 300, -499: 200, -500: 1, -501: 1}
