"""Find near-duplicate embeddings with spherical-cap filters: decode, self-join on filters, verify.

Duplicates would make the self-join quadratic, so vectors are first grouped into cliques: clusters
tight enough that all members are guaranteed to be linked. A clique matches every filter that any
of its members matches. For two cliques that share a filter, the triangle inequality usually proves
that either all or none of their members are linked. Only the remaining pairs are compared vector
by vector, in tiles that emit link counts instead of pairs.

Vectors with the same label tend to share a direction and would all match the same filters. They
are therefore centred on their label's mean before decoding, which preserves pairwise distances.

Most filter collisions are false positives. The join drops nearly all of them using the Hamming
distance between short sign-bit signatures. An int8-quantized sketch of each centroid, with a known
error bound, prunes the rest. Full vectors are only shuffled for pairs that are close.
"""

from collections.abc import Iterator
from functools import partial
from math import acos, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.llm.batches import (
    Columns,
    sizes_to_offsets,
    to_list_array,
    map_partitions,
    make_arrow_udf,
)
from pacewright.llm.cap_filters import SIGNATURE_WORDS, CapCode
from pacewright.llm.components import with_component_ids
from pacewright.operators.frames import aggregate, with_columns_evaluated_once
from pacewright.operators.skew import Lookup, KeySharder
from pacewright.sources.folders import materialize, stage

# Margin in radians by which a bound must clear the threshold, well above acos rounding error.
_TOLERANCE = 1e-6
_MIN_CLUSTER_SIZE = 4
# Pseudo-count of zero vectors added to each label's mean, so a few vectors cannot shift it much.
_MEAN_DAMPING = 64
_MIN_OFFSET_COSINE = 0.5
_SIGNATURE_COLUMNS = [f"signs{n}" for n in range(SIGNATURE_WORDS)]
_VECTORS_PER_TILE = 256
_CLIQUES_PER_SHARD = 1000
_MAX_SCORES_IN_MEMORY = 2**21
_UNIT_VECTOR_SQL = "transform(vector, x -> x / norm)"
_SKETCH_SCHEMA = "steps array<tinyint>, norm double, error double"


def near_duplicates(
    embeddings: DataFrame,
    *,
    threshold: float = 0.93,
    recall: float = 0.98,
    seed: int = 0,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension are linked if their cosine similarity, in double
    precision, is at least ``threshold``. There are no false positives. Every row is indexed: a pair
    exactly at the threshold is found with probability ``recall``, and closer pairs with higher
    probability. ``component_id`` is the smallest id in the connected component, and the vector with
    that id is kept.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows are treated as separate vectors that link to each
    other. A row with a null id is never kept. Other columns are ignored, and empty input produces
    empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    is_valid_expr = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    rows = (
        embeddings.select(id_column, label, vector)
        .toDF("id", "label", "vector")
        .selectExpr(
            "id",
            "label",
            f"if(label IS NOT NULL AND {is_valid_expr}, vector, NULL) AS vector",
        )
    )
    max_label_count = (
        rows.groupBy("label").count().selectExpr("coalesce(max(count), 0)").first()[0]
    )
    code = CapCode.sized_for(max_label_count, threshold, recall, seed)

    members, cliques, centroids = _build_cliques(rows, code)
    candidate_pairs = _screened(
        _find_candidate_pairs(members, code), cliques, acos(threshold)
    )
    pairs = _verify_pairs(candidate_pairs, centroids, acos(threshold))
    fully_linked_pairs = pairs.filter("is_whole")
    partial_links = materialize(
        _count_tile_links(pairs.filter("NOT is_whole"), members, threshold)
    )

    edges = fully_linked_pairs.select("a", "b").union(
        partial_links.select("a", "b").distinct()
    )
    neighbour_sizes = fully_linked_pairs.selectExpr(
        "stack(2, a, b_size, b, a_size) AS (node, n)"
    )
    components = with_component_ids(cliques.select("node", "first_id"), edges).join(
        aggregate(neighbour_sizes, ["node"], "sum(n) AS n_whole"), "node", "left"
    )
    member_link_counts = members.select("row", "id", "node", "size").join(
        aggregate(partial_links, ["row"], "sum(n) AS n_partial"), "row", "left"
    )
    joined = Lookup(components).join(member_link_counts, ["node"], "left", by="row")
    return joined.selectExpr(
        "id",
        "size - 1 + coalesce(n_whole, 0) + coalesce(n_partial, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
        "(id = coalesce(component_id, id)) IS TRUE AS kept",
    ).withColumnRenamed("id", id_column)


def _build_cliques(
    rows: DataFrame, code: CapCode
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return rows with their clique's ``node`` and ``size``, the cliques, and each ``centre``.

    Vectors are bucketed by their best filter. In a large enough bucket, the vectors within half the
    threshold angle of the centroid form a clique. Every other vector forms a clique with its exact
    duplicates. A clique's ``node`` is the smallest row id among its members.
    """
    assign_filters = partial(_assign_best_filters, code=code)
    assignment = make_arrow_udf(
        rows.sparkSession, assign_filters, "norm double, filter long"
    )(F.col("vector"))
    bucketed = stage(
        rows.withColumn("place", assignment).selectExpr(
            *rows.columns,
            "monotonically_increasing_id() AS row",
            "place.norm",
            "nvl2(vector, xxhash64(label, size(vector), place.filter), NULL) AS home",
        )
    )
    dense_buckets = Lookup(
        bucketed.groupBy("home").count().filter(f"count >= {_MIN_CLUSTER_SIZE}")
    )
    coordinates = dense_buckets.join(bucketed, ["home"]).selectExpr(
        "home", f"posexplode({_UNIT_VECTOR_SQL}) AS (place, x)"
    )
    coordinate_sums = aggregate(coordinates, ["home", "place"], "sum(x) AS x")
    vector_sums = aggregate(
        coordinate_sums,
        ["home"],
        "sort_array(collect_list(struct(place, x))).x AS sums",
        "sum(x * x) AS square",
    )
    centroids = Lookup(
        vector_sums.selectExpr(
            "home", "transform(sums, x -> try_divide(x, sqrt(square))) AS centre"
        )
    )
    with_angles = with_columns_evaluated_once(
        centroids.join(bucketed, ["home"], "left"),
        f"{_angle_between(_UNIT_VECTOR_SQL, 'centre')} AS angle",
    )
    is_core_expr = f"angle < {acos(code.cosine) / 2 - _TOLERANCE}D"
    clique_key_expr = (
        f"to_json(struct(label, home, if({is_core_expr}, NULL, vector) AS vector))"
    )
    keyed = with_angles.selectExpr(
        "row",
        "id",
        "label",
        "vector",
        "norm",
        f"nvl2(vector, unhex(sha1({clique_key_expr})), NULL) AS clique",
        f"if({is_core_expr}, angle, 0) AS angle",
        f"if({is_core_expr}, centre, {_UNIT_VECTOR_SQL}) AS centre",
    )
    sketch = make_arrow_udf(
        rows.sparkSession, partial(_quantize_vectors, code=code), _SKETCH_SCHEMA
    )(F.col("centre"))
    clique_stats = aggregate(
        keyed.filter("vector IS NOT NULL").withColumn("sketch", sketch),
        ["clique", "label"],
        "min(row) AS node",
        "min(id) AS first_id",
        "count(*) AS size",
        "max(angle) AS radius",
        "first(sketch) AS sketch",
    )
    cliques = stage(clique_stats)
    multi_member_cliques = Lookup(
        cliques.filter("size > 1").select("clique", "node", "size")
    )
    members = multi_member_cliques.join(keyed, ["clique"], "left", by="row").selectExpr(
        "row",
        "id",
        "label",
        "vector",
        "norm",
        "nvl2(vector, coalesce(node, row), NULL) AS node",
        "coalesce(size, 1) AS size",
    )
    return stage(members), cliques, keyed.selectExpr("row AS node", "centre")


def _find_candidate_pairs(members: DataFrame, code: CapCode) -> DataFrame:
    """Return the clique pairs ``a`` < ``b`` that share a filter and have similar signatures.

    Most filters match only one clique. Decoding is cheap, so it runs twice instead of being
    persisted: once to find the shared filters, and once for the join.
    """
    vectors = members.filter("node IS NOT NULL").withColumn(
        "space", F.expr("xxhash64(label, size(vector))")
    )
    with_means = _compute_mean_vectors(vectors.filter("row = node")).join(
        vectors, ["space"], by="row"
    )

    def build_postings(*signature_columns: str) -> DataFrame:
        return map_partitions(
            with_means.select("node", "space", "size", "vector", "mean"),
            partial(_decode, code=code, with_signs=bool(signature_columns)),
            ", ".join(
                f"{name} long"
                for name in ("node", "space", "filter", *signature_columns)
            ),
        ).selectExpr("xxhash64(space, filter) AS cap", "node", *signature_columns)

    caps = aggregate(build_postings(), ["cap"], "min(node) < max(node) AS is_shared")
    shared_caps = Lookup(caps.filter("is_shared").select("cap"))
    postings = materialize(
        shared_caps.join(
            build_postings(*_SIGNATURE_COLUMNS, "leeway"), ["cap"], by="node"
        ).distinct()
    )

    sharder = KeySharder(postings, ["cap"], _CLIQUES_PER_SHARD)
    sharded = sharder.deal(postings, by="node")
    replicated = sharder.replicate(postings)
    collisions = sharded.alias("one").join(replicated.alias("other"), sharder.keys)
    hamming_expr = " + ".join(
        f"bit_count(one.{column} ^ other.{column})" for column in _SIGNATURE_COLUMNS
    )
    candidates = collisions.filter(
        f"({hamming_expr} > least(one.leeway, other.leeway)) IS NOT TRUE"
    )
    return (
        candidates.selectExpr("one.node AS a", "other.node AS b")
        .filter("a < b")
        .distinct()
    )


def _compute_mean_vectors(vectors: DataFrame) -> Lookup:
    """Compute the damped ``mean`` of the unit vectors in each ``space``."""
    coordinates = vectors.selectExpr(
        "space", f"posexplode({_UNIT_VECTOR_SQL}) AS (place, x)"
    )
    coordinate_means = aggregate(
        coordinates, ["space", "place"], f"sum(x) / (count(*) + {_MEAN_DAMPING}) AS x"
    )
    mean_expr = "sort_array(collect_list(struct(place, float(x) AS x))).x AS mean"
    return Lookup(aggregate(coordinate_means, ["space"], mean_expr))


def _decode(
    batches: Iterator[pa.RecordBatch], code: CapCode, with_signs: bool
) -> Iterator[Columns]:
    """Yield a row for each filter matched by a vector's offset from the mean.

    With ``with_signs``, each row also includes the signature and its maximum Hamming distance.

    Linked vectors are a bounded distance apart, so the longer of their offsets bounds the angle
    between the offsets. Vectors whose offsets are too short for a useful bound are also decoded
    without centring, using negative filter ids.
    """
    max_distance = sqrt(2 - 2 * code.cosine)
    min_cosine = min(_MIN_OFFSET_COSINE, code.cosine)
    for batch in batches:
        for indices, unit_vectors, _ in _iter_normalized_blocks(batch["vector"], code):
            offsets = unit_vectors - batch["mean"].take(
                indices
            ).flatten().to_numpy().reshape(unit_vectors.shape)
            offset_norms = np.linalg.norm(offsets, axis=1)
            cosine_bounds = np.sqrt(
                1 - (max_distance / np.maximum(offset_norms, max_distance)) ** 2
            )
            offsets[offset_norms < _TOLERANCE] = unit_vectors[offset_norms < _TOLERANCE]
            decode_passes = [
                (indices, offsets, np.maximum(cosine_bounds, min_cosine), 0)
            ]
            if (is_near_mean := cosine_bounds < min_cosine).any():
                decode_passes.append(
                    (
                        indices[is_near_mean],
                        unit_vectors[is_near_mean],
                        np.full(is_near_mean.sum(), code.cosine),
                        -1,
                    )
                )
            for row_indices, directions, cosines, xor_mask in decode_passes:
                vector_indices, filters = code.decode(directions, cosines)
                matched_rows = batch.select(["node", "space", "size"]).take(
                    row_indices[vector_indices]
                )
                signature_arrays = []
                if with_signs:
                    signatures, max_hamming = code.signs(directions, cosines)
                    # Members of a clique can have different signatures, so multi-member cliques
                    # get null signatures and skip the Hamming distance check.
                    is_multi_member = matched_rows["size"].to_numpy() > 1
                    signature_arrays = [
                        pa.array(x[vector_indices], mask=is_multi_member)
                        for x in (*signatures.T, max_hamming)
                    ]
                yield matched_rows["node"], matched_rows[
                    "space"
                ], filters ^ xor_mask, *signature_arrays


def _screened(pairs: DataFrame, cliques: DataFrame, limit: float) -> DataFrame:
    """Drop the pairs whose quantized sketches prove that they have no links."""
    for side in "ab":
        prefixed_columns = (
            f"{name} AS {side}_{name}" for name in ("label", "size", "radius", "sketch")
        )
        pairs = pairs.join(
            cliques.selectExpr(f"node AS {side}", *prefixed_columns), side
        )
    angle_expr = _angle_between(
        "a_sketch.steps", "b_sketch.steps", "a_sketch.norm * b_sketch.norm"
    )
    margin_expr = "a_radius + b_radius + a_sketch.error + b_sketch.error"
    close_pairs = pairs.filter(
        f"a_label = b_label AND {angle_expr} < {limit + _TOLERANCE}D + {margin_expr}"
    )
    return materialize(
        close_pairs.select("a", "b", "a_size", "b_size", "a_radius", "b_radius")
    )


def _verify_pairs(pairs: DataFrame, centroids: DataFrame, limit: float) -> DataFrame:
    """Return the pairs that may have links, with ``is_whole`` set if all members provably link."""
    centroids = materialize(
        _get_paired_nodes(pairs).join(centroids, ["node"], by="node")
    )
    for side in "ab":
        pairs = pairs.join(centroids.toDF(side, f"{side}_centre"), side)
    with_angles = with_columns_evaluated_once(
        pairs, f"{_angle_between('a_centre', 'b_centre')} AS angle"
    )
    close_pairs = with_angles.filter(
        f"angle - a_radius - b_radius < {limit + _TOLERANCE}D"
    )
    is_fully_linked_expr = (
        f"angle + a_radius + b_radius < {limit - _TOLERANCE}D AS is_whole"
    )
    return materialize(
        close_pairs.selectExpr("a", "b", "a_size", "b_size", is_fully_linked_expr)
    )


def _get_paired_nodes(pairs: DataFrame) -> Lookup:
    return Lookup(pairs.selectExpr("explode(array(a, b)) AS node").distinct())


def _count_tile_links(
    pairs: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Compare each clique pair tile by tile, returning the link count ``n`` per ``row`` and tile."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            results = [np.empty((4, 0), np.int64)]
            for a, b, *sides in zip(*batch.columns, strict=True):
                left, right = (_units(side.values.field("vector"))[0] for side in sides)
                is_linked = left @ right.T >= threshold
                row_ids = np.concatenate([side.values.field("row") for side in sides])
                counts = np.concatenate([is_linked.sum(axis=1), is_linked.sum(axis=0)])
                columns = np.broadcast_arrays(a.as_py(), b.as_py(), row_ids, counts)
                results.append(np.array(columns)[:, counts > 0])
            yield list(np.hstack(results))

    chunk_id = F.expr(f"pmod(xxhash64(row), ceil(size / {_VECTORS_PER_TILE}))")
    chunked_members = (
        _get_paired_nodes(pairs)
        .join(members, ["node"], by="row")
        .withColumn("part", chunk_id)
    )
    chunks = materialize(
        aggregate(
            chunked_members, ["node", "part"], "collect_list(struct(row, vector))"
        )
    )
    for side in "ab":
        last_chunk_expr = f"ceil({side}_size / {_VECTORS_PER_TILE}) - 1"
        pairs = pairs.selectExpr(
            "*", f"explode(sequence(0L, {last_chunk_expr})) AS {side}_part"
        )
    for side in "ab":
        join_keys = [side, f"{side}_part"]
        pairs = pairs.join(chunks.toDF(*join_keys, f"{side}_members"), join_keys)
    tiles = pairs.select("a", "b", "a_members", "b_members")
    return map_partitions(tiles, count_links, "a long, b long, row long, n long")


def _angle_between(left: str, right: str, norm_product: str = "1D") -> str:
    """Build the SQL for the angle between two vectors, given the product of their norms."""
    products_expr = f"zip_with({left}, {right}, (p, q) -> double(p) * q)"
    angle_expr = (
        f"acos(if(abs(dot) > {norm_product}, sign(dot), dot / ({norm_product})))"
    )
    return f"aggregate({products_expr}, 0D, (total, term) -> total + term, dot -> {angle_expr})"


def _quantize_vectors(vectors: pa.ListArray, code: CapCode) -> Columns:
    """Quantize directions to int8, returning the vectors, their norms and their angular errors."""
    offsets = sizes_to_offsets(vectors.value_lengths().fill_null(0).to_numpy())
    quantized, (norms, errors) = np.zeros(offsets[-1], np.int8), np.ones(
        (2, len(vectors))
    )
    for indices, unit_vectors, _ in _iter_normalized_blocks(vectors, code):
        rounded = np.rint(
            unit_vectors * (127 / np.abs(unit_vectors).max(axis=1, keepdims=True))
        )
        quantized[offsets[indices, None] + np.arange(unit_vectors.shape[1])] = rounded
        norms[indices] = np.linalg.norm(rounded, axis=1)
        errors[indices] = np.arccos(
            np.minimum((unit_vectors * rounded).sum(axis=1) / norms[indices], 1)
        )
    return to_list_array(quantized, offsets), norms, errors


def _assign_best_filters(vectors: pa.ListArray, code: CapCode) -> Columns:
    norms = np.ones(len(vectors))
    filters = np.zeros(len(vectors), np.int64)
    for indices, unit_vectors, block_norms in _iter_normalized_blocks(vectors, code):
        norms[indices], filters[indices] = block_norms, code.nearest(unit_vectors)
    return norms, filters


def _iter_normalized_blocks(
    vectors: pa.ListArray, code: CapCode
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield indices, unit vectors and norms of non-null vectors in small same-dimension blocks."""
    dimensions = vectors.value_lengths().fill_null(0).to_numpy()
    block_size = max(_MAX_SCORES_IN_MEMORY // (code.n_blocks * code.n_words), 1)
    for dimension in np.unique(dimensions[dimensions > 0]):
        row_indices = np.flatnonzero(dimensions == dimension)
        for block_indices in np.split(
            row_indices, range(block_size, len(row_indices), block_size)
        ):
            yield block_indices, *_units(vectors.take(block_indices))


def _units(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    max_abs = np.abs(matrix).max(axis=1)
    norms = max_abs * np.linalg.norm(matrix / max_abs[:, None], axis=1)
    return matrix / norms[:, None], norms
