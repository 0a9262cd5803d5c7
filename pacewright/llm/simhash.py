"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

A covering family (Pagh, SODA 2016) is a set of bit masks in which, for any ``radius`` bits, at
least one mask excludes them all. Fingerprints within that Hamming distance therefore collide under
some mask, so there are no false negatives.

Identical fingerprints are deduplicated first. Oversized buckets are split recursively on the bits
their mask does not use, until all are small enough. Buckets emit spanning edges, never all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pacewright.llm.batches import (
    Columns,
    map_partitions,
    make_arrow_udf,
    sanitize_text,
)
from pacewright.llm.columns import AliasedInput, document_key, row_hash_expr
from pacewright.llm.components import EDGE_SCHEMA, contract_to_stars, with_component_ids
from pacewright.llm.words import flatten_strings, tokenize_ascii
from pacewright.operators.frames import aggregate
from pacewright.operators.skew import Lookup
from pacewright.sources.folders import materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = 256,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, hex ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits. ``component_id``
    is the smallest id in the connected component. Buckets larger than ``bucket_size`` are split
    without losing links.

    A text shorter than a shingle is treated as one shingle. Null or blank text has fingerprint zero
    and is linked like any other. A bit with a tied vote is 0. Texts are not truncated. Each row is
    fingerprinted independently, so duplicate rows and null ids are also returned; a component with
    only null ids has a null ``component_id``. Other columns are ignored, and empty input produces
    empty output.
    """
    clustered = _cluster_documents(
        docs, shingle_words, radius, bucket_size, id_column, text
    )
    return clustered.select(
        F.col("document.id").alias(id_column),
        F.lower(F.lpad(F.hex("node"), _FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = 256,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per component found by :func:`find_near_duplicates`.

    The row with the smallest id is kept, with ties broken by text hash. If that row is duplicated,
    only one copy is kept.
    """
    clustered = _cluster_documents(
        docs, shingle_words, radius, bucket_size, id_column, text
    )
    doc_counts = aggregate(
        clustered, ["document"], "any(document = survivor) AS stays", "count(*) AS n"
    )
    duplicates = Lookup(
        doc_counts.filter("n > 1 OR NOT stays"), "count_if(stays) AS n_repeated"
    )
    aliased = AliasedInput(docs, document=document_key(id_column, text))
    flagged = duplicates.join(
        aliased.rows, ["document"], "left", by=row_hash_expr(aliased.rows)
    )
    deduplicated = flagged.filter("stays IS NULL")
    if duplicates.measured["n_repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(["document"])
        )
    return aliased.restore(deduplicated)


def fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    """Compute each text's SimHash as the bitwise majority of its shingles' XXH64 hashes."""
    words = tokenize_ascii(texts)
    buffer, offsets = flatten_strings(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    remaining = words.counts[words.owners] - words.places
    starts = np.flatnonzero((remaining >= shingle_words) | (words.places == 0))
    end_offsets = offsets[starts + np.minimum(remaining[starts], shingle_words)] - 1
    shingles = (
        buffer[start:end] for start, end in zip(offsets[starts].data, end_offsets.data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    text_ids = words.owners[starts]
    votes = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(votes) > np.bincount(text_ids, minlength=len(texts))[:, None]
    )
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def build_covering_masks(mask: int, radius: int) -> list[int]:
    """Extend a signed 64-bit mask into a covering family over its unset bits.

    For any ``radius`` unset bits, at least one returned mask excludes them all. Each unset bit is
    assigned a non-zero binary vector of length ``radius + 1``, and each such vector defines a mask
    of the bits with which its dot product is odd. ``radius`` vectors cannot span that space, so
    some vector is orthogonal to them all.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = [
        *(1 << shift for shift in range(_FINGERPRINT_BITS - 1)),
        -(1 << _FINGERPRINT_BITS - 1),
    ]
    free_bits = list(zip((bit for bit in bits if not mask & bit), cycle(vectors)))
    return [
        mask
        | sum(
            bit
            for bit, bit_vector in free_bits
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_spanning_edges(nodes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Return spanning edges between the distinct fingerprints in ``node``.

    They give the same connected components as linking every pair within ``radius``.
    """
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "the radius must not be negative, nor a bucket smaller than 2 ** radius"
        )
    masks, pending, small_buckets = {0}, nodes.selectExpr("node", "0L AS mask"), []
    while masks:
        families = ", ".join(
            f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in build_covering_masks(mask, radius))})"
            for mask in masks
        )
        entries = pending.selectExpr(
            "node", f"explode(map({families})[mask]) AS finer"
        ).selectExpr("node", "finer AS mask", "node & finer AS bucket")
        if small_buckets:
            entries = entries.distinct()
        sizes = aggregate(entries, ["mask", "bucket"], "count(*) AS size")
        oversized = Lookup(
            sizes.filter(f"size > {bucket_size}"), "collect_set(mask) AS masks"
        )
        flagged = oversized.join(entries, ["mask", "bucket"], "left", by="node")
        small_buckets.append(
            flagged.filter("size IS NULL").select("mask", "bucket", "node")
        )
        masks, pending = oversized.measured["masks"], flagged.filter("size IS NOT NULL")
    buckets = reduce(DataFrame.union, small_buckets).repartition("mask", "bucket")
    sorted_buckets = buckets.sortWithinPartitions("bucket", "mask")
    return map_partitions(
        sorted_buckets, partial(_link_buckets, radius=radius), EDGE_SCHEMA
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    bucket_size: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return each ``document`` with its fingerprint (``node``) and its component's ``survivor``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    kernel = partial(fingerprints, shingle_words=shingle_words)
    fingerprint = make_arrow_udf(docs.sparkSession, kernel, "node long")(
        sanitize_text(text)
    )["node"]
    key = document_key(id_column, text)
    fingerprinted = materialize(
        docs.select(key.alias("document"), fingerprint.alias("node"))
    )
    first_id_expr = "min(struct(document.id IS NULL AS unnamed, document)) AS first_id"
    nodes = materialize(
        aggregate(fingerprinted, ["node"], first_id_expr, "count(*) AS n_rows")
    )
    labelled = with_component_ids(
        nodes, find_spanning_edges(nodes, radius, bucket_size)
    )
    duplicate_nodes = labelled.filter("n_rows > 1 OR component_id != first_id")
    survivors = Lookup(
        duplicate_nodes.selectExpr("node", "component_id.document AS survivor")
    )
    return (
        survivors.join(fingerprinted, ["node"], "left")
        .withColumn("survivor", F.coalesce("survivor", "document"))
        .withColumn("component_id", F.col("survivor.id"))
    )


def _link_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    """Yield spanning edges by comparing entries of each sorted bucket at increasing offsets."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        nodes = entries[2]
        is_boundary = np.concatenate(
            [[True], (entries[:2, 1:] != entries[:2, :-1]).any(axis=0), [True]]
        )
        carryover = entries[:, np.flatnonzero(is_boundary)[-2] :]
        edges = [np.empty((2, 0), np.int64)]
        left = np.arange(len(nodes))
        offset = 1
        while len(left := left[~is_boundary[left + offset]]):
            distances = np.bitwise_count(
                (nodes[left] ^ nodes[left + offset]).view(np.uint64)
            )
            matches = left[distances <= radius]
            edges.append([nodes[matches], nodes[matches + offset]])
            offset += 1
        yield contract_to_stars(np.hstack(edges))
