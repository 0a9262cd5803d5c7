"""Train a language model on a corpus and score documents by log probability.

A token's probability is its slot's probability under the maximum-entropy model, multiplied by the
token's share of the slot's smoothed corpus count. Probabilities therefore sum to one over the
vocabulary plus the unknown word, and a text's score is its unigram score plus an adjustment for
each token's history.

The model scales with the corpus: a larger vocabulary gets more slots, and there is one shard of
hashed weights for every few million tokens. Weights are never sent to the texts. Instead, tokens
are shuffled to their shards (see :mod:`pacewright.llm.parcels`), where training and scoring run. A
larger corpus increases the number of groups rather than their size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.llm.batches import (
    Columns,
    pack_blobs,
    to_list_array,
    apply_per_group,
    map_partitions,
    split_text_batches,
    unpack_blobs,
    sanitize_text,
)
from pacewright.llm.maxent import MaxEnt, average_weight_tables
from pacewright.llm.parcels import (
    END,
    TOKEN_MESSAGE_SCHEMA,
    ReceivedTokens,
    VocabularyLayout,
    ShardReplicas,
    TokenBlock,
    hash_words,
)
from pacewright.llm.words import tokenize_ascii
from pacewright.operators.frames import aggregate, create_local_df
from pacewright.session import unless_configured
from pacewright.sources.folders import stage

SMOOTHING = 0.1

_BLOCK_BYTES = 8 * 2**20
_BLOCK_TEXTS = 2**16
_MAX_WORDS_IN_MEMORY = 1_000_000
_MIN_CLASSES = 32
# Caps the lists of most frequent words and most loaded shards sent to tasks. Any word or shard
# beyond the cap accounts for at most a millionth of the tokens.
_MAX_VOCABULARY_SIZE = 2**20
_MERGE_FAN_IN = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_WEIGHTS_SCHEMA = "shard long, replica long, weights binary, uses binary"
# Partial sums over one text's tokens within one group. ``gain`` is the log probability ratio of a
# token to an unknown word, and ``lift`` is the further adjustment for the token's history.
_PARTIAL_SUMS_DTYPE = np.dtype(
    [("text", "u2"), ("n_known", "u4"), ("gain", "f8"), ("lift", "f8")]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shards`` holds each ``shard``'s ``weights`` and per-``word`` counts ``n``."""

    layout: VocabularyLayout
    slot_masses: np.ndarray
    shards: DataFrame
    shard_tokens: int
    shard_rows: int
    n_tokens: int


def train(
    docs: DataFrame,
    *,
    shard_tokens: int = 2**22,
    shard_rows: int = 2**16,
    id_column: str = "doc_id",
    text: str = "text",
) -> LanguageModel:
    """Train a language model on every token in ``docs``.

    Texts are split on whitespace, A-Z is lowercased, and an end token is appended. The model has
    ``shard_rows`` rows of weights for every ``shard_tokens`` tokens. Each shard takes gradient steps
    on its own tokens. Overloaded shards are split into replicas whose weights are averaged. The
    result depends on the ids and texts, but not on row order or partitioning.

    Null texts are treated as empty, texts are never truncated, duplicate rows are counted each time,
    and other columns are ignored. Empty input produces a model with an empty vocabulary.
    """
    if min(shard_tokens, shard_rows) < 1:
        raise ValueError("a shard needs a positive number of tokens and of rows")
    texts_df = _prepare_texts(docs, id_column, text).drop("id")
    partial_counts_df = map_partitions(
        texts_df.select("text"), _count_tokens, "word string, n long"
    )
    counts_df = _stage_and_clean_shuffle(
        aggregate(partial_counts_df, ["word"], "sum(n) AS n")
    )
    layout, n_tokens = _layout(counts_df, shard_tokens)
    layout_bc = docs.sparkSession.sparkContext.broadcast(layout)

    def locate_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns, *layout_bc.value.locate(hash_words(batch["word"]))

    location_schema = "slot long, first_shard long, spread long"
    words_df = stage(
        map_partitions(
            counts_df, locate_words, f"word string, n long, {location_schema}"
        )
    )
    slot_masses = _compute_slot_masses(words_df, layout.n_slots)
    vocabulary_df = words_df.selectExpr(
        "*", "explode(sequence(0, spread - 1)) AS step"
    ).selectExpr(f"(first_shard + step) % {layout.n_shards} AS shard", "word", "n")
    weights_df = _train_shards(
        texts_df, layout_bc, slot_masses, shard_tokens, shard_rows
    )
    shards_df = vocabulary_df.unionByName(weights_df, allowMissingColumns=True)
    return LanguageModel(
        layout, slot_masses, shards_df, shard_tokens, shard_rows, n_tokens
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the full, untruncated text under the model, and
    ``base_score`` is the same under the smoothed unigram model. A token is known if it occurred in
    training. A null or empty text consists of just the end token. Null ids and duplicate rows are
    preserved, identical texts get identical scores, other columns are ignored, and empty input
    produces empty output.
    """
    texts_df = _prepare_texts(docs, id_column, text)
    sc = docs.sparkSession.sparkContext
    layout_bc = sc.broadcast(model.layout)
    slot_masses_bc = sc.broadcast(model.slot_masses)
    replicas = _plan_replicas(texts_df, layout_bc, model.shard_tokens)
    shard_rows = model.shard_rows
    # A block's metadata goes through the same shuffle as its token messages, in a separate group.
    id_type = texts_df.schema["id"].dataType.simpleString()
    metadata_schema = f"ids array<{id_type}>, lengths array<long>"

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, tokens in _blocks(batches, layout_bc):
            block_id = block["row"][0].as_py()
            offsets = [0, len(block)]
            columns, owners = tokens.parcels(replicas, block["lot"].to_numpy())
            yield *columns, owners, np.full(len(owners), block_id), *[
                pa.nulls(len(owners))
            ] * 2
            metadata = to_list_array(block["id"], offsets), to_list_array(
                tokens.lengths, offsets
            )
            yield [-1 - block_id], *[pa.nulls(1)] * 4, [block_id], *metadata

    def score_group(messages: pa.Table, shard: pa.Table) -> Columns:
        passthrough = (
            messages[name].combine_chunks() for name in ("block", "ids", "lengths")
        )
        if not len(messages) or messages["group"][0].as_py() < 0:
            return *passthrough, pa.nulls(len(messages))
        maxent = MaxEnt(
            slot_masses_bc.value, shard_rows, *shard["weights"].drop_null().to_pylist()
        )
        return *passthrough, _sums(
            messages, layout_bc.value, maxent, shard.drop(["weights"]).drop_null()
        )

    messages_df = map_partitions(
        texts_df.withColumn("row", F.monotonically_increasing_id()),
        emit_messages,
        f"{TOKEN_MESSAGE_SCHEMA}, owners binary, block long, {metadata_schema}",
    )
    shards_df = _replicate_shards(model.shards, replicas, model.layout.n_shards)
    partial_sums_df = apply_per_group(
        [messages_df, shards_df],
        "group",
        score_group,
        f"block long, {metadata_schema}, sums binary",
    )
    totals_schema = (
        f"id {id_type}, n_tokens long, n_known long, gain double, lift double"
    )
    base_expr = (
        f"n_tokens * {float(np.log10(SMOOTHING / model.slot_masses.sum()))}D + gain"
    )
    scored_df = apply_per_group(
        [partial_sums_df], "block", _aggregate_block_scores, totals_schema
    ).selectExpr(
        "id",
        "n_tokens",
        "n_known",
        f"{base_expr} AS base_score",
        f"least({base_expr} + lift, 0) AS score",
    )
    return scored_df.withColumnRenamed("id", id_column)


def _prepare_texts(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Select the id and text, and add ``lot``, a hash of both that tells duplicate texts apart."""
    df = docs.select(F.col(id_column).alias("id"), sanitize_text(text).alias("text"))
    return df.selectExpr("*", "xxhash64(id, text) AS lot")


def _stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Stage a DataFrame and clean up its shuffle files to free disk space for the next step."""
    with unless_configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return stage(df)


def _blocks(batches: Iterator[pa.RecordBatch], layout_bc: Broadcast) -> Iterator[tuple]:
    for batch in split_text_batches(batches, _BLOCK_BYTES):
        for start in range(0, len(batch), _BLOCK_TEXTS):
            block = batch[start : start + _BLOCK_TEXTS]
            yield block, TokenBlock(block["text"], layout_bc.value)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> Columns:
        words, counts = pa.concat_arrays(partial_counts).flatten()
        encoded = words.dictionary_encode()
        return encoded.dictionary, np.bincount(encoded.indices, counts).astype(np.int64)

    buffer, n_texts = [], 0
    for batch in split_text_batches(batches, _BLOCK_BYTES):
        if sum(map(len, buffer)) > _MAX_WORDS_IN_MEMORY:
            yield merge_counts(buffer)
            buffer = []
        buffer.append(tokenize_ascii(batch["text"]).values.value_counts())
        n_texts += len(batch)
    if n_texts:
        yield merge_counts(buffer)
        yield [END], [n_texts]


def _layout(counts_df: DataFrame, shard_tokens: int) -> tuple[VocabularyLayout, int]:
    """Return the vocabulary layout and the total token count.

    Roughly the top ``sqrt(n_words)`` words get a dedicated slot.
    """
    spread_threshold = ceil(shard_tokens / 4)
    n_tokens, n_words, n_hot_words = counts_df.selectExpr(
        "coalesce(sum(n), 0)", "count(*)", f"count_if(n > {spread_threshold})"
    ).first()
    n_classes = max(
        int((2 * min(n_words**0.5, _MAX_VOCABULARY_SIZE)) ** 0.5), _MIN_CLASSES
    )
    # The extra shards add parallelism for small corpora, which would otherwise leave most cores idle.
    n_slots = n_classes**2
    n_shards = n_tokens // shard_tokens + 1 + (n_tokens >> 12).bit_length()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (hash_words(batch["word"]).view(np.int64), batch["n"]) for batch in batches
        )

    n_top_words = min(max(n_slots // 2, n_hot_words), _MAX_VOCABULARY_SIZE)
    top_words_df = counts_df.orderBy(F.desc("n"), "word").limit(n_top_words)
    top_words = map_partitions(
        top_words_df, hash_batches, "hash long, n long"
    ).toArrow()
    hashes = top_words["hash"].to_numpy().view(np.uint64)
    counts = top_words["n"].to_numpy()
    order = np.argsort(hashes)
    ranks = np.argsort(np.argsort(-counts[order], kind="stable"))
    spreads = np.minimum((counts[order] - 1) // spread_threshold + 1, n_shards)
    return VocabularyLayout(n_slots, n_shards, hashes[order], ranks, spreads), n_tokens


def _compute_slot_masses(words_df: DataFrame, n_slots: int) -> np.ndarray:
    """Return each slot's smoothed count. The unknown word can hash to any of the shared slots."""
    slot_totals = aggregate(
        words_df, ["slot"], f"sum(n) + {SMOOTHING}D * count(*) AS mass"
    ).toArrow()
    masses = np.zeros(n_slots)
    masses[slot_totals["slot"].to_numpy()] = slot_totals["mass"].to_numpy()
    masses[n_slots // 2 :] += SMOOTHING / (n_slots - n_slots // 2)
    return masses


def _plan_replicas(
    texts_df: DataFrame, layout_bc: Broadcast, shard_tokens: int
) -> ShardReplicas:
    """Count the tokens routed to each shard and split skewed shards into replicas."""

    def count_shard_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, tokens in _blocks(batches, layout_bc):
            yield pa.array(tokens.shards).value_counts().flatten()

    loads_df = map_partitions(
        texts_df.select("text"), count_shard_tokens, "shard long, n long"
    )
    replica_counts_df = aggregate(
        loads_df, ["shard"], f"bigint(round(sum(n) / {shard_tokens})) AS needed"
    )
    skewed_df = (
        replica_counts_df.filter("needed > 1")
        .orderBy(F.desc("needed"), "shard")
        .limit(_MAX_VOCABULARY_SIZE)
    )
    return ShardReplicas(
        *(column.to_numpy() for column in skewed_df.toArrow().sort_by("shard"))
    )


def _replicate_shards(
    shards_df: DataFrame, replicas: ShardReplicas, n_shards: int
) -> DataFrame:
    replica_counts = zip(
        replicas.shards.tolist(), replicas.counts.tolist(), strict=True
    )
    replica_counts_df = create_local_df(
        shards_df.sparkSession, replica_counts, "shard long, needed long"
    )
    return (
        shards_df.join(replica_counts_df, "shard", "left")
        .selectExpr("*", "explode(sequence(0, coalesce(needed, 1) - 1)) AS replica")
        .selectExpr(f"shard + {n_shards} * replica AS group", "word", "n", "weights")
    )


def _train_shards(
    texts_df: DataFrame,
    layout_bc: Broadcast,
    slot_masses: np.ndarray,
    shard_tokens: int,
    shard_rows: int,
) -> DataFrame:
    """Train each ``shard`` and return its ``weights``, averaged across any replicas."""
    replicas = _plan_replicas(texts_df, layout_bc, shard_tokens)
    n_shards = layout_bc.value.n_shards
    slot_masses_bc = texts_df.sparkSession.sparkContext.broadcast(slot_masses)

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, tokens in _blocks(batches, layout_bc):
            yield tokens.parcels(replicas, block["lot"].to_numpy())[0]

    def train_group(messages: pa.Table) -> Columns:
        tokens = ReceivedTokens(messages, layout_bc.value)
        maxent = MaxEnt(slot_masses_bc.value, shard_rows)
        tokens.shuffle()
        for histories, slots in tokens.slabs():
            maxent.learn(histories, slots)
        replica, shard = divmod(messages["group"][0].as_py(), n_shards)
        return [shard], [replica], [maxent.stored()], [maxent.uses.tobytes()]

    def merge_replicas(group: pa.Table) -> Columns:
        weights, usage_counts = average_weight_tables(
            group["weights"].to_pylist(), group["uses"].to_pylist()
        )
        return (
            [group["shard"][0].as_py()],
            [group["merged"][0].as_py()],
            [weights],
            [usage_counts],
        )

    trained_df = _stage_and_clean_shuffle(
        apply_per_group(
            [map_partitions(texts_df, emit_messages, TOKEN_MESSAGE_SCHEMA)],
            "group",
            train_group,
            _WEIGHTS_SCHEMA,
        )
    )
    skewed_df = create_local_df(
        texts_df.sparkSession, zip(replicas.shards.tolist()), "shard long"
    )
    replicas_df = trained_df.join(skewed_df, "shard")
    n_remaining = replicas.counts.max(initial=1)
    while n_remaining > 1:
        bucketed_df = replicas_df.selectExpr(
            "*", f"replica div {_MERGE_FAN_IN} AS merged"
        )
        keyed_df = bucketed_df.selectExpr("*", f"shard + {n_shards} * merged AS group")
        replicas_df = stage(
            apply_per_group([keyed_df], "group", merge_replicas, _WEIGHTS_SCHEMA)
        )
        n_remaining = n_remaining / _MERGE_FAN_IN
    return (
        trained_df.join(skewed_df, "shard", "left_anti")
        .union(replicas_df)
        .select("shard", "weights")
    )


def _sums(
    messages: pa.Table, layout: VocabularyLayout, maxent: MaxEnt, vocabulary: pa.Table
) -> pa.Array:
    """Return one blob per message, with a ``_PARTIAL_SUMS_DTYPE`` record for each of its texts.

    Every word precedes exactly one token, and the end token is treated as preceding the first. A
    text's unigram score can therefore be computed from the preceding words (``leads``), whose
    counts are stored in this shard.
    """
    tokens = ReceivedTokens(messages, layout)
    vocabulary_indices = pc.index_in(tokens.words, vocabulary["word"].combine_chunks())
    counts = vocabulary["n"].take(vocabulary_indices).fill_null(0).to_numpy()
    message_sizes = pc.binary_length(messages["owners"]).to_numpy() // 2
    key_offsets = np.repeat(np.arange(len(messages)) * _BLOCK_TEXTS, message_sizes)
    encoded_keys = pa.array(
        key_offsets + unpack_blobs(messages["owners"], np.uint16)
    ).dictionary_encode()
    message_indices, text_indices = np.divmod(
        encoded_keys.dictionary.to_numpy(), _BLOCK_TEXTS
    )

    sums = np.empty(len(text_indices), _PARTIAL_SUMS_DTYPE)
    key_indices = encoded_keys.indices.to_numpy()
    sums["text"] = text_indices
    sums["n_known"] = np.bincount(key_indices, (counts > 0)[tokens.leads])
    sums["gain"] = np.bincount(
        key_indices, np.log10(counts / SMOOTHING + 1)[tokens.leads]
    )
    lifts = np.concatenate([maxent.log_lifts(*chunk) for chunk in tokens.slabs()])
    sums["lift"] = np.bincount(key_indices, lifts) / np.log(10)
    return pack_blobs(sums, message_indices.searchsorted(np.arange(len(messages) + 1)))


def _aggregate_block_scores(block: pa.Table) -> Columns:
    ids, lengths = (
        block[name].combine_chunks().flatten() for name in ("ids", "lengths")
    )
    sums = unpack_blobs(block["sums"].drop_null(), _PARTIAL_SUMS_DTYPE)
    n_known, *scores = (
        np.bincount(sums["text"], sums[name]) for name in _PARTIAL_SUMS_DTYPE.names[1:]
    )
    return ids, lengths, n_known.astype(np.int64), *scores
