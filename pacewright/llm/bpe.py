"""Byte-level BPE encoding and decoding of whole documents using a given rank table.

No shuffle is needed. Each task splits its texts into chunks at word boundaries, pre-tokenizes each
distinct chunk, merges each distinct pre-token once using the rank queue, and maps the ids back to
every occurrence.
"""

from base64 import b64decode
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.llm.batches import (
    Columns,
    sizes_to_offsets,
    to_list_array,
    make_arrow_udf,
    sanitize_text,
)
from pacewright.llm.columns import with_struct_fields
from pacewright.llm.rank_queue import SEPARATOR, TOMBSTONE, NO_RANK, merge_pairs
from pacewright.llm.words import flatten_strings, build_string_array

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and the merge rank of each mergeable token pair."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if len(tokens_by_rank) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "a vocabulary needs distinct ranks and a token for every byte"
            )
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        merges.append((np.iinfo(np.int64).max, NO_RANK))
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merged = np.array([rank for _, rank in merges], np.int32)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a local file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            entries = filter(None, map(bytes.split, lines))
            return cls({b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return _encode_distinct_parts(_split_into_chunks(texts), self._encode_chunks)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes; null if the list is null or contains an unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(
            to_list_array(self._tokens.take(valid_ids), offsets), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        pretokens = pa.array(
            map(pretokenize, chunks.to_numpy(zero_copy_only=False)),
            pa.list_(pa.binary()),
        )
        return _encode_distinct_parts(pretokens, self._encode_pieces)

    def _encode_pieces(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        """Encode pre-tokens by direct vocabulary lookup, falling back to byte-pair merging."""
        vocab_ids = pc.index_in(pretokens, self._tokens)
        content, offsets = flatten_strings(pretokens.filter(vocab_ids.is_null()))
        tokens = np.insert(
            self._byte_ranks[np.frombuffer(content, np.uint8)], offsets, SEPARATOR
        )
        merge_pairs(tokens, self._pair_ranks, len(self._tokens))
        tokens = tokens[tokens != TOMBSTONE]
        sep_positions = np.flatnonzero(tokens == SEPARATOR)
        merged_ids = to_list_array(
            tokens[tokens != SEPARATOR], sep_positions - np.arange(len(sep_positions))
        )
        direct_ids = to_list_array(
            vocab_ids.drop_null(), np.arange(len(vocab_ids) - vocab_ids.null_count + 1)
        )
        order = np.argsort(
            vocab_ids.is_valid().to_numpy(zero_copy_only=False), kind="stable"
        )
        return pa.concat_arrays([merged_ids, direct_ids]).take(np.argsort(order))

    def _pair_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        pair_keys = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], NO_RANK
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, plus the ``decoded`` bytes if ``round_trip`` is set.

    Special tokens are not supported and are encoded as ordinary text. Null or empty texts produce
    no ids. Texts and pre-tokens are never truncated, and among pairs of equal rank the leftmost
    merges first. Rows are encoded independently, including duplicates. Input columns are preserved
    unless an output column has the same name. Letter classification follows the Unicode version of
    the installed ``regex`` module. Empty input produces empty output.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(texts: pa.Array) -> Columns:
        ids = vocab_bc.value.encode(texts)
        return [
            ids,
            ids.value_lengths(),
            *([vocab_bc.value.decode(ids)] if round_trip else []),
        ]

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    encode_udf = make_arrow_udf(docs.sparkSession, kernel, schema)
    return with_struct_fields(docs, encode_udf(sanitize_text(text)))


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the decoded bytes; null for a null list or an unknown id.

    The result is binary because a partial token sequence may end inside a multi-byte character.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda batch: [vocab_bc.value.decode(batch)], "decoded binary"
    )
    return with_struct_fields(df, decode_udf(F.col(ids)))


def _split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split before each space next to a visible ASCII character. No pre-token spans that point."""
    content, offsets = flatten_strings(texts)
    data = np.frombuffer(content, np.uint8)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        build_string_array(content, boundaries), np.searchsorted(boundaries, offsets)
    )


def _encode_distinct_parts(
    parts: pa.ListArray, encoder: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct part once with ``encoder`` and concatenate the ids for each row."""
    dict_array = parts.values.dictionary_encode()
    part_ids = encoder(dict_array.dictionary).take(dict_array.indices)
    return to_list_array(part_ids.values, part_ids.offsets.take(parts.offsets))
