"""Route a corpus's tokens to the language model shards that hold their weights.

Every feature of a token includes the preceding word (its *lead*), so the lead's shard holds all the
weights the token needs. Tokens from one block of texts bound for the same shard are packed into a
single message row, at about eight bytes per token.

Shard skew is handled in two ways. A frequent lead is salted across several shards by the word
before it. A shard that is still overloaded by one very common phrase is split into replicas by
document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pacewright.llm.batches import Columns, pack_blobs, to_list_array, unpack_blobs
from pacewright.llm.words import flatten_strings, tokenize_ascii

# End-of-text token, also used as padding before the first word. Real words are never empty.
END = ""

TOKEN_MESSAGE_SCHEMA = "group long, leads string, runs binary, contexts binary"

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
# The two multipliers of SplitMix64.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each full word to 64 bits. Only the rare words over 16 bytes need a Python-level call."""
    data, offsets = flatten_strings(words)
    starts, sizes = offsets[:-1], np.diff(offsets)
    windows = _sliding_uint64_windows(data + bytes(9), 1)
    hashes = sizes.astype(np.uint64) * _HASH_MULTIPLIERS[0]
    for byte_offset in (0, 8):
        hashes ^= windows[starts + byte_offset] & _LOW_BYTE_MASKS.take(
            sizes - byte_offset, mode="clip"
        )
        for multiplier in _HASH_MULTIPLIERS:
            hashes *= multiplier
            hashes ^= hashes >> np.uint64(31)
    long_idx = np.flatnonzero(sizes > 16)
    long_words = words.take(long_idx).cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes[long_idx] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(long_idx)
    )
    return hashes


@dataclass(frozen=True)
class VocabularyLayout:
    """Maps each word to its softmax slot and its shards.

    The most frequent words are identified by the sorted ``hashes``, with their frequency ranks in
    ``ranks`` and their shard counts in ``spreads``. They get dedicated slots in the first half of
    the slot range. All other words are hashed into the second half.
    """

    n_slots: int
    n_shards: int
    hashes: np.ndarray
    ranks: np.ndarray
    spreads: np.ndarray

    @property
    def context_bytes(self) -> int:
        """The number of bytes needed to pack three slot ids."""
        return ((self.n_slots**3 - 1).bit_length() + 7) // 8

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's slot, its first shard, and the number of consecutive shards it spans."""
        n_dedicated = self.n_slots // 2
        ranks = _lookup_sorted(hashes, self.hashes, self.ranks, n_dedicated)
        shared_slots = n_dedicated + (
            (hashes >> np.uint64(32)) % np.uint64(self.n_slots - n_dedicated)
        ).astype(np.int64)
        first_shards = (hashes % np.uint64(self.n_shards)).astype(np.int64)
        shard_counts = _lookup_sorted(hashes, self.hashes, self.spreads, 1)
        return (
            np.where(ranks < n_dedicated, ranks, shared_slots),
            first_shards,
            shard_counts,
        )


@dataclass(frozen=True)
class ShardReplicas:
    """The overloaded ``shards`` in ascending order, and the replica count of each."""

    shards: np.ndarray
    counts: np.ndarray


class TokenBlock:
    """A tokenized block of texts, with an end-of-text token after each text."""

    def __init__(self, texts: pa.Array, layout: VocabularyLayout):
        words = tokenize_ascii(texts)
        encoded = words.values.dictionary_encode()
        self._words = pa.concat_arrays([encoded.dictionary, pa.array([END])])
        self._end = len(encoded.dictionary)
        self._types = np.insert(encoded.indices.to_numpy(), words.bounds[1:], self._end)
        self._leads = np.roll(self._types, 1)
        self._seconds = self._before(self._leads)
        self._layout = layout
        self.lengths = words.counts + 1

        hashes = hash_words(self._words)
        self._slots, first_shards, shard_counts = layout.locate(hashes)
        self.shards = first_shards[self._leads]
        salted_idx = np.flatnonzero((shard_counts > 1)[self._leads])
        salts = (hashes[self._seconds[salted_idx]] >> np.uint64(8)).astype(np.int64)
        self.shards[salted_idx] += salts % shard_counts[self._leads[salted_idx]]
        self.shards[salted_idx] %= layout.n_shards

    def parcels(
        self, replicas: ShardReplicas, doc_salts: np.ndarray
    ) -> tuple[Columns, pa.Array]:
        """Return the ``TOKEN_MESSAGE_SCHEMA`` columns and, per message, each token's document index.

        A document's salt selects its replica. Leads are run-length encoded within each message.
        """
        doc_indices = np.repeat(
            np.arange(len(doc_salts), dtype=np.uint16), self.lengths
        )
        layout, groups = self._layout, self.shards
        if len(replicas.shards):
            replica_counts = _lookup_sorted(
                self.shards, replicas.shards, replicas.counts, 1
            )
            groups = self.shards + layout.n_shards * (
                doc_salts[doc_indices] % replica_counts
            )
        encoded = pa.array(groups).dictionary_encode()
        keys = (
            encoded.indices.to_numpy().astype(np.int64) * len(self._words) + self._leads
        )
        order = np.argsort(keys)
        run_offsets = _find_run_offsets(keys[order])
        run_messages, run_leads = np.divmod(
            keys[order[run_offsets[:-1]]], len(self._words)
        )
        message_offsets = _find_run_offsets(run_messages)

        contexts = self._slots[self._before(self._seconds)]
        for word_ids in (self._seconds, self._types):
            contexts = contexts * layout.n_slots + self._slots[word_ids]
        packed = (
            contexts[order].view(np.uint8).reshape(-1, 8)[:, : layout.context_bytes]
        )
        columns = (
            encoded.dictionary,
            pc.binary_join(
                to_list_array(self._words.take(run_leads), message_offsets), " "
            ),
            pack_blobs(np.diff(run_offsets).astype(np.uint32), message_offsets),
            pack_blobs(
                packed.ravel(), run_offsets[message_offsets] * layout.context_bytes
            ),
        )
        return columns, pack_blobs(doc_indices[order], run_offsets[message_offsets])

    def _before(self, word_ids: np.ndarray) -> np.ndarray:
        """Shift the history back by one word without crossing document boundaries."""
        return np.where(word_ids == self._end, self._end, np.roll(word_ids, 1))


class ReceivedTokens:
    """The tokens decoded from the messages sent to one group."""

    def __init__(self, messages: pa.Table, layout: VocabularyLayout):
        lead_words = pc.split_pattern(messages["leads"].combine_chunks(), " ").flatten()
        encoded = lead_words.dictionary_encode()
        self.words = encoded.dictionary
        self.leads = np.repeat(
            encoded.indices.to_numpy(), unpack_blobs(messages["runs"], np.uint32)
        )
        packed = unpack_blobs(messages["contexts"], np.uint8).tobytes()
        width = layout.context_bytes
        self._contexts = (
            _sliding_uint64_windows(packed, width) & _LOW_BYTE_MASKS[width]
        ).view(np.int64)
        self._n_slots = layout.n_slots

    def shuffle(self) -> None:
        """Shuffle the tokens deterministically, regardless of how they were split into messages."""
        sort_keys = self._hashes[self.leads] + self._contexts.view(np.uint64)
        order = np.random.default_rng(0).permutation(np.argsort(sort_keys))
        self.leads, self._contexts = self.leads[order], self._contexts[order]

    def slabs(self, size: int = 2**16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token batches as (codes of the three preceding words, target slots)."""
        for start in range(0, len(self.leads), size):
            batch = slice(start, start + size)
            history, slots = np.divmod(self._contexts[batch], self._n_slots)
            third, second = np.divmod(history.view(np.uint64), np.uint64(self._n_slots))
            yield np.stack([self._hashes[self.leads[batch]], second, third]), slots

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_words(self.words)


def _sliding_uint64_windows(data: bytes, stride: int) -> np.ndarray:
    """Read a little-endian uint64 every ``stride`` bytes, zero-padding past the end of the data."""
    return np.ndarray(len(data) // stride, "<u8", data + bytes(8), strides=(stride,))


def _lookup_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray, default: int
) -> np.ndarray:
    if not len(sorted_keys):
        return np.full(len(keys), default)
    idx = np.minimum(sorted_keys.searchsorted(keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[idx] == keys, values[idx], default)


def _find_run_offsets(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(np.diff(values, prepend=-1)), len(values))
