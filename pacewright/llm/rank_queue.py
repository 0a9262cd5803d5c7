"""Byte-pair merging using a priority queue of ranks backed by a hierarchical bitmap.

All pre-tokens in a batch share one doubly linked list, delimited by separators. Each adjacent pair
that the vocabulary can merge is queued in the bucket for its rank. A merge updates only its
neighbours, so a million-byte pre-token costs about as much per byte as a short one.
"""

from collections.abc import Callable

import numpy as np

NO_RANK = np.iinfo(np.int32).max
SEPARATOR = -1
TOMBSTONE = -2

_WORD_BITS = 64

PairRanks = Callable[[np.ndarray | int, np.ndarray | int], np.ndarray]


class RankQueue:
    """Bucket queue of list positions by rank, with a tree of 64-bit words marking non-empty buckets.

    Each bit represents a bucket at the lowest level and a child word at higher levels, so finding
    the lowest rank takes one find-first-set per level.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or n_ranks > 1:
            n_ranks = -(-n_ranks // _WORD_BITS)
            self._levels.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ``NO_RANK``."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:end])
            elif rank != NO_RANK:
                self._buckets[rank] = [positions[start:end]]
                for level in self._levels:
                    rank, bit = divmod(rank, _WORD_BITS)
                    level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


def merge_pairs(tokens: np.ndarray, pair_ranks: PairRanks, n_ranks: int) -> None:
    """Merge pairs in place between separators, lowest rank first, with ties going to the leftmost.

    ``tokens`` must begin and end with ``SEPARATOR``. A merged token overwrites the left token of
    its pair, and the right token is replaced with ``TOMBSTONE``.
    """
    positions = np.arange(len(tokens), dtype=np.int32)
    prev_pos, next_pos = positions - 1, positions + 1
    separator_pos = positions[tokens == SEPARATOR]
    current_ranks = pair_ranks(tokens, np.roll(tokens, -1))
    queue = RankQueue(n_ranks)
    queue.push(current_ranks, positions)
    while queue:
        rank, queued_pos = queue.pop()
        # An entry is stale if the pair at its position has changed since it was enqueued.
        valid_pos = np.sort(queued_pos[current_ranks[queued_pos] == rank])
        if not len(valid_pos):
            continue
        merge_pos = _drop_overlapping_pairs(valid_pos, next_pos)
        left = prev_pos[merge_pos]
        right = next_pos[next_pos[merge_pos]]
        left_tokens = tokens[left]
        adjacent = (right[:-1] == merge_pos[1:]).nonzero()[0]
        left[adjacent + 1], left_tokens[adjacent + 1] = merge_pos[adjacent], rank
        left_ranks = pair_ranks(left_tokens, rank)
        right_ranks = pair_ranks(rank, tokens[right])

        # A new pair with a lower rank preempts the remaining merges of this rank in its pre-token.
        preempts = np.minimum(left_ranks, right_ranks) < rank
        if preempts.any():
            n_prior_preempts = np.cumsum(preempts) - preempts
            pretoken_ids = np.searchsorted(separator_pos, merge_pos)
            is_ready = (
                n_prior_preempts
                == n_prior_preempts[np.searchsorted(pretoken_ids, pretoken_ids)]
            )
            merge_pos = merge_pos[is_ready]
            left = left[is_ready]
            right = right[is_ready]
            left_ranks = left_ranks[is_ready]
            right_ranks = right_ranks[is_ready]
            queue.push(current_ranks[valid_pos], valid_pos)

        removed_pos = next_pos[merge_pos]
        tokens[merge_pos], tokens[removed_pos], current_ranks[removed_pos] = (
            rank,
            TOMBSTONE,
            NO_RANK,
        )
        next_pos[merge_pos], prev_pos[right] = right, merge_pos
        current_ranks[merge_pos] = right_ranks
        current_ranks[left] = left_ranks
        queue.push(
            np.concatenate([right_ranks, left_ranks]), np.concatenate([merge_pos, left])
        )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, starting with the first."""
    overlapping = next_pos[positions[:-1]] == positions[1:]
    if not overlapping.any():
        return positions
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlapping), 0, index))
    return positions[(index - run_start) % 2 == 0]
