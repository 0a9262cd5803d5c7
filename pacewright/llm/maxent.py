"""A hashed maximum-entropy next-word model with a class-factored softmax.

Based on Goodman (ICASSP 2001) and Mikolov et al. (ASRU 2011). Words are binned by frequency into
slots and slots into classes, and P(slot | history) = P(class | history) P(slot | class, history).
Each softmax adds one weight row per history feature to the unigram logits. Features map to rows by
feature hashing, and all-zero weights reduce to the unigram model.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from math import isqrt

import numpy as np

# History offsets used by each feature: bigram, trigram and skip-trigram.
FEATURES = ((1,), (1, 2), (1, 3))

# Quantization step for weights stored as int8. The resulting range keeps exp() from overflowing.
WEIGHT_STEP = 1 / 16

# A row's initial learning rate is the reciprocal of this, which acts as a prior on its usage.
_PRIOR_COUNT = 20
_LEARNED_AT_ONCE, _SCORED_AT_ONCE = 4096, 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MaxEnt:
    """A hashed weight table of ``n_rows`` rows on top of a unigram distribution over slots.

    The number of slots must be a perfect square. Training updates the zero-initialized float
    ``weights``, while scoring uses the stored, quantized weights in ``steps``. The ``histories``
    arguments hold one row of 64-bit codes per history offset.
    """

    def __init__(
        self, slot_masses: np.ndarray, n_rows: int, stored: bytes | None = None
    ):
        self.branches = isqrt(len(slot_masses))
        probs = (slot_masses / slot_masses.sum()).reshape(self.branches, self.branches)
        self._class_shares = probs.sum(axis=1)
        self._slot_shares = probs / np.maximum(self._class_shares, 1e-300)[:, None]
        self._random = np.random.default_rng(0)
        self.uses = np.zeros(n_rows, np.float32)
        self.weights = np.zeros((n_rows, self.branches), np.float32)
        self.steps = np.frombuffer(stored or bytes(self.weights.size), np.int8).reshape(
            n_rows, -1
        )

    def stored(self) -> bytes:
        return (
            np.rint(self.weights / WEIGHT_STEP)
            .clip(-127, 127)
            .astype(np.int8)
            .tobytes()
        )

    def rows(self, histories: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the weight row indices for the tokens, with shape (softmax, feature, token)."""
        hashes = np.empty((len(FEATURES), len(classes)), np.uint64)
        for i, feature in enumerate(FEATURES):
            hashes[i] = i + 1 << 40
            for offset in feature:
                hashes[i] = _mix_hashes(hashes[i], histories[offset - 1])
        stacked = np.stack(
            [hashes, _mix_hashes(hashes, classes.astype(np.uint64))]
        ) >> np.uint64(32)
        return (stacked * np.uint64(len(self.weights)) >> np.uint64(32)).view(np.int64)

    def log_lifts(self, histories: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return ln P(slot | history) - ln P(slot) per token, normalizing both softmaxes exactly."""
        lifts, (classes, members) = np.zeros(len(slots)), np.divmod(
            slots, self.branches
        )
        all_rows = self.rows(histories, classes)
        slot_probs = self._slot_shares.astype(np.float32)
        for batch in _minibatches(len(slots), _SCORED_AT_ONCE):
            priors = (
                self._class_shares.astype(np.float32),
                slot_probs.take(classes[batch], axis=0),
            )
            for rows, prior, targets in zip(
                all_rows, priors, (classes, members), strict=True
            ):
                first, *rest = self.steps.take(rows[:, batch], axis=0).astype(np.int16)
                scores = sum(rest, first).astype(np.float32)
                scores *= WEIGHT_STEP
                total = np.einsum(
                    "...j,...j->...", np.exp(scores, out=scores), prior
                ).astype(float)
                lifts[batch] += np.log(
                    scores[np.arange(len(scores)), targets[batch]] / total
                )
        return lifts

    def learn(self, histories: np.ndarray, slots: np.ndarray) -> None:
        """Run one epoch of minibatch gradient ascent and update the per-row counts in ``uses``.

        Uses a sampled softmax that contrasts the target with one negative sample from the unigram
        distribution. It has the same optimum as the full softmax but updates only two weights per
        feature. A row's learning rate decays with its total usage and its usage in the minibatch.
        """
        flat_weights = self.weights.reshape(-1)
        counts = self.uses
        targets = np.divmod(slots, self.branches)
        all_rows = self.rows(histories, targets[0])
        negatives = self._rivals(targets[0])
        for batch, softmax in product(
            _minibatches(len(slots), _LEARNED_AT_ONCE), (0, 1)
        ):
            rows = all_rows[softmax, :, batch]
            pos_idx, neg_idx = (
                rows * self.branches + x[softmax][batch] for x in (targets, negatives)
            )
            margins = (flat_weights.take(pos_idx) - flat_weights.take(neg_idx)).sum(
                axis=0
            )
            old_counts = counts.take(rows)
            np.add.at(counts, rows.ravel(), np.float32(1))
            new_counts = counts.take(rows)
            damping = np.sqrt(new_counts + _PRIOR_COUNT**2) + (new_counts - old_counts)
            updates = ((1 - np.tanh(margins / 2)) / damping).ravel()
            np.add.at(flat_weights, pos_idx.ravel(), updates)
            np.add.at(flat_weights, neg_idx.ravel(), -updates)

    def _rivals(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw negative samples for each token: a random class and a random member of its class.

        The count of each outcome is drawn first, then the samples are assigned in random order.
        """
        rng = self._random
        outcomes = np.arange(self.branches)
        sampled_classes = outcomes.repeat(
            rng.multinomial(len(classes), self._class_shares)
        )
        counts = rng.multinomial(
            np.bincount(classes, minlength=self.branches), self._slot_shares
        )
        shuffled = rng.permutation(len(classes))
        members = np.empty_like(classes)
        by_class = shuffled[classes[shuffled].astype(np.int16).argsort(kind="stable")]
        members[by_class] = np.tile(outcomes, self.branches).repeat(counts.ravel())
        return rng.permutation(sampled_classes), members


def average_weight_tables(
    tables: Sequence[bytes], usage_counts: Sequence[bytes]
) -> tuple[bytes, bytes]:
    """Average quantized tables trained on different tokens, weighting each row by its usage."""
    counts = [
        np.frombuffer(blob, np.float32).astype(float)[:, None] for blob in usage_counts
    ]
    weighted_sum = sum(
        np.frombuffer(table, np.int8).reshape(len(row_counts), -1) * row_counts
        for table, row_counts in zip(tables, counts, strict=True)
    )
    mean = np.rint(weighted_sum / np.maximum(sum(counts), 1))
    return mean.astype(np.int8).tobytes(), sum(counts).astype(np.float32).tobytes()


def _minibatches(n_tokens: int, batch_size: int) -> Iterator[slice]:
    return (
        slice(start, start + batch_size) for start in range(0, n_tokens, batch_size)
    )


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> np.uint64(29)) + values) * _HASH_MULTIPLIER
