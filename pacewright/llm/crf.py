"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of its tagged tokens' scores, plus ``coupling`` for each
pair of adjacent tagged tokens. With a bias term in the token scores, this is equivalent to a full
2 x 2 transition matrix. Multiple texts are concatenated into one chain, with the coupling disabled
at each text's first token.
"""

from math import isqrt

import numpy as np

_MAX_SCORE = 30.0


class Posterior:
    """Run forward-backward on token ``scores``. ``marginals`` holds per-token tag probabilities."""

    def __init__(self, scores: np.ndarray, coupling: float, is_first: np.ndarray):
        odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        self._excess = np.maximum(scores - _MAX_SCORE, 0).sum()
        self._is_first = is_first
        self._boosts = np.where(
            is_first, 0, np.expm1(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE))
        )
        self._forward = _compute_forward_messages(odds, self._boosts)
        backward = _compute_forward_messages(
            odds[::-1], np.roll(self._boosts, -1)[::-1]
        )[::-1]
        self._odds_so_far = odds * self._forward
        self.marginals = _odds_to_probability(self._odds_so_far * backward)

    def log_partition(self) -> float:
        """Return the log partition function: the log-sum-exp of all label sequences' scores."""
        return np.log1p(self._odds_so_far).sum() + self._excess

    def expected_pairs(self) -> float:
        """Return the expected number of pairs of adjacent tagged tokens."""
        prev_tagged_probs = (
            np.roll(_odds_to_probability(self._odds_so_far), 1)
            * (1 + self._boosts)
            / self._forward
        )
        return (self.marginals * prev_tagged_probs)[~self._is_first].sum()


def _odds_to_probability(odds: np.ndarray) -> np.ndarray:
    return odds / (1 + odds)


def _compute_forward_messages(odds: np.ndarray, boosts: np.ndarray) -> np.ndarray:
    """Return each token's forward message: the factor by which earlier tokens multiply its odds.

    The recursion is sequential, so it is vectorized by splitting the chain into segments that are
    processed in lockstep. The first pass runs each segment from both possible preceding labels to
    derive its entry probability. The second pass computes the messages.
    """
    n_tokens = len(odds)
    segment_length = isqrt(len(odds)) // 2 + 1
    odds, boosts = (
        np.pad(values, (0, -n_tokens % segment_length))
        .reshape(-1, segment_length)
        .T.copy()
        for values in (odds, boosts)
    )
    conditional_probs = np.array([[0.0], [1.0]])
    likelihood_ratios = 1.0
    for token_odds, boost in zip(odds, boosts, strict=True):
        normalizers = 1 + token_odds * (1 + boost * conditional_probs)
        conditional_probs = 1 - 1 / normalizers
        likelihood_ratios = likelihood_ratios * normalizers[1] / normalizers[0]
    entry_probs = [0.0]
    for prob_if_untagged, prob_if_tagged, ratio in zip(
        *conditional_probs.tolist(), likelihood_ratios.tolist(), strict=True
    ):
        tagged_weight = (
            entry_probs[-1] * ratio / (1 - entry_probs[-1] + entry_probs[-1] * ratio)
        )
        entry_probs.append(
            prob_if_untagged + tagged_weight * (prob_if_tagged - prob_if_untagged)
        )
    probs = np.array(entry_probs[:-1])
    messages = np.empty_like(odds)
    for step in range(segment_length):
        messages[step] = 1 + boosts[step] * probs
        probs = _odds_to_probability(odds[step] * messages[step])
    return messages.T.ravel()[:n_tokens]
