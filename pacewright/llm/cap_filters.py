"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction that matches the unit vectors in the cap around it. The directions are all
combinations of one random codeword per block of coordinates, so a few thousand codewords describe
billions of filters. A vector is scored against the codewords only, and list decoding then
enumerates exactly the combinations whose total score exceeds the threshold (the cap height).
"""

from dataclasses import dataclass
from functools import lru_cache
from math import ceil, log2, sqrt

import numpy as np

from pacewright.llm.batches import runs

SIGNATURE_WORDS = 8

_SIGNATURE_STDDEVS = 4
_COSINE_STEP = 0.1
_FILTERS_PER_VECTOR = 1024
# Prefer few large blocks, since each extra block multiplies the filters a vector has to match.
_MAX_BITS_PER_BLOCK = 17
_NARROWEST, _WIDEST = 64, 256
_TRIALS, _PAIRS_PER_TRIAL = 100, 20
_TRIAL_CODEWORDS = 6


@dataclass(frozen=True)
class CapCode:
    """A filter family in which a pair at similarity ``cosine`` collides with probability ``recall``.

    The codebook is generated on demand from the seed, for vectors of any dimension.
    """

    cosine: float
    recall: float
    n_blocks: int
    n_words: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, cosine: float, recall: float, seed: int
    ) -> "CapCode":
        """Create a code large enough that unrelated vectors rarely collide among ``n_vectors``."""
        bits = log2(_FILTERS_PER_VECTOR * max(n_vectors, 1))
        n_blocks = max(ceil(bits / _MAX_BITS_PER_BLOCK), 2)
        return cls(cosine, recall, n_blocks, ceil(2 ** (bits / n_blocks)), seed)

    def scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return scores by (block, vector, codeword). A filter's cosine is the sum over blocks."""
        projection, codebook = _build_projection_and_codebook(
            self, unit_vectors.shape[1]
        )
        return _score_codewords(unit_vectors @ projection, codebook)

    def height(
        self, length: int, cosines: np.ndarray | None = None
    ) -> float | np.ndarray:
        """Return the cosine threshold at which a vector of dimension ``length`` matches a filter.

        Vectors whose neighbours may have lower ``cosines`` than the code's target get wider caps.
        The threshold is concave in the cosine, so interpolating calibrated points is conservative.
        """
        if cosines is None:
            return _calibrate_threshold(self, length, self.cosine)
        n_steps = ceil((self.cosine - cosines.min(initial=self.cosine)) / _COSINE_STEP)
        grid = self.cosine - _COSINE_STEP * np.arange(n_steps, -1, -1)
        return np.interp(
            cosines,
            grid,
            [_calibrate_threshold(self, length, cosine) for cosine in grid],
        )

    def nearest(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the id of the highest-scoring filter for each vector."""
        return self.n_words ** np.arange(self.n_blocks)[::-1] @ self.scores(
            unit_vectors
        ).argmax(axis=2)

    def signs(
        self, unit_vectors: np.ndarray, cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's random-hyperplane signature and maximum Hamming distance.

        Signatures are packed into ``SIGNATURE_WORDS`` 64-bit integers. One in 10,000 neighbours at
        the given cosine exceeds the maximum distance.
        """
        n_planes = 64 * SIGNATURE_WORDS
        flip_prob = np.arccos(cosines) / np.pi
        bits = np.packbits(
            unit_vectors @ _generate_hyperplanes(self.seed, unit_vectors.shape[1]) > 0,
            axis=1,
        )
        max_hamming = n_planes * flip_prob + _SIGNATURE_STDDEVS * np.sqrt(
            n_planes * flip_prob * (1 - flip_prob)
        )
        return bits.view(np.int64), np.ceil(max_hamming).astype(np.int64)

    def decode(
        self, unit_vectors: np.ndarray, cosines: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (vector, filter) pairs that meet the threshold, plus each vector's best filter.

        A vector's slack is the margin by which its best filter exceeds the threshold. At each block,
        a partial combination is extended only by codewords whose loss fits in the remaining slack.
        """
        scores = self.scores(unit_vectors)
        max_scores = scores.max(axis=2)
        slack = np.maximum(
            max_scores.sum(axis=0, dtype=float)
            - self.height(unit_vectors.shape[1], cosines),
            0,
        )
        vector_ids = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        remaining = slack
        for block_scores, block_max in zip(scores, max_scores, strict=True):
            rows, codewords = np.nonzero(
                block_scores >= (block_max - slack).astype(block_scores.dtype)[:, None]
            )
            losses = block_max[rows].astype(float) - block_scores[rows, codewords]
            # Losses are below 4, so this key sorts by vector and then by loss.
            order = np.argsort(keys := 4 * rows + losses)
            starts = np.searchsorted(keys[order], 4 * vector_ids)
            counts = (
                np.searchsorted(keys[order], 4 * vector_ids + remaining, "right")
                - starts
            )
            selected = order[runs(starts, counts)]
            filter_ids = (
                np.repeat(filter_ids, counts) * self.n_words + codewords[selected]
            )
            vector_ids = rows[selected]
            remaining = np.maximum(np.repeat(remaining, counts) - losses[selected], 0)
        return vector_ids, filter_ids


def _score_codewords(projected: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Score blocks against their codewords, normalizing each to balance the filters per vector."""
    blocks = projected.reshape(len(projected), len(codebook), -1).swapaxes(0, 1)
    norms = np.maximum(np.linalg.norm(blocks, axis=2, keepdims=True), 1e-30)
    return (blocks / norms / len(codebook)).astype(np.float32, order="C") @ codebook


@lru_cache(8)
def _build_projection_and_codebook(
    code: CapCode, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a random orthogonal projection into the code space and each block's unit codewords."""
    rng = np.random.default_rng([code.seed, length])
    block_dim = ceil(min(max(length, _NARROWEST), _WIDEST) / code.n_blocks)
    shape = (length, block_dim * code.n_blocks)
    basis = np.linalg.qr(rng.standard_normal((max(shape), min(shape))))[0]
    codebook = rng.standard_normal((code.n_blocks, block_dim, code.n_words), np.float32)
    codebook /= np.linalg.norm(codebook, axis=1, keepdims=True)
    return basis if basis.shape == shape else basis.T, codebook


@lru_cache(8)
def _generate_hyperplanes(seed: int, length: int) -> np.ndarray:
    return np.random.default_rng([seed, length, 2]).standard_normal(
        (length, 64 * SIGNATURE_WORDS)
    )


@lru_cache(256)
def _calibrate_threshold(code: CapCode, length: int, cosine: float) -> float:
    """Estimate the highest threshold at which ``recall`` of random pairs at ``cosine`` collide.

    The code is randomly rotated, so the estimate applies to any pair at that angle.
    """
    codebook = _build_projection_and_codebook(code, length)[1]
    rng = np.random.default_rng([code.seed, length, 1])
    thresholds = []
    for first, noise in rng.standard_normal(
        (_TRIALS, 2, _PAIRS_PER_TRIAL, codebook[..., 0].size)
    ):
        second = cosine * first + sqrt(1 - cosine**2) * noise
        totals = np.zeros((2, len(first), 1))
        for pair_scores in np.stack(
            [_score_codewords(first, codebook), _score_codewords(second, codebook)],
            axis=1,
        ):
            top_indices = np.argpartition(-pair_scores.sum(axis=0), _TRIAL_CODEWORDS)[
                None, :, :_TRIAL_CODEWORDS
            ]
            top_scores = np.take_along_axis(pair_scores, top_indices, axis=2)
            totals = (totals[..., None] + top_scores[:, :, None]).reshape(
                2, len(first), -1
            )
        thresholds.append(totals.min(axis=0).max(axis=1))
    return round(float(np.quantile(thresholds, 1 - code.recall)), 4)
