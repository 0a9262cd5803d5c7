"""Span tagging with a conditional random field (CRF), trained using distributed gradients.

A token's features are its lower-cased word, that word's prefixes, stems and suffix, and the
adjacent words. Only features seen on tagged tokens get a weight, and the bias accounts for the
rest. This keeps the model small enough to send to every task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pacewright.llm.batches import (
    Columns,
    map_partitions,
    to_struct_list_array,
    split_text_batches,
)
from pacewright.llm.crf import Posterior
from pacewright.llm.optimize import minimize
from pacewright.llm.words import tokenize_with_offsets
from pacewright.operators.frames import aggregate
from pacewright.sources.folders import stage

SPANS_SCHEMA = "array<struct<start: long, end: long, probability: double>>"

# Feature templates: (leading marker, word slice, trailing marker, minimum word length).
_TOKEN_FEATURES = (
    ("", slice(0, None), "", 1),
    *(("", slice(0, prefix_len), "*", prefix_len) for prefix_len in (4, 5, 6)),
    *(("", slice(0, -suffix_len), "~", suffix_len + 3) for suffix_len in (1, 2, 3, 4)),
    ("*", slice(-4, None), "", 4),
)
# Context features that a word contributes to the next and previous token, respectively.
_NEIGHBOUR_FEATURES = (("", slice(0, None), " _", 1), ("_ ", slice(0, None), "", 1))
_N_TOKEN_FEATURES = len(_TOKEN_FEATURES)
_INITIAL_BIAS = -6.0


class TokenBatch:
    """A tokenized batch of texts. Feature strings are built once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.words, self.starts, self.ends = tokenize_with_offsets(texts)
        encoded = self.words.values.dictionary_encode()
        self.types = encoded.indices.to_numpy()
        self.is_first = self.words.places == 0
        self._lowered = pc.utf8_lower(encoded.dictionary)

    def features(self, with_neighbours: bool = True) -> pa.StringArray:
        """Return the distinct words' features, grouped by template; null if a word is too short."""
        lengths = pc.utf8_length(self._lowered)
        feature_arrays = []
        for prefix, word_slice, suffix, min_length in (
            _TOKEN_FEATURES + _NEIGHBOUR_FEATURES * with_neighbours
        ):
            eligible_words = pc.if_else(
                pc.greater_equal(lengths, min_length), self._lowered, None
            )
            substrings = pc.utf8_slice_codeunits(
                eligible_words, word_slice.start, word_slice.stop
            )
            feature_arrays.append(
                pc.binary_join_element_wise(prefix, substrings, suffix, "")
            )
        return pa.concat_arrays(feature_arrays)

    def table(self, feature_ids: pa.Array) -> np.ndarray:
        """Reshape the ids of :meth:`features` into one row per template, with -1 for nulls."""
        return (
            feature_ids.fill_null(-1).to_numpy().reshape(-1, max(len(self._lowered), 1))
        )

    def by_token(self, table: np.ndarray, fill_value: int) -> np.ndarray:
        """Expand a per-word table to tokens, shifting its last two rows to the adjacent tokens."""
        if not len(self.types):
            return np.empty((1, 0), table.dtype)
        expanded = table.take(self.types, axis=1)
        expanded[-2] = np.where(self.is_first, fill_value, np.roll(expanded[-2], 1))
        expanded[-1] = np.roll(np.where(self.is_first, fill_value, expanded[-1]), -1)
        return expanded

    def inside(self, spans: pa.ListArray) -> np.ndarray:
        """Return a boolean mask of the tokens that overlap a span in their text."""
        span_bases = pc.list_parent_indices(spans).to_numpy().astype(np.int64) << 32
        start, end = (
            span_bases + spans.flatten().field(name).to_numpy()
            for name in ("start", "end")
        )
        token_bases = self.words.owners << 32
        n_started = np.searchsorted(np.sort(start), token_bases + self.ends)
        return n_started > np.searchsorted(
            np.sort(end), token_bases + self.starts, "right"
        )

    def spans(self, probabilities: np.ndarray) -> pa.ListArray:
        """Return each text's runs of tokens with probability above 0.5, and each run's maximum."""
        indices = np.flatnonzero(probabilities > 0.5)
        is_boundary = np.append(
            (np.diff(indices, prepend=-2) > 1) | self.is_first[indices], True
        )
        first_tokens = indices[is_boundary[:-1]]
        last_tokens = indices[is_boundary[1:]]
        return to_struct_list_array(
            self.words.owners[first_tokens],
            len(self.words.counts),
            start=self.starts[first_tokens],
            end=self.ends[last_tokens],
            probability=np.maximum.reduceat(
                probabilities[indices], np.flatnonzero(is_boundary[:-1])
            ),
        )


@dataclass(frozen=True)
class SpanTagger:
    """A CRF tagger. ``parameters`` holds one weight per feature, then the bias and the coupling."""

    features: pa.StringArray
    parameters: np.ndarray

    def marginals(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's marginal probability of being in a span, given its full text."""
        bias, coupling = self.parameters[-2:]
        feature_ids = tokens.table(pc.index_in(tokens.features(), self.features))
        weights = np.append(self.parameters[:-2], 0)[feature_ids]
        word_scores = np.vstack(
            [weights[:_N_TOKEN_FEATURES].sum(axis=0), weights[_N_TOKEN_FEATURES:]]
        )
        scores = bias + tokens.by_token(word_scores, 0).sum(axis=0)
        return Posterior(scores, coupling, tokens.is_first).marginals


def fit_tagger(
    examples: DataFrame, *, penalty: float = 0.3, passes: int = 14
) -> SpanTagger:
    """Maximize the L2-regularized likelihood of the labelled ``spans`` of each non-null ``text``.

    Spans have ``start`` and ``end`` offsets in code points and label the words they overlap.
    Examples are encoded once, and each pass runs forward-backward over them on the executors.
    """
    examples = examples.select("text", "spans")
    tagged_features = map_partitions(
        examples.filter("size(spans) > 0"), _extract_labelled_features, "feature string"
    )
    feature_counts = aggregate(tagged_features, ["feature"], "count(*) AS n").filter(
        "n > 1"
    )
    vocabulary = feature_counts.toArrow().sort_by(
        [("n", "descending"), ("feature", "ascending")]
    )
    features = vocabulary["feature"].combine_chunks()
    counts = vocabulary["n"].to_numpy()
    initial_params = np.append(np.zeros(len(features)), [_INITIAL_BIAS, 0])
    if not len(features):
        return SpanTagger(features, initial_params)

    def encode_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            tokens = TokenBatch(batch["text"])
            feature_ids = tokens.by_token(
                tokens.table(pc.index_in(tokens.features(), features)), -1
            )
            entries = np.array(
                [np.nonzero(feature_ids >= 0)[1], feature_ids[feature_ids >= 0]],
                np.int32,
            )
            yield [
                [x.tobytes()]
                for x in (entries, tokens.is_first, tokens.inside(batch["spans"]))
            ]

    schema = "entries binary, firsts binary, tags binary"
    chains = stage(map_partitions(examples, encode_examples, schema))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            rows = (row for batch in batches for row in batch.to_pylist())
            zero = np.zeros(len(parameters) + 1)
            yield [
                [
                    sum(
                        (_loss_and_gradient(parameters, **row) for row in rows), zero
                    ).tobytes()
                ]
            ]

        partial_sums = map_partitions(chains, sum_partition, "sums binary").collect()
        total = np.sum([np.frombuffer(row.sums) for row in partial_sums], axis=0)
        delta = parameters - initial_params
        return total[0] + penalty * (delta @ delta) / 2, total[1:] + penalty * delta

    # Frequent features get larger initial updates, so that stems generalize to unseen words.
    curvatures = np.append(
        np.sqrt(counts * counts.max()) / 2,
        [counts.sum(), counts.sum() / _N_TOKEN_FEATURES],
    )
    scales = 1 / (penalty + curvatures)
    return SpanTagger(features, minimize(objective, initial_params, scales, passes))


def _extract_labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_text_batches(batches):
        tokens = TokenBatch(batch["text"])
        encoded = tokens.features().dictionary_encode()
        feature_ids = tokens.by_token(tokens.table(encoded.indices), -1)
        tagged_ids = feature_ids[:, tokens.inside(batch["spans"])]
        yield [encoded.dictionary.take(tagged_ids[tagged_ids >= 0])]


def _loss_and_gradient(
    parameters: np.ndarray, entries: bytes, firsts: bytes, tags: bytes
) -> np.ndarray:
    """Return one chain's negative log-likelihood followed by its gradient, as a single array."""
    token_indices, feature_ids = np.frombuffer(entries, np.int32).reshape(2, -1)
    is_first = np.frombuffer(firsts, bool)
    is_tagged = np.frombuffer(tags, bool)
    bias, coupling = parameters[-2:]
    scores = bias + np.bincount(token_indices, parameters[feature_ids], len(is_tagged))
    posterior = Posterior(scores, coupling, is_first)
    n_pairs = np.count_nonzero(is_tagged[:-1] & is_tagged[1:] & ~is_first[1:])
    errors = posterior.marginals - is_tagged
    return np.concatenate(
        [
            [posterior.log_partition() - scores[is_tagged].sum() - coupling * n_pairs],
            np.bincount(feature_ids, errors[token_indices], len(parameters) - 2),
            [errors.sum(), posterior.expected_pairs() - n_pairs],
        ]
    )
