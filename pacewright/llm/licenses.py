"""Detect license notices with an exact set-containment join between text blocks and templates.

A token is a word bigram. A block matches a template if it contains at least a given fraction of the
template's tokens. Blocks are sliding windows that overlap by the length of the longest template, so
every notice falls entirely within one block regardless of line wrapping.

Candidates are pruned with the PPJoin filters (Xiao et al., WWW 2008). With tokens sorted by
ascending corpus frequency, a matching block must contain one of the template's first few tokens
(prefix filter), have enough tokens (length filter), and have enough tokens remaining after the
first shared one (positional filter). None of the filters causes false negatives.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.llm.batches import (
    Columns,
    to_list_array,
    make_arrow_udf,
    to_struct_list_array,
    sanitize_text,
)
from pacewright.llm.license_templates import PHRASES, TEMPLATES
from pacewright.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, tokenize_ascii
from pacewright.operators.frames import (
    aggregate,
    create_local_df,
    with_columns_evaluated_once,
)
from pacewright.sources.folders import stage

LabelledTexts = Sequence[tuple[str, str]]

_SCAN_SCHEMA = (
    "n_words long, places array<struct<word: long, label: string>>,"
    " blocks array<struct<first_word: long, tokens: array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    *,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    containment: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with the licenses it mentions or quotes.

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased.
    Word positions are zero-based. ``n_base`` counts the occurrences of ``phrases``, ``first_word``
    and ``last_word`` are the start positions of the first and last occurrence, and ``base_labels``
    holds their labels. ``matches`` lists every block-template pair at or above the ``containment``
    threshold, and ``score`` is the highest containment among them, or 0 if there are none.
    ``labels`` combines the phrase and template labels, deduplicated, sorted and comma-separated.

    A null or empty text has zero words, null positions and empty labels. Texts are never truncated.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 < containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    scanner = _Scanner(templates, phrases)
    scan_result = make_arrow_udf(docs.sparkSession, scanner, _SCAN_SCHEMA)(
        sanitize_text(text)
    )
    scanned_df = stage(
        docs.select(F.col(id_column).alias("id"), scan_result.alias("found")).select(
            F.monotonically_increasing_id().alias("row"), "id", "found.*"
        )
    )
    matches_df = aggregate(
        _containment_join(
            scanned_df.selectExpr("row", "inline(blocks)"), scanner, containment
        ),
        ["row"],
        "sort_array(collect_list(struct(first_word, template, label, containment))) AS matches",
    )
    joined_df = scanned_df.join(matches_df, "row", "left").withColumn(
        "matches", F.expr("coalesce(matches, array())")
    )
    return joined_df.selectExpr(
        "id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, matches.label)), ',') AS labels",
        "coalesce(array_max(matches.containment), 0) AS score",
        "matches",
    ).withColumnRenamed("id", id_column)


def _containment_join(
    blocks_df: DataFrame, scanner: "_Scanner", containment: float
) -> DataFrame:
    """Join each block to every ``template`` it matches.

    Collects one count per template token to the driver.
    """
    token_counts = (
        blocks_df.selectExpr("explode(tokens) AS token")
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequencies = np.zeros(len(scanner.tokens), np.int64)
    frequencies[token_counts["token"].to_numpy()] = token_counts["count"].to_numpy()
    token_ranks = np.argsort(np.argsort(frequencies, kind="stable"))

    prefix_rows, template_rows = [], []
    for template_id, (label, tokens) in enumerate(scanner.templates):
        ranks = np.sort(token_ranks[tokens]).tolist()
        min_overlap = ceil(Fraction(str(containment)) * len(ranks))
        template_rows.append((template_id, label, min_overlap, ranks))
        prefix_rows += [
            (rank, template_id, min_overlap)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    spark = blocks_df.sparkSession
    prefix_index_df = create_local_df(
        spark, prefix_rows, "rank int, template int, needed int"
    )
    templates_df = create_local_df(
        spark, template_rows, "template int, label string, needed int, own array<int>"
    )

    rank_lookup = f"array({', '.join(map(str, token_ranks))})"
    ranked_df = with_columns_evaluated_once(
        blocks_df, f"sort_array(transform(tokens, t -> {rank_lookup}[t])) AS ranks"
    )
    candidates_df = (
        ranked_df.selectExpr(
            "row", "first_word", "ranks", "posexplode(ranks) AS (position, rank)"
        )
        .join(prefix_index_df, "rank")
        .filter("size(ranks) >= needed AND size(ranks) - position >= needed")
        .join(templates_df.drop("needed"), "template")
    )
    overlaps_df = with_columns_evaluated_once(
        candidates_df, "array_intersect(ranks, own) AS shared"
    )
    # A pair can join on several prefix tokens. Deduplicate by keeping only the first shared token.
    return overlaps_df.filter(
        "size(shared) >= needed AND rank = array_min(shared)"
    ).selectExpr(
        "row",
        "first_word",
        "template",
        "label",
        "size(shared) / size(own) AS containment",
    )


class _Scanner:
    """Extracts phrase positions and each block's template tokens from texts.

    Tokens that appear in no template cannot contribute to an overlap, so dropping them does not
    affect containment.
    """

    def __init__(self, templates: LabelledTexts, phrases: LabelledTexts):
        texts = pa.array([text for _, text in (*templates, *phrases)], pa.string())
        words = tokenize_ascii(texts, NOT_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        word_ids = np.split(
            encoded.indices.to_numpy().astype(np.int64), words.bounds[1:-1]
        )
        template_word_ids = word_ids[: len(templates)]
        phrase_word_ids = word_ids[len(templates) :]
        if min(map(len, template_word_ids), default=0) < 2 or not words.counts.all():
            raise ValueError("give templates of two words or more, and no empty phrase")
        self._lexicon = encoded.dictionary
        self._phrases = [
            (label, ids)
            for (label, _), ids in zip(phrases, phrase_word_ids, strict=True)
        ]
        self._stride = max(map(len, template_word_ids))
        template_bigrams = [
            np.unique(ids[:-1] << 32 | ids[1:]) for ids in template_word_ids
        ]
        self.tokens = np.unique(np.concatenate(template_bigrams))
        self.templates = [
            (label, np.searchsorted(self.tokens, bigrams))
            for (label, _), bigrams in zip(templates, template_bigrams, strict=True)
        ]

    def __call__(self, texts: pa.Array) -> Columns:
        words = tokenize_ascii(texts, NOT_ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.values, self._lexicon)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        return (
            words.counts,
            self._places(words, word_ids),
            self._blocks(words, word_ids),
        )

    def _places(self, words: TokenizedTexts, word_ids: np.ndarray) -> pa.ListArray:
        match_starts, labels = [np.empty(0, np.int64)], []
        for label, phrase in self._phrases:
            starts = np.flatnonzero(word_ids == phrase[0])
            starts = starts[
                starts + len(phrase) <= words.bounds[words.owners[starts] + 1]
            ]
            match_starts.append(
                starts[
                    (word_ids[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                        axis=1
                    )
                ]
            )
            labels += [label] * len(match_starts[-1])
        order = np.argsort(starts := np.concatenate(match_starts))
        starts = starts[order]
        label = pa.array(labels, pa.string()).take(order)
        return to_struct_list_array(
            words.owners[starts],
            len(words.counts),
            word=words.places[starts],
            label=label,
        )

    def _blocks(self, words: TokenizedTexts, word_ids: np.ndarray) -> pa.ListArray:
        indices = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (words.places[1:] > 0)
        )
        bigrams = word_ids[indices] << 32 | word_ids[indices + 1]
        in_template = np.isin(bigrams, self.tokens)
        indices = indices[in_template]
        tokens = np.searchsorted(self.tokens, bigrams[in_template])
        # Each block is keyed by the index of its first word and spans two strides.
        current_block = indices - words.places[indices] % self._stride
        previous_block = np.maximum(
            current_block - self._stride, words.bounds[words.owners[indices]]
        )
        entries = np.unique(
            np.concatenate(
                [current_block << 32 | tokens, previous_block << 32 | tokens]
            )
        )
        block_starts, offsets = np.unique(entries >> 32, return_index=True)
        return to_struct_list_array(
            words.owners[block_starts],
            len(words.counts),
            first_word=words.places[block_starts],
            tokens=to_list_array(
                entries & 0xFFFFFFFF, np.append(offsets, len(entries))
            ),
        )
