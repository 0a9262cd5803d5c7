"""Document quality filters based on distribution divergence, using only Spark SQL functions.

Prose in a given language has a stable distribution of character classes and common words. Menus,
keyword lists, symbol noise and repetitive text do not. Each document's two histograms are compared
with its language's by Jensen-Shannon distance, alongside basic length and repetition rules.

One pass finds each language's common words and a second computes per-document metrics. The
reference histograms average those metrics over the whole corpus. The texts are never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.llm.columns import (
    NORMALIZED_WHITESPACE_SQL,
    AliasedInput,
    bind_variables,
    row_hash_expr,
)
from pacewright.operators.frames import aggregate, with_columns_evaluated_once
from pacewright.operators.skew import Lookup
from pacewright.sources.folders import stage

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
RESULT_COLUMNS = (*METRIC_COLUMNS, "kept", "char_distance", "word_distance")

# Symbols, uppercase letters, other letters, digits and punctuation. Together with a-z, whitespace
# and a catch-all class, these are the bins of the character histogram.
_RARE_CHAR_CLASSES = (
    "#*$%&|<>",
    r"\p{Lu}",
    r"\p{Ll}\p{Lo}\p{M}",
    r"\p{N}",
    r".,;:!?\x27\x22()\-",
)
_N_CHAR_CLASSES = len(_RARE_CHAR_CLASSES) + 3
_OTHER_LETTERS = 2
_PLAIN_LETTERS = len(_RARE_CHAR_CLASSES)

# A language's common words are its most frequent short words, i.e. its function words. The byte
# limit is doubled for non-Latin scripts.
_N_COMMON_WORDS = 20
_MAX_COMMON_WORD_BYTES = 4
_FIRST_NON_LATIN = "\u0370"
_IS_SHORT_WORD_SQL = (
    "octet_length(word) BETWEEN 1 AND "
    f"if(word < '{_FIRST_NON_LATIN}', {_MAX_COMMON_WORD_BYTES}, {2 * _MAX_COMMON_WORD_BYTES})"
)

_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Short texts diverge from their language through sampling noise, which shrinks with length.
    The squared distance may therefore exceed the squared limit by ``slack / length``, and
    histograms with fewer than ``min_*_sample`` characters or words are not checked. A language's
    reference is the mean of its distinct, plausible documents plus ``pooled_docs`` pseudo-documents
    at the all-language average, so rare languages shrink smoothly toward the pooled reference.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    char_distance: float = 0.17
    char_slack: float = 24.0
    min_char_sample: int = 80
    word_distance: float = 0.30
    word_slack: float = 4.5
    min_word_sample: int = 30
    pooled_docs: float = 5.0


def assess_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return one row per document with its id and the metrics and flags in ``RESULT_COLUMNS``.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words inside 8-word windows that occur more than once.
    ``base_failed`` flags too few words or too many repeated ones. ``kept`` also requires both
    distances to be within their limits; a value exactly at a limit passes.

    Null text is treated as empty: it has zero counts and null distances, and fails. A text with a
    null language is compared with the pooled reference regardless of script, using its own most
    frequent short words as the common words. Texts are not truncated. Null ids and duplicate rows
    are preserved, but duplicate texts count once in the references. Other columns are ignored, and
    empty input produces empty output.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")), lang)
    assessed_df = _apply_quality_rules(rows.toDF("id", "text", "lang"), limits)
    return assessed_df.select(F.col("id").alias(id_column), *RESULT_COLUMNS)


def drop_low_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged."""
    aliased = AliasedInput(docs, text=F.coalesce(text, F.lit("")), lang=F.col(lang))
    return aliased.restore(_apply_quality_rules(aliased.rows, limits).filter("kept"))


def _apply_quality_rules(rows: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Replace the ``text`` column with the quality metrics and flags."""
    counts_df = _find_common_words(rows).join(
        rows, ["lang"], "left", by=row_hash_expr(rows)
    )
    counts_df = counts_df.selectExpr(
        *rows.drop("text").columns, f"inline(array({_text_counts_expr()}))"
    )
    is_repetitive = f"100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
    word_counts = f"array_append(uses, n_words - {_array_sum('uses')})"
    metrics_df = stage(
        counts_df.selectExpr(
            "* EXCEPT (classes, uses)",
            f"n_words < {limits.min_words} OR {is_repetitive} AS base_failed",
            "transform(classes, n -> try_divide(n, n_chars)) AS char_shares",
            f"transform({word_counts}, n -> try_divide(n, n_words)) AS word_shares",
        )
    )
    distances_df = with_columns_evaluated_once(
        _with_reference_histograms(metrics_df, limits.pooled_docs),
        f"{_jensen_shannon_distance('char_shares', 'usual_chars')} AS char_distance",
        f"{_jensen_shannon_distance('word_shares', 'usual_words')} AS word_distance",
    )
    is_char_outlier = _exceeds_distance_limit(
        "char_distance",
        "n_chars",
        limits.char_distance,
        limits.char_slack,
        limits.min_char_sample,
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance",
        "n_words",
        limits.word_distance,
        limits.word_slack,
        limits.min_word_sample,
    )
    return distances_df.selectExpr(
        "*", f"NOT (base_failed OR {is_char_outlier} OR {is_word_outlier}) AS kept"
    )


def _find_common_words(rows: DataFrame) -> Lookup:
    """Return each language's ``common`` words by descending count, and the ``longest`` byte length."""
    words_df = rows.selectExpr(
        "lang", f"explode(split({NORMALIZED_WHITESPACE_SQL}, ' ')) AS word"
    )
    short_words_df = words_df.filter(f"lang IS NOT NULL AND {_IS_SHORT_WORD_SQL}")
    top_words_df = (
        aggregate(short_words_df, ["lang", "word"], "count(*) AS n")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS rank"
        )
        .filter(f"rank <= {_N_COMMON_WORDS}")
    )
    common_expr = "sort_array(collect_list(struct(rank, word))).word AS common"
    return Lookup(
        aggregate(
            top_words_df, ["lang"], common_expr, "max(octet_length(word)) AS longest"
        )
    )


def _with_reference_histograms(metrics_df: DataFrame, pooled_docs: float) -> DataFrame:
    """Add the ``usual_chars`` and ``usual_words`` references, excluding obvious junk and duplicates.

    Common words are binned by rank so that the bins can be pooled across languages.
    """
    plausible_df = metrics_df.filter(
        "NOT base_failed AND n_words > 0 AND 50 * n_symbols <= word_chars"
    )
    distinct_df = plausible_df.select(
        "lang", "digest", "char_shares", "word_shares"
    ).distinct()
    n_bins = {"char": _N_CHAR_CLASSES, "word": _N_COMMON_WORDS + 1}
    mean_exprs, pooled_exprs = [], []
    for kind, n in n_bins.items():
        mean_exprs.append(f"{_map_bins(f'avg({kind}_shares[{{}}])', n)} AS own_{kind}s")
        pooled_exprs.append(
            f"{_map_bins(f'sum(n_docs * own_{kind}s[{{}}]) / sum(n_docs)', n)} AS {kind}"
        )
    lang_means = Lookup(
        aggregate(distinct_df, ["lang"], "count(*) AS n_docs", *mean_exprs),
        *pooled_exprs,
    )
    joined_df = lang_means.join(metrics_df, ["lang"], "left").withColumns(
        {
            f"pooled_{kind}s": F.lit(lang_means.measured[kind]).cast("array<double>")
            for kind in n_bins
        }
    )
    # Split the pooled letter share between a-z and other letters in the document's own proportions.
    pooled_letters, doc_letters = (
        f"({shares}[{_OTHER_LETTERS}] + {shares}[{_PLAIN_LETTERS}])"
        for shares in ("pooled_chars", "char_shares")
    )
    is_letter_bin = f"i IN ({_OTHER_LETTERS}, {_PLAIN_LETTERS}) AND {doc_letters} > 0"
    adjusted_share = (
        f"if({is_letter_bin}, {pooled_letters} * char_shares[i] / {doc_letters}, x)"
    )
    priors = {
        "chars": f"transform(pooled_chars, (x, i) -> {adjusted_share})",
        "words": "pooled_words",
    }
    shrinkage_fn = (
        f"(x, own) -> x + coalesce((own - x) * n_docs / (n_docs + {pooled_docs}D), 0)"
    )
    return joined_df.selectExpr(
        "*",
        *(
            f"zip_with({shares}, coalesce(own_{kind}, array()), {shrinkage_fn}) AS usual_{kind}"
            for kind, shares in priors.items()
        ),
    )


def _text_counts_expr() -> str:
    """Build a struct of all ``text`` counts, including character ``classes`` and common-word ``uses``.

    Both histograms are counted on prefiltered input: without a-z and without long words, respectively.
    """
    class_counts = (
        f"length(regexp_replace(rarer, r'[^{chars}]+', ''))"
        for chars in _RARE_CHAR_CLASSES
    )
    short_words = "filter(words, word -> octet_length(word) <= longest)"
    removed_bytes = (
        "octet_length(padded) - octet_length(replace(padded, concat(' ', word, ' ')))"
    )
    common_counts = (
        f"transform(common, word -> ({removed_bytes}) DIV (octet_length(word) + 2))"
    )
    word_counts = f"if(common IS NULL, {_short_word_counts_expr()}, {common_counts})"
    return bind_variables(
        f"""struct(
            xxhash64(text) AS digest,
            bigint(size(words)) AS n_words,
            n_plain + n_spaces + length(rarer) AS n_chars,
            n_plain + length(rarer) AS word_chars,
            bigint(named[0]) AS n_symbols,
            bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines,
            {_count_repeated_words()} AS n_repeat_words,
            concat(named, array(n_plain, n_spaces, length(rarer) - {_array_sum("named")})) AS classes,
            slice(concat({word_counts}, array_repeat(0L, {_N_COMMON_WORDS})), 1, {_N_COMMON_WORDS}) AS uses)""",
        words=f"array_remove(split({NORMALIZED_WHITESPACE_SQL}, ' '), '')",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
        rarer=r"regexp_replace(text, r'[a-z\s]+', '')",
        named=f"array({', '.join(class_counts)})",
        n_spaces="octet_length(text) - octet_length(concat_ws('', words))",
        n_plain="bigint(octet_length(text) - octet_length(rarer) - n_spaces)",
        padded=f"concat(' ', concat_ws('  ', {short_words}), ' ')",
    )


def _short_word_counts_expr() -> str:
    """Build SQL for the count of each distinct short word in ``words``, in descending order."""
    return bind_variables(
        "sort_array(transform(ends, (end, i) -> end - coalesce(get(ends, i - 1), 0L)), false)",
        own=f"sort_array(filter(words, word -> {_IS_SHORT_WORD_SQL}))",
        ends="array_compact(transform(own, (x, i) -> if(x <=> get(own, i + 1), NULL, i + 1L)))",
    )


def _count_repeated_words() -> str:
    """Build SQL that counts the ``words`` covered by a window that occurs more than once.

    Hashing each window's first and last two words finds candidate duplicates, and only those are
    materialized and compared in full. Both steps sort so that equal entries are adjacent.
    """
    packed_hashes = (
        "sort_array(transform(hashes, (hash, place) -> shiftleft(hash, 32) | place))"
    )
    candidates = _filter_adjacent_duplicates("tagged", "shiftright({}, 32)")
    window_fields = f"concat_ws(' ', slice(words, place + 1, {_WINDOW_WORDS})) AS content, place AS place"
    n_covered = f"least(get(starts, i + 1) - start, {_WINDOW_WORDS})"
    return bind_variables(
        _array_sum(f"transform(starts, (start, i) -> {n_covered})"),
        twos=_hash_pairs("words", 1),
        hashes=_hash_pairs("twos", _WINDOW_WORDS - 2),
        tagged=f"if(size(array_distinct(hashes)) = size(hashes), array(), {packed_hashes})",
        places=f"transform({candidates}, x -> int(x & {2**32 - 1}))",
        spelled=f"sort_array(transform(places, place -> struct({window_fields})))",
        starts=f"sort_array({_filter_adjacent_duplicates('spelled', '{}.content')}.place)",
    )


def _hash_pairs(items: str, offset: int) -> str:
    n = f"greatest(size({items}) - {offset}, 0)"
    slices = f"slice({items}, 1, {n}), slice({items}, {offset + 1}, {n})"
    return f"zip_with({slices}, (a, b) -> xxhash64(a, b))"


def _filter_adjacent_duplicates(items: str, key: str) -> str:
    current_key = key.format("x")
    prev_key, next_key = (key.format(f"get({items}, i {sign} 1)") for sign in "-+")
    return f"filter({items}, (x, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"


def _array_sum(counts: str) -> str:
    return f"aggregate({counts}, 0L, (total, term) -> total + term)"


def _map_bins(template: str, n_bins: int) -> str:
    return f"array({', '.join(map(template.format, range(n_bins)))})"


def _jensen_shannon_distance(own: str, reference: str) -> str:
    """Build SQL for the base-2 Jensen-Shannon distance (0 to 1); null for a missing or empty histogram."""
    term = " + ".join(f"if({x} = 0, 0, {x} * log2(2 * {x} / (p + q)))" for x in "pq")
    terms = f"zip_with({own}, {reference}, (p, q) -> {term})"
    return f"sqrt(abs(aggregate({terms}, 0D, (total, term) -> total + term)) / 2)"


def _exceeds_distance_limit(
    distance: str, length: str, limit: float, slack: float, min_length: int
) -> str:
    max_squared_distance = f"{limit**2}D + try_divide({slack}D, {length})"
    return f"({length} >= {min_length} AND pow({distance}, 2) > {max_squared_distance}) IS TRUE"
