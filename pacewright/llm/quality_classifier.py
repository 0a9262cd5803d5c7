"""Supervised document quality classifier made of a few interpretable rules.

The rules are thresholds on language-independent ``STATISTICS`` of the full text. Statistics and
rules are both column expressions, so scoring is a single scan with no shuffle or Python worker.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.llm.columns import (
    NORMALIZED_WHITESPACE_SQL,
    AliasedInput,
    bind_variables,
)
from pacewright.llm.rule_ensemble import RuleEnsemble, fit_rules
from pacewright.operators.frames import aggregate

THRESHOLD = 0.5


def _safe_ratio(numerator: str, denominator: str) -> str:
    return f"({numerator}) / greatest({denominator}, 1)"


def _char_class_ratio(char_class: str) -> str:
    return _safe_ratio(
        f"length(regexp_replace(marks, r'[^{char_class}]+', ''))", "word_chars"
    )


# SQL expressions over a text's ``words``, its non-blank ``lines``, ``word_chars`` (code points in
# words) and ``marks`` (what remains after removing whitespace and non-uppercase letters).
STATISTICS = {
    "n_words": "double(size(words))",
    "word_length": _safe_ratio("word_chars", "size(words)"),
    "short_words": _safe_ratio(
        "size(filter(words, word -> octet_length(word) <= 3))", "size(words)"
    ),
    "word_variety": "ln(2 + size(array_distinct(words))) / ln(2 + size(words))",
    "stutter": _safe_ratio(
        "size(filter(words, (word, i) -> word = get(words, i - 1)))", "size(words)"
    ),
    "capitals": _char_class_ratio(r"\p{Lu}"),
    "digits": _char_class_ratio(r"\p{N}"),
    "stops": _char_class_ratio(".,;:"),
    "exclamations": _char_class_ratio("!?"),
    "symbols": _char_class_ratio(r"\p{S}#*%&@_\\"),
    "line_words": _safe_ratio("size(words)", "size(lines)"),
    "repeated_lines": _safe_ratio(
        "size(lines) - size(array_distinct(lines))", "size(lines)"
    ),
    "ended_lines": _safe_ratio(
        "size(filter(lines, line -> right(line, 1) IN ('.', '!', '?')))", "size(lines)"
    ),
}


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> RuleEnsemble:
    """Train the classifier on up to ``max_examples`` labelled documents, sampled by id hash.

    Null ids and labels other than 0 and 1 are ignored, and conflicting labels resolve to 0.
    Duplicate texts count once per label. If only one class is present, all texts get the same
    score; with no examples, that score is 0.5.
    """
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")
    )
    deduped_df = aggregate(
        labels_df.filter("label IN (0, 1)"), ["id"], "min(label) AS label"
    )
    sampled_df = deduped_df.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text")
    )
    features_df = _compute_statistics(
        texts_df.join(F.broadcast(sampled_df), "id").drop("id")
    ).distinct()
    # Apply the limit again because an id may match several texts.
    train_df = features_df.orderBy(F.xxhash64(*STATISTICS), "label").limit(max_examples)
    return fit_rules(train_df, list(STATISTICS))


def with_text_statistics(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns, overwriting existing ones. Null text is treated as empty."""
    aliased = AliasedInput(docs, text=F.coalesce(text, F.lit("")))
    return aliased.restore(_compute_statistics(aliased.rows), list(STATISTICS))


def score(
    docs: DataFrame,
    model: RuleEnsemble,
    *,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of good quality, and the ``predicted`` label.

    ``predicted`` is 1 when ``score >= threshold``. The text is the only input and is never
    truncated. Null text is treated as empty and scored like any text with no words. Rows are scored
    independently, so duplicates get equal scores, and empty input produces empty output. Existing
    ``score`` and ``predicted`` columns are overwritten; all others are returned unchanged.
    """
    aliased = AliasedInput(docs, text=F.coalesce(text, F.lit("")))
    scored_df = _compute_statistics(aliased.rows).withColumn(
        "score", model.probability()
    )
    predictions_df = scored_df.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
    return aliased.restore(predictions_df, ["score", "predicted"])


def explain(docs: DataFrame, model: RuleEnsemble, *, text: str = "text") -> DataFrame:
    """Add ``score`` and ``reasons``, the matching rules in ascending order of weight.

    Their weights plus the intercept sum to the score's log odds. Edge cases and column name
    collisions are handled as in :func:`score`.
    """
    aliased = AliasedInput(docs, text=F.coalesce(text, F.lit("")))
    result_cols = {"score": model.probability(), "reasons": model.reasons()}
    return aliased.restore(
        _compute_statistics(aliased.rows).withColumns(result_cols), list(result_cols)
    )


def _compute_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the ``STATISTICS`` columns."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in STATISTICS.items())
    statistics_expr = bind_variables(
        f"struct({fields})",
        words=f"array_remove(split({NORMALIZED_WHITESPACE_SQL}, ' '), '')",
        lines=r"array_remove(transform(split(replace(text, '\r'), '\n'), x -> trim(x)), '')",
        word_chars="length(concat_ws('', words))",
        rarer=r"regexp_replace(text, r'[a-z\s]+', '')",
        marks=r"regexp_replace(rarer, r'[\p{Ll}\p{Lo}\p{M}]+', '')",
    )
    return df.selectExpr(*df.drop("text").columns, f"inline(array({statistics_expr}))")
