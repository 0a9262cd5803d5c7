"""Document toxicity scoring based on spans tagged by a conditional random field.

Labels are usually only available per document, so token labels are derived by weak supervision:
words and stems that are far more common in toxic documents are cues, and their occurrences in those
documents become the labelled spans. If annotated spans exist, use :func:`fit_from_spans` instead.

A document's score is a logistic function of its highest forward-backward marginals, so length
neither inflates the score of a clean text nor dilutes a few insults in a long one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.llm.batches import (
    Columns,
    map_partitions,
    make_arrow_udf,
    split_text_batches,
    sanitize_text,
)
from pacewright.llm.columns import with_struct_fields
from pacewright.llm.optimize import minimize
from pacewright.llm.span_tagger import SPANS_SCHEMA, SpanTagger, TokenBatch, fit_tagger
from pacewright.operators.frames import aggregate, with_columns_evaluated_once
from pacewright.sources.folders import stage

THRESHOLD = 0.3

# Priors for the intercept and the weights of the three highest marginals.
_PRIOR_COEFFICIENTS = np.array([-3.0, 3.0, 2.0, 1.0])
_N_TOP_MARGINALS = len(_PRIOR_COEFFICIENTS) - 1

# Minimum odds ratio and log-likelihood ratio, relative to the base rate, to qualify as a cue.
_MIN_CUE_ODDS = 20
_MIN_CUE_EVIDENCE = 10


@dataclass(frozen=True)
class ToxicityModel:
    tagger: SpanTagger
    coefficients: np.ndarray

    def __call__(self, texts: pa.Array) -> Columns:
        tokens = TokenBatch(texts)
        marginals = self.tagger.marginals(tokens)
        logits = self.coefficients[0] + self.coefficients[1:] @ _get_top_marginals(
            tokens, marginals
        )
        return _sigmoid(logits), tokens.spans(marginals)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` labelled documents, sampled by id hash.

    This is the only size limit: all cues and features derived from the sample are kept.
    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. With no examples, or
    no word that distinguishes the toxic ones, all texts get roughly the same low score.
    """
    int_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label).cast("int").alias("toxic")
    )
    unique_labels = aggregate(
        int_labels.filter("toxic IN (0, 1)"), ["id"], "max(toxic) AS toxic"
    )
    sampled_labels = unique_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(sampled_labels), "id").select(
        sanitize_text("text").alias("text"), "toxic"
    )
    examples = _deduplicate_examples(sample, max_examples)
    cues = _find_cues(examples)

    def find_cue_spans(text_batch: pa.Array) -> Columns:
        tokens = TokenBatch(text_batch)
        cue_ids = tokens.table(
            pc.index_in(tokens.features(with_neighbours=False), cues)
        )
        return [tokens.spans((cue_ids >= 0).any(axis=0)[tokens.types].astype(float))]

    toxic_text = F.expr("if(toxic = 1, text, '')")
    spans = make_arrow_udf(docs.sparkSession, find_cue_spans, f"spans {SPANS_SCHEMA}")(
        toxic_text
    )["spans"]
    return fit_from_spans(stage(examples.withColumn("spans", spans)))


def fit_from_spans(examples: DataFrame) -> ToxicityModel:
    """Train a model on a bounded table of non-null ``text``, ``spans`` and ``toxic`` (0 or 1)."""
    tagger = fit_tagger(examples)

    def extract_top_marginals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            tokens = TokenBatch(batch["text"])
            yield batch["toxic"], *_get_top_marginals(tokens, tagger.marginals(tokens))

    schema = ", ".join(
        ["toxic int", *(f"peak_{i} double" for i in range(_N_TOP_MARGINALS))]
    )
    labels, *top_marginals = map_partitions(
        examples.select("text", "toxic"), extract_top_marginals, schema
    ).toArrow()
    labels, inputs = labels.to_numpy(), np.array([np.ones(len(labels)), *top_marginals])

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = coefficients @ inputs
        delta = coefficients - _PRIOR_COEFFICIENTS
        loss = np.logaddexp(0, logits).sum() - logits @ labels + delta @ delta / 2
        return loss, inputs @ (_sigmoid(logits) - labels) + delta

    return ToxicityModel(
        tagger,
        minimize(objective, _PRIOR_COEFFICIENTS, 1 / (1 + inputs.sum(axis=1)), 100),
    )


def score(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), ``spans`` and ``predicted``, replacing any columns of those names.

    ``spans`` holds the code-point offsets and probabilities of the toxic words. ``predicted`` is 1
    when ``score >= threshold``. The model's only input is the full, untruncated text. Null or empty
    text gets no spans and the lowest score. Rows are scored independently, so duplicate rows get
    the same score, and empty input produces empty output.
    """
    scored = with_struct_fields(docs, _predict_toxicity(docs, model, text))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score` predicts to be clean, with all columns unchanged."""
    return docs.filter(_predict_toxicity(docs, model, text)["score"] < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel, text: str) -> Column:
    return make_arrow_udf(
        docs.sparkSession, model, f"score double, spans {SPANS_SCHEMA}"
    )(sanitize_text(text))


def _get_top_marginals(tokens: TokenBatch, marginals: np.ndarray) -> np.ndarray:
    """Return each text's highest marginals, one row per rank, with negligible values set to 0."""
    indices = np.flatnonzero(marginals > 0.01)
    indices = indices[np.lexsort([-marginals[indices], tokens.words.owners[indices]])]
    text_ids = tokens.words.owners[indices]
    ranks = np.minimum(
        np.arange(len(indices)) - np.searchsorted(text_ids, text_ids), _N_TOP_MARGINALS
    )
    top_marginals = np.zeros((_N_TOP_MARGINALS + 1, len(tokens.words.counts)))
    top_marginals[ranks, text_ids] = marginals[indices]
    return top_marginals[:_N_TOP_MARGINALS]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _deduplicate_examples(sample: DataFrame, max_examples: int) -> DataFrame:
    """Drop near-duplicates so that a widely copied toxic text does not make all its words cues.

    Near-duplicates are very likely to share at least one of three MinHashes of their word trigrams.
    """
    trigram_expr = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))"
    hashed = with_columns_evaluated_once(
        with_columns_evaluated_once(sample, "split(text, ' ') AS words"),
        f"{trigram_expr} AS h",
    )
    sample = stage(
        hashed.selectExpr(
            "text",
            "toxic",
            "monotonically_increasing_id() AS row",
            "xxhash64(text) AS digest",
            "array(array_min(h), array_max(h), array_min(transform(h, x -> xxhash64(x)))) AS marks",
        )
    )
    deduplicated = sample.selectExpr("struct(digest, row, marks, toxic) AS example")
    for hash_index in range(3):
        keyed = deduplicated.selectExpr(
            "example", "example.toxic", f"example.marks[{hash_index}] AS mark"
        )
        deduplicated = aggregate(keyed, ["toxic", "mark"], "min(example) AS example")
    row_ids = deduplicated.orderBy("example").limit(max_examples).select("example.row")
    return stage(sample.join(F.broadcast(row_ids), "row").select("text", "toxic"))


def _find_cues(examples: DataFrame) -> pa.StringArray:
    """Return the features that are strongly associated with toxic documents.

    A feature is counted once per document, or twice if several distinct words in it share it.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            tokens = TokenBatch(batch["text"])
            encoded = tokens.features(with_neighbours=False).dictionary_encode()
            text_ids, word_ids = _cap_pair_counts(
                tokens.words.owners << 32 | tokens.types, 1
            )
            feature_ids = tokens.table(encoded.indices).take(word_ids, axis=1)
            text_ids, feature_ids = _cap_pair_counts(
                (text_ids << 32 | feature_ids)[feature_ids >= 0], 2
            )
            toxic = batch["toxic"].to_numpy()[text_ids]
            yield encoded.dictionary, *(
                np.bincount(feature_ids, weights) for weights in (toxic, 1 - toxic)
            )

    # Longer texts are more likely to contain any given word, so weight the base rate by length.
    base_rate = examples.selectExpr(
        "try_divide(sum(toxic * len(text)), sum(len(text)))"
    ).first()[0]
    if not base_rate or base_rate == 1:
        return pa.array([], pa.string())
    counts = aggregate(
        map_partitions(
            examples, count_features, "feature string, toxic double, clean double"
        ),
        ["feature"],
        "sum(toxic) AS toxic",
        "sum(clean) AS clean",
    )
    evidence_expr = " + ".join(
        f"if({column} = 0, 0, {column} * ln({column} / (toxic + clean) / {rate}D))"
        for column, rate in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    cues = counts.withColumn("evidence", F.expr(evidence_expr)).filter(
        f"toxic >= clean * {_MIN_CUE_ODDS * base_rate / (1 - base_rate)}D AND evidence >= {_MIN_CUE_EVIDENCE}"
    )
    return cues.select("feature").toArrow()["feature"].combine_chunks()


def _cap_pair_counts(
    pairs: np.ndarray, max_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep up to ``max_count`` copies of each packed pair and return the high and low 32 bits."""
    pairs = np.sort(np.append(pairs, [-1] * max_count))
    return np.divmod(pairs[max_count:][pairs[max_count:] != pairs[:-max_count]], 2**32)
