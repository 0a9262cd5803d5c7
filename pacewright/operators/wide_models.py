"""Operators for models whose dimension is too large or variable for one column per entry.

Arrays are summed in long format, one row per position. Spark's partial aggregation then holds one
value per model and position, so memory use does not grow with a model's number of terms.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pacewright.functions import linalg
from pacewright.functions.vectors import is_vector, parse_vector
from pacewright.operators.frames import aggregate, with_columns_evaluated_once
from pacewright.operators.skew import KeySharder

MODEL_KEY = ["template_id", "dim"]

_IS_DOT_VALID = is_vector("dot_numbers", "dim * dim")
_IS_REWARD_VALID = is_vector("b_x_numbers", "dim")


def sum_by_position(df: DataFrame, keys: Sequence[str], array_expr: str) -> DataFrame:
    """Sum arrays per key, returning the ``total`` and non-null count ``n_terms`` per ``pos``."""
    entries = df.selectExpr(*keys, f"posexplode({array_expr}) AS (pos, entry)")
    return aggregate(
        entries, [*keys, "pos"], "count(entry) AS n_terms", "sum(entry) AS total"
    )


def sum_terms(terms: DataFrame) -> DataFrame:
    """Sum each model's text-encoded ``dot`` and ``b_x`` element-wise, validating them separately."""
    return _sum_valid_terms(terms, _IS_DOT_VALID, _IS_REWARD_VALID)


def invert_models(terms: DataFrame) -> DataFrame:
    """Compute each model's row-major ``inverse`` of the identity plus its valid ``dot`` terms."""
    dot_expr = _numbers_or_nulls("dot", "dim * dim", _IS_DOT_VALID)
    totals = sum_by_position(_parse_terms(terms, "dot"), MODEL_KEY, dot_expr)
    grams = aggregate(totals, MODEL_KEY, f"{_collect_totals_expr()} AS gram")
    return _with_ridge_inverse(grams, "dim")


def solve_models(terms: DataFrame) -> DataFrame:
    """Solve for each model's ridge coefficients ``theta``, using rows with both terms valid."""
    both_valid = f"{_IS_DOT_VALID} AND {_IS_REWARD_VALID}"
    model_sums = aggregate(
        _sum_valid_terms(terms, both_valid, both_valid),
        MODEL_KEY,
        "max(n_terms) AS n_terms",
        _collect_totals_expr("term = 'dot'") + " AS gram",
        _collect_totals_expr("term = 'b_x'") + " AS b",
    )
    products_expr = (
        "zip_with(slice(inverse, i * dim + 1, dim), b, (m, v) -> m * coalesce(v, 0D))"
    )
    theta_expr = f"transform(b, (entry, i) -> aggregate({products_expr}, 0D, (total, p) -> total + p))"
    inverted = _with_ridge_inverse(model_sums, "dim")
    return inverted.selectExpr(*MODEL_KEY, "n_terms", f"{theta_expr} AS theta")


def compute_confidence_widths(embeddings: DataFrame, embedding_dim: int) -> DataFrame:
    """Compute ``sqrt(x' inverse(A) x)`` per embedding; A is its label's regularized Gram matrix.

    ``x`` is the embedding with a leading 1 for the intercept. Partial Gram matrices are computed
    map-side, and only those are summed across tasks. Each label's rows are then split into bounded
    shards and cogrouped with its inverse, so a matrix is shuffled once per shard, not once per row.
    """
    dim = embedding_dim + 1

    def build_design_matrix(shard: pa.Table) -> np.ndarray:
        x = np.ones((shard.num_rows, dim))
        x[:, 1:] = (
            shard["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, embedding_dim)
        )
        return x

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = pa.table(batch).sort_by("label")
            labels, offsets = np.unique(
                sorted_batch["label"].to_numpy(), return_index=True
            )
            grams = [
                (x.T @ x).ravel()
                for x in np.split(build_design_matrix(sorted_batch), offsets[1:])
            ]
            yield pa.record_batch({"label": labels, "gram": grams})

    def compute_shard_widths(shard: pa.Table, model: pa.Table) -> pa.Table:
        x = build_design_matrix(shard)
        inverse = (
            model["inverse"].combine_chunks().flatten().to_numpy().reshape(dim, dim)
        )
        width = np.sqrt(np.einsum("ij,ij->i", x @ inverse, x))
        return shard.select(["vec_id", "label"]).append_column("width", pa.array(width))

    labelled = embeddings.filter("label IS NOT NULL")
    sharder = KeySharder(labelled, ["label"])
    valid_embeddings = labelled.filter(
        is_vector("cast(embedding AS array<double>)", embedding_dim)
    )
    shards = sharder.deal(valid_embeddings, by="vec_id").groupBy(*sharder.keys)
    grams = valid_embeddings.drop("vec_id").mapInArrow(
        compute_partial_grams, "label int, gram array<double>"
    )
    totals = sum_by_position(grams, ["label"], "gram")
    models = _with_ridge_inverse(
        aggregate(totals, ["label"], f"{_collect_totals_expr()} AS gram"), dim
    )
    cogrouped = shards.cogroup(sharder.replicate(models).groupBy(*sharder.keys))
    return cogrouped.applyInArrow(
        compute_shard_widths, "vec_id bigint, label int, width double"
    )


def _collect_totals_expr(condition: str = "true") -> str:
    """Build a SQL aggregate that collects a model's totals into an array ordered by position."""
    return (
        f"sort_array(collect_list(struct(pos, total)) FILTER (WHERE {condition})).total"
    )


def _parse_terms(terms: DataFrame, *columns: str) -> DataFrame:
    parse_exprs = (f"{parse_vector(column)} AS {column}_numbers" for column in columns)
    return with_columns_evaluated_once(
        terms.filter("template_id IS NOT NULL"), *parse_exprs
    )


def _numbers_or_nulls(column: str, length: str, is_valid: str) -> str:
    """Replace an invalid term with nulls, so a model with no valid terms keeps its positions."""
    return f"if({is_valid}, {column}_numbers, array_repeat(double(NULL), {length}))"


def _sum_valid_terms(
    terms: DataFrame, is_dot_valid: str, is_reward_valid: str
) -> DataFrame:
    dot_expr = _numbers_or_nulls("dot", "dim * dim", is_dot_valid)
    reward_expr = _numbers_or_nulls("b_x", "dim", is_reward_valid)
    stacked = _parse_terms(terms, "dot", "b_x").selectExpr(
        *MODEL_KEY,
        f"stack(2, 'dot', {dot_expr}, 'b_x', {reward_expr}) AS (term, numbers)",
    )
    return sum_by_position(stacked, [*MODEL_KEY, "term"], "numbers")


def _with_ridge_inverse(models: DataFrame, dim: int | str) -> DataFrame:
    gram_plus_identity = (
        f"transform(gram, (v, pos) -> coalesce(v, 0D) + int(pos % ({dim} + 1) = 0))"
    )
    regularized = models.selectExpr(
        "* EXCEPT (gram)", f"{gram_plus_identity} AS matrix"
    )
    return regularized.withColumn("inverse", linalg.inverse("matrix")).drop("matrix")
