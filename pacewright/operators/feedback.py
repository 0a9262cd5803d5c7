"""From logged messages to the additive sums that linear click models need.

A message's context is ``x = (1, f1, f2, ...)``. It adds ``xx'`` to a model's matrix A and, if it
was clicked, ``x`` to its vector b. Sums are taken where the log is read, so a task sends little
more than one row per arm into the shuffle, however many messages the arm has.

Up to the usual dimension every entry is a column of its own, which keeps the work in generated
code. Wider sums are *packed* into one array, as :mod:`pacewright.operators.packed_sums` describes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pacewright.functions.matrices import (
    matrix_columns,
    named,
    outer_product,
    vector_columns,
)
from pacewright.functions.packed import triangle_size
from pacewright.functions.vectors import is_plain_vector, is_vector, parse_vector
from pacewright.operators import packed_sums
from pacewright.operators.arms import TRAINED_MODEL_IDS
from pacewright.operators.frames import (
    aggregate,
    agg_exprs,
    with_columns_evaluated_once,
)
from pacewright.session import run_together, small_arrow_batches
from pacewright.sources.folders import materialize_with_metrics

# An intercept and two features.
DIM = 3
IS_CLICKED = "(is_clicked <=> 1)"

_FEATURE_STATUS = f"""
    CASE WHEN coalesce(trim(feature), '') = '' THEN 'missing'
         WHEN {is_vector("numbers")} THEN 'wrong_length'
         ELSE 'malformed'
    END AS status"""


@dataclass(frozen=True)
class BatchSums:
    """Feedback reduced to sums per batch ``ts`` and ``template_id``, and the batches' stamps."""

    sums: DataFrame
    stamps: Sequence[str]


def is_packed(dim: int) -> bool:
    """Whether sums of this dimension lie in one array."""
    return dim > DIM


def context(dim: int = DIM) -> list[str]:
    """The entries of ``x`` over the rows of :func:`valid_features`."""
    return ["1D", *(f"f{i}" for i in range(1, dim))]


def sum_columns(dim: int = DIM) -> list[str]:
    """Columns of A and b. Without a prior, ``a00`` counts the messages and ``b0`` the clicks."""
    return [*matrix_columns("a", dim), *vector_columns("b", dim)]


def sum_schema(dim: int = DIM) -> str:
    """The columns in which :func:`arm_sums` gives its sums."""
    entries = ", ".join(f"{column} double" for column in sum_columns(dim))
    return "terms array<double>" if is_packed(dim) else entries


def split_terms_exprs(dim: int) -> list[str]:
    """Packed ``terms`` as two arrays: the upper triangle ``a``, row after row, and ``b``."""
    size = triangle_size(dim)
    return [f"slice(terms, 1, {size}) AS a", f"slice(terms, {size + 1}, {dim}) AS b"]


def unpack_sums(sums: DataFrame, dim: int = DIM) -> DataFrame:
    """Sums with a column per entry, for the analyses that are written that way."""
    if "terms" not in sums.columns:
        return sums
    entries = (f"terms[{n}] AS {column}" for n, column in enumerate(sum_columns(dim)))
    return sums.selectExpr("* EXCEPT (terms)", *entries)


def parse_valid_features(rows: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows whose ``feature`` text holds ``dim - 1`` numbers, which become ``f1``, ``f2``, ..."""
    usable = _parse_features(rows).filter(is_vector("numbers", dim - 1))
    numbers = [f"numbers[{i}]" for i in range(dim - 1)]
    return usable.selectExpr(
        "* EXCEPT (feature, numbers)", *named(numbers, context(dim)[1:])
    )


def parse_valid_contexts(messages: DataFrame, dim: int = DIM) -> DataFrame:
    """The same rows of a log, with the whole context as the array ``x`` and the reward ``r``."""
    usable = _parse_features(messages).filter(is_vector("numbers", dim - 1))
    return usable.selectExpr(
        "* EXCEPT (feature, numbers)",
        "concat(array(1D), numbers) AS x",
        f"double({IS_CLICKED}) AS r",
    )


def find_invalid_features(rows: DataFrame, dim: int = DIM) -> DataFrame:
    """The other rows, unchanged, with a ``status`` that says what is wrong."""
    suspects = rows.filter(f"NOT {is_plain_vector('feature', dim - 1)}")
    unusable = _parse_features(suspects).filter(f"NOT {is_vector('numbers', dim - 1)}")
    return unusable.selectExpr(*rows.columns, _FEATURE_STATUS)


def compute_update_terms(
    messages: DataFrame, keep: Sequence[str], dim: int = DIM
) -> DataFrame:
    """What each message adds to A and b, entry by entry, beside the columns in ``keep``."""
    x = context(dim)
    reward = [f"if({IS_CLICKED}, {entry}, 0D)" for entry in x]
    return messages.selectExpr(
        *keep, *named([*outer_product(x), *reward], sum_columns(dim))
    )


def compute_packed_terms(
    feedback: DataFrame, keep: Sequence[str], dim: int
) -> DataFrame:
    """The same for each valid row of raw feedback, in the one column ``terms``."""
    return parse_valid_contexts(feedback, dim).selectExpr(
        *keep, f"{packed_sums.TERMS_EXPR} AS terms"
    )


def arm_sums(feedback: DataFrame, by: Sequence[str] = (), dim: int = DIM) -> DataFrame:
    """Sums over the valid rows of raw feedback, per logged ``template_id`` (null included)."""
    keys = [*by, "template_id"]
    if is_packed(dim):
        return packed_sums.sum_terms(parse_valid_contexts(feedback, dim), keys, dim)
    return sum_by_key(
        compute_update_terms(parse_valid_features(feedback, dim), keys, dim), keys, dim
    )


def aggregate_batches(feedback: DataFrame, dim: int = DIM) -> BatchSums:
    """Scan the log once, so that all later steps work on sums."""
    with small_arrow_batches(feedback.sparkSession):
        return _materialize_batch_sums(arm_sums(feedback, ["ts"], dim))


def aggregate_batches_with_rejects(
    feedback: DataFrame, dim: int = DIM
) -> tuple[BatchSums, DataFrame]:
    """:func:`reduce_batches`, and the distinct unusable rows with ``status`` and ``n_copies``.

    Unless the sums are packed, one scan gives both: an unusable row passes through the aggregation
    as a group of its own.
    """
    if is_packed(dim):
        unusable = find_invalid_features(feedback, dim)
        usable, rejected = run_together(
            feedback.sparkSession,
            lambda: aggregate_batches(feedback, dim),
            lambda: _materialize_batch_sums(
                aggregate(unusable, unusable.columns, "count(*) AS n_copies")
            ),
        )
        return (
            BatchSums(usable.sums, sorted({*usable.stamps, *rejected.stamps})),
            rejected.sums,
        )
    judged = _parse_features(feedback).selectExpr(
        "*", f"{is_vector('numbers', dim - 1)} AS usable"
    )
    messages = judged.selectExpr(
        "*",
        *(f"if(usable, numbers[{i - 1}], NULL) AS f{i}" for i in range(1, dim)),
        f"if(usable, NULL, struct({', '.join(feedback.columns)}, {_FEATURE_STATUS})) AS rejected",
    )
    keys = ["ts", "template_id", "rejected"]
    both = _materialize_batch_sums(
        sum_by_key(compute_update_terms(messages, keys, dim), keys, dim)
    )
    return (
        BatchSums(both.sums.filter("rejected IS NULL").drop("rejected"), both.stamps),
        both.sums.filter("rejected IS NOT NULL").selectExpr(
            "rejected.*", "bigint(a00) AS n_copies"
        ),
    )


def sum_by_key(sums: DataFrame, keys: Sequence[str], dim: int = DIM) -> DataFrame:
    """Add the sums per key, packed or not."""
    if "terms" in sums.columns:
        return packed_sums.sum_vectors(sums, keys)
    return aggregate(sums, keys, *agg_exprs("sum", sum_columns(dim)))


def with_pooled_sums(
    sums: DataFrame, by: Sequence[str] = (), dim: int = DIM
) -> DataFrame:
    """Turn :func:`arm_sums` into sums per model: every named arm, and ``ALL`` over everything.

    Pooling the arms' sums, rather than the messages, keeps to one scan of the log.
    """
    models = f"explode({TRAINED_MODEL_IDS}) AS template_id"
    per_model = sums.selectExpr("* EXCEPT (template_id)", models)
    return sum_by_key(per_model, [*by, "template_id"], dim)


def _materialize_batch_sums(sums: DataFrame) -> BatchSums:
    stored, seen = materialize_with_metrics(sums, "collect_set(ts) AS stamps")
    return BatchSums(stored, sorted(seen["stamps"]))


def _parse_features(rows: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(rows, f"{parse_vector('feature')} AS numbers")
