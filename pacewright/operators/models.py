"""Storage formats and solvers for ridge click models.

A model consists of the sums ``param_a`` (A) and ``param_b`` (b), A's inverse ``param_ani`` and the
coefficients ``param_theta``. State tables store them as arrays; the serving system uses text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.functions import linalg, packed
from pacewright.functions.matrices import (
    dot,
    matrix_columns,
    named,
    pack_matrix,
    pack_vector,
    unpack_matrix,
    upper_triangle_indices,
    vector_columns,
)
from pacewright.functions.vectors import format_vector, is_vector, parse_vector
from pacewright.operators.feedback import DIM, is_packed, sum_columns
from pacewright.operators.frames import with_columns_evaluated_once

PARAM_COLUMNS = ["param_a", "param_ani", "param_b", "param_theta"]
_DERIVED_PARAMS = ("param_ani", "param_theta")

# feedback_ts is the watermark: the timestamp of the latest feedback batch applied to the snapshot.
MODEL_SCHEMA = (
    "template_id string, param_a array<double>, param_ani array<double>, param_b array<double>, "
    "param_theta array<double>, feedback_ts string, ts string"
)


def import_models(text_models: DataFrame, dim: int = DIM) -> DataFrame:
    """Parse text models, preserving their stored values. The query fails on a malformed vector.

    A text snapshot is assumed to include all feedback up to its own timestamp. A singular model has
    a null inverse and null coefficients. If the table has no inverse column, it is computed from A.
    """
    stored_params = [param for param in PARAM_COLUMNS if param in text_models.columns]
    lengths = dict(zip(PARAM_COLUMNS, [dim * dim, dim * dim, dim, dim], strict=True))
    parsed_df = with_columns_evaluated_once(
        text_models, *(f"{parse_vector(p)} AS parsed_{p}" for p in stored_params)
    )

    def build_validation_expr(param: str) -> str:
        parsed_col = f"parsed_{param}"
        length = lengths[param]
        is_valid = is_vector(parsed_col, length) + f" OR {param} IS NULL" * (
            param in _DERIVED_PARAMS
        )
        error_parts = f"'{param} of', template_id, 'at', ts, 'is not a vector of {length} numbers'"
        return f"if({is_valid}, {parsed_col}, raise_error(concat_ws(' ', {error_parts}))) AS checked_{param}"

    models = with_columns_evaluated_once(
        parsed_df, *map(build_validation_expr, stored_params)
    ).selectExpr(
        "template_id",
        *(f"checked_{p} AS {p}" for p in stored_params),
        "ts AS feedback_ts",
        "ts",
    )
    if "param_ani" in stored_params:
        return models
    with_inverse_df = models.withColumn("param_ani", linalg.inverse("param_a"))
    return with_inverse_df.select("template_id", *PARAM_COLUMNS, "feedback_ts", "ts")


def export_models(models: DataFrame) -> DataFrame:
    """Serialize models to the text format without loss of precision."""
    return models.selectExpr(
        "template_id", *(f"{format_vector(p)} AS {p}" for p in PARAM_COLUMNS), "ts"
    )


def pack_models(
    solved_df: DataFrame, passthrough_cols: Sequence[str], dim: int = DIM
) -> DataFrame:
    """Pack the entry columns returned by :func:`solve` into the four parameter arrays."""
    array_exprs = [
        pack_matrix("a", dim),
        pack_matrix("inv", dim),
        pack_vector("b", dim),
        pack_vector("theta", dim),
    ]
    return solved_df.selectExpr(*passthrough_cols, *named(array_exprs, PARAM_COLUMNS))


def model_entry_exprs(dim: int = DIM) -> dict[str, str]:
    """Map each entry column name to the SQL expression that unpacks it from its parameter array."""
    entries = {}
    for name, param in (("a", "param_a"), ("inv", "param_ani")):
        entries.update(
            zip(matrix_columns(name, dim), unpack_matrix(param, dim), strict=True)
        )
    for name, param in (("b", "param_b"), ("theta", "param_theta")):
        entries.update({f"{name}{i}": f"{param}[{i}]" for i in range(dim)})
    return entries


def entry_columns(dim: int = DIM) -> list[str]:
    """Return :func:`model_entry_exprs` as a list of aliased select expressions."""
    return [f"{expr} AS {name}" for name, expr in model_entry_exprs(dim).items()]


def list_coefficients(models: DataFrame) -> DataFrame:
    """Return one row per model and coefficient ``i``. ``a00`` is the impression count plus one."""
    return models.selectExpr(
        "ts",
        "template_id",
        "param_a[0] AS a00",
        "posexplode(param_theta) AS (i, theta)",
    )


def solve(sums: DataFrame, dim: int = DIM) -> DataFrame:
    """Add entry columns for A's inverse (``inv``) and ``theta``, both null if A is singular."""
    if dim == 3:
        return _solve_closed_form(sums)
    matrix_df = sums.selectExpr("*", f"{pack_matrix('a', dim)} AS matrix")
    inverse_rows = [[f"inverse[{i * dim + j}]" for j in range(dim)] for i in range(dim)]
    return matrix_df.withColumn("inverse", linalg.inverse("matrix")).selectExpr(
        "* EXCEPT (matrix, inverse)",
        *named(unpack_matrix("inverse", dim), matrix_columns("inv", dim)),
        *named(
            [dot(row, vector_columns("b", dim)) for row in inverse_rows],
            vector_columns("theta", dim),
        ),
    )


def solve_packed(sums: DataFrame) -> DataFrame:
    """Compute ``param_ani`` and ``param_theta`` from the arrays ``param_a`` and ``param_b``."""
    return with_coefficients(sums.withColumn("param_ani", linalg.inverse("param_a")))


def with_coefficients(models: DataFrame) -> DataFrame:
    """Add ``param_theta``, computed from the existing ``param_ani`` and ``param_b`` columns."""
    return models.withColumn(
        "param_theta", F.expr(packed.matvec("param_ani", "param_b"))
    )


def recompute_models(models: DataFrame, dim: int = DIM) -> DataFrame:
    """Recompute each stored model's inverse and coefficients from its sums."""
    if is_packed(dim):
        return solve_packed(models)
    passthrough_cols = models.drop(*PARAM_COLUMNS).columns
    entries = model_entry_exprs(dim)
    sums = models.selectExpr(
        *passthrough_cols, *(f"{entries[c]} AS {c}" for c in sum_columns(dim))
    )
    return pack_models(solve(sums, dim), passthrough_cols, dim)


def _solve_closed_form(sums: DataFrame) -> DataFrame:
    """Solve the 3x3 case using cofactors, which keeps execution in the JVM.

    Expanding the determinant along a row causes catastrophic cancellation when many examples share
    the same context. To avoid this, the intercept is eliminated first whenever its entry is a safe
    pivot, which holds for any model trained from the identity.
    """
    has_safe_pivot = "a00 >= 1"
    cofactors_df = sums.selectExpr(
        "*",
        "a11 * a22 - a12 * a12 AS c00",
        "a02 * a12 - a01 * a22 AS c01",
        "a01 * a12 - a02 * a11 AS c02",
        "a00 * a22 - a02 * a02 AS c11",
        "a01 * a02 - a00 * a12 AS c12",
        "a00 * a11 - a01 * a01 AS c22",
    ).selectExpr(
        "*",
        f"""nullif(if({has_safe_pivot}, (c11 * c22 - c12 * c12) / a00,
                                 a00 * c00 + a01 * c01 + a02 * c02), 0) AS det""",
    )
    b = ["b0", "b1", "b2"]
    centred_b = ["(b1 - a01 * b0 / a00)", "(b2 - a02 * b0 / a00)"]
    slopes = [
        f"if({has_safe_pivot}, {dot(row[1:], centred_b)}, {dot(row, b)}) / det"
        for row in (["c01", "c11", "c12"], ["c02", "c12", "c22"])
    ]
    intercept = f"""if({has_safe_pivot}, (b0 - a01 * theta1 - a02 * theta2) / a00,
                                  {dot(["c00", "c01", "c02"], b)} / det)"""
    return cofactors_df.selectExpr(
        "*", *named(slopes, ["theta1", "theta2"])
    ).selectExpr(
        *sums.columns,
        *(f"c{i}{j} / det AS inv{i}{j}" for i, j in upper_triangle_indices(3)),
        f"{intercept} AS theta0",
        "theta1",
        "theta2",
    )
