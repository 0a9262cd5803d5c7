"""SQL expressions for small matrices represented as scalar columns.

Vector ``b`` is held in ``b0``, ``b1``, ... and symmetric matrix ``a`` in its upper-triangle
columns, ``a00``, ``a01``, ... Scalar columns let Spark use hash aggregation for the sums and code
generation for the algebra. Persisted tables store each matrix as a single row-major array.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product


def upper_triangle_indices(dim: int) -> list[tuple[int, int]]:
    """Return the (row, column) index of each upper-triangle entry."""
    return list(combinations_with_replacement(range(dim), 2))


def vector_columns(name: str, dim: int) -> list[str]:
    return [f"{name}{i}" for i in range(dim)]


def matrix_columns(name: str, dim: int) -> list[str]:
    return [f"{name}{i}{j}" for i, j in upper_triangle_indices(dim)]


def named(expressions: Sequence[str], names: Sequence[str]) -> list[str]:
    """Alias each expression with the corresponding column name."""
    return [f"{expr} AS {name}" for expr, name in zip(expressions, names, strict=True)]


def identity(dim: int) -> list[str]:
    """Return the upper triangle of the identity matrix."""
    return ["1D" if i == j else "0D" for i, j in upper_triangle_indices(dim)]


def is_identity(triangle: Sequence[str], dim: int) -> str:
    checks = (
        f"{entry} = {expected}"
        for entry, expected in zip(triangle, identity(dim), strict=True)
    )
    return f"({' AND '.join(checks)})"


def outer_product(x: Sequence[str]) -> list[str]:
    """Return the upper triangle of ``xx'``."""
    return [f"{x[i]} * {x[j]}" for i, j in upper_triangle_indices(len(x))]


def dot(u: Sequence[str], v: Sequence[str]) -> str:
    return (
        f"({' + '.join(f'{left} * {right}' for left, right in zip(u, v, strict=True))})"
    )


def quadratic_form(matrix: str, x: Sequence[str]) -> str:
    """Return ``x'Mx`` for a symmetric matrix held in scalar columns."""
    terms = (
        f"{matrix}{i}{j} * {x[i]} * {x[j]}" + ("" if i == j else " * 2")
        for i, j in upper_triangle_indices(len(x))
    )
    return f"({' + '.join(terms)})"


def pack_vector(name: str, dim: int) -> str:
    return f"array({', '.join(vector_columns(name, dim))})"


def pack_matrix(name: str, dim: int) -> str:
    """Pack the scalar columns of a symmetric matrix into a full row-major array."""
    entries = (
        f"{name}{min(i, j)}{max(i, j)}" for i, j in product(range(dim), repeat=2)
    )
    return f"array({', '.join(entries)})"


def unpack_vector(values: str, dim: int) -> list[str]:
    return [f"{values}[{i}]" for i in range(dim)]


def unpack_matrix(values: str, dim: int) -> list[str]:
    """Symmetrize a row-major matrix, which preserves ``x'Mx``, and return its upper triangle."""
    return [
        (
            f"{values}[{i * dim + j}]"
            if i == j
            else f"({values}[{i * dim + j}] + {values}[{j * dim + i}]) / 2"
        )
        for i, j in upper_triangle_indices(dim)
    ]
