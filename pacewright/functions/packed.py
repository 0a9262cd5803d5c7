"""SQL expressions for matrices of any size, each packed into a single array column.

Unlike the scalar columns of :mod:`pacewright.functions.matrices`, these expressions do not grow
with the dimension, and neither do the query plans that use them. A *packed triangle* is the upper
triangle of a symmetric matrix in row-major order.
"""


def triangle_size(dim: int) -> int:
    return dim * (dim + 1) // 2


def outer_product(x: str) -> str:
    """Return the packed triangle of ``xx'``."""
    return f"flatten(transform({x}, (u, i) -> transform(slice({x}, i + 1, size({x})), v -> u * v)))"


def triangle_to_matrix(triangle: str, dim: int) -> str:
    """Expand an array's leading packed triangle to a row-major matrix; null if the input is."""
    row_start = f"shiftright(least(i, j) * ({2 * dim - 1} - least(i, j)), 1)"
    entries = _build_square_matrix(f"{triangle}[{row_start} + greatest(i, j)]", dim)
    return f"if({triangle} IS NULL, NULL, {entries})"


def matrix_to_triangle(matrix: str, dim: int) -> str:
    """Extract the packed triangle from a row-major matrix."""
    row = f"slice({matrix}, i * {dim + 1} + 1, {dim} - i)"
    return f"flatten(transform(sequence(0, {dim - 1}), i -> {row}))"


def identity(dim: int) -> str:
    """Return the row-major identity matrix."""
    return _build_square_matrix("double(i = j)", dim)


def zeros(length: int) -> str:
    return f"array_repeat(0D, {length})"


def add_arrays(values: str, increments: str) -> str:
    """Add two arrays element-wise. Return ``values`` unchanged if ``increments`` is null."""
    return f"coalesce(zip_with({values}, {increments}, (u, v) -> u + v), {values})"


def dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (u, v) -> u * v), 0D, (total, p) -> total + p)"


def matvec(matrix: str, vector: str) -> str:
    """Multiply a row-major square matrix by a vector; null if the matrix is null."""
    row = f"slice({matrix}, i * size({vector}) + 1, size({vector}))"
    return f"if({matrix} IS NULL, NULL, transform({vector}, (entry, i) -> {dot(row, vector)}))"


def _build_square_matrix(entry: str, dim: int) -> str:
    indices = f"sequence(0, {dim - 1})"
    return f"flatten(transform({indices}, i -> transform({indices}, j -> {entry})))"
