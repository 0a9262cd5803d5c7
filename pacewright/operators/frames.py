"""DataFrame and SQL expression helpers shared by the operators."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BROADCAST_ROWS = 500_000


def aggregate(df: DataFrame, keys: Sequence[str], *expressions: str) -> DataFrame:
    """Group by ``keys`` and apply the given SQL aggregate expressions."""
    return df.groupBy(*keys).agg(*map(F.expr, expressions))


def agg_exprs(function: str, columns: Iterable[str]) -> list[str]:
    """Build one aggregate expression per column, aliased to the column's name."""
    return [f"{function}({column}) AS {column}" for column in columns]


def in_predicate(column: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate on timestamps, dates or numbers that is pushed down to the scan."""
    literals = ", ".join(repr(value) for value in sorted(set(values)))
    return f"{column} IN ({literals})" if literals else "false"


def row_hash_expr(columns: Iterable[str]) -> str:
    """Build a row hash. ``xxhash64`` skips nulls, so each column's null flag is hashed as well."""
    return f"xxhash64({', '.join(f'{column}, isnull({column})' for column in columns)})"


def checksum_expr(columns: Iterable[str]) -> str:
    """Build an aggregate expression for an order-independent checksum of the rows."""
    return f"sum(cast({row_hash_expr(columns)} AS decimal(28, 0)))"


def with_columns_evaluated_once(df: DataFrame, *expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    After a plain ``select`` the optimizer would inline each expression into every filter that
    references its column. It does not push those filters below a generator.
    """
    return df.selectExpr("*", f"inline(array(struct({', '.join(expressions)})))")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, with a broadcast hint unless it is too large."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return F.broadcast(df) if len(records) <= _MAX_BROADCAST_ROWS else df
