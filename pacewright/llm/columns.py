"""Column helpers, including isolation of an operator's working columns from its input columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Replaces all ASCII whitespace in ``text`` with spaces, so it can be split without a regex.
NORMALIZED_WHITESPACE_SQL = reduce(
    lambda expr, code: f"replace({expr}, char({code}), ' ')", range(9, 14), "text"
)


class AliasedInput:
    """Give input columns positional aliases so they cannot collide with working columns."""

    def __init__(self, rows: DataFrame, **working_columns: Column):
        self._names = rows.columns
        self._aliases = [f"carried_{i}" for i in range(len(self._names))]
        self.rows = rows.select("*", *working_columns.values()).toDF(
            *self._aliases, *working_columns
        )

    def restore(self, rows: DataFrame, result_columns: Sequence[str] = ()) -> DataFrame:
        """Select the input columns under their original names, followed by ``result_columns``.

        A result column replaces any input column with the same name, ignoring case.
        """
        replaced_names = {name.lower() for name in result_columns}
        input_columns = [
            F.col(alias).alias(name)
            for alias, name in zip(self._aliases, self._names, strict=True)
            if name.lower() not in replaced_names
        ]
        return rows.select(*input_columns, *result_columns)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row."""
    aliased = AliasedInput(rows, fields=F.explode(F.array(struct)))
    field_names = aliased.rows.schema["fields"].dataType.names
    return aliased.restore(aliased.rows.select("*", "fields.*"), field_names)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that identifies a document even if its id is null or not unique."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("digest")
    )


def row_hash_expr(rows: DataFrame) -> str:
    """Return all hashable columns as a comma-separated SQL list.

    Hashing these columns keeps row distribution deterministic across task retries.
    """
    hashable_columns = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return ", ".join(hashable_columns)


def bind_variables(body: str, **bindings: str) -> str:
    """Wrap the SQL expression ``body`` in variable bindings that are each evaluated once.

    A binding may reference earlier ones. As columns, the values would either be re-evaluated
    inside every lambda or copied from row to row.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
