"""Helpers for comparing rows regardless of order, with a tolerance on floating-point columns."""

import math

import duckdb
from pyspark.sql import DataFrame

from pacewright.plans import sql
from pacewright.sources.tables import SCHEMAS, resolve_table_path


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the tables in a data directory."""
    config = {"memory_limit": "4GB", "temp_directory": ""}
    with duckdb.connect(config=config) as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{resolve_table_path(data_dir, name)}'"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL statement in DuckDB and return its rows."""
    return run_duckdb(data_dir, sql.build_statement(name))


def assert_same_rows(
    actual: list[dict], expected: list[dict], rel: float = 1e-8, absolute: float = 1e-9
) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected, strict=False):
        assert got.keys() == want.keys()
        mismatched = [
            name for name in want if not _is_close(got[name], want[name], rel, absolute)
        ]
        assert not mismatched, f"{mismatched} differ:\n got {got}\nwant {want}"
    assert len(actual) == len(expected)


def _is_close(got, want, rel: float, absolute: float) -> bool:
    if isinstance(got, list) and isinstance(want, list):
        pairs = zip(got, want, strict=True)
        return len(got) == len(want) and all(
            _is_close(a, b, rel, absolute) for a, b in pairs
        )
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=rel, abs_tol=absolute)
    return got == want


def _sort_key(row: dict) -> tuple:
    """Sort by exact columns first, so rounding differences cannot reorder rows with distinct keys."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        round(value, 6) for value in values if isinstance(value, float)
    ]
