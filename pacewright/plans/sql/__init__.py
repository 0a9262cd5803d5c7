"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify job output.

The queries favor readability over performance: controllers and models advance recursively, one
step at a time. A file can declare dependencies on other files in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
