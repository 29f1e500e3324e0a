"""Reference SQL definitions of the query results.

A package's `sql` folder holds one DuckDB statement per result, written against the input tables
and not optimized for scale. They document the semantics, and the tests compare each Spark query
with its definition. A `-- uses: a, b` line declares the definitions that a statement depends on.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    lines = _load_statements()[name].splitlines()
    direct_deps = ",".join(
        line.removeprefix(_USES_PREFIX)
        for line in lines
        if line.startswith(_USES_PREFIX)
    )
    transitive_deps = [
        dep
        for direct_dep in direct_deps.replace(",", " ").split()
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*transitive_deps, name]))


def is_defined(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _load_statements()


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes `name` from the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
