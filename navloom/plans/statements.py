"""Reference SQL for the named queries, used by the tests to verify query results.

The statements run in DuckDB over the raw tables and are written for clarity rather than scale. A
file can declare dependencies on other statements in a ``-- uses:`` line.
"""

from __future__ import annotations

import functools
from importlib import resources

USES_DIRECTIVE = "-- uses:"


@functools.cache
def _load_statements() -> dict[str, str]:
    subdirs = [
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    }


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _load_statements()


def statement(name: str) -> str:
    """Return the named query's reference SQL with its dependencies inlined."""
    return with_dependencies(_load_statements()[name])


def with_dependencies(sql: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    dependencies = []
    for line in sql.splitlines():
        if line.startswith(USES_DIRECTIVE):
            for name in line.removeprefix(USES_DIRECTIVE).replace(",", " ").split():
                dependencies += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(dependencies))
