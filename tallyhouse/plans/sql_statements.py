"""DuckDB reference queries that the tests use to verify job results.

A query can reference other queries by name, just as it references archive tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_statement(name: str) -> str:
    """Return the named query as self-contained SQL, with its dependencies included as CTEs."""
    sql_by_name: dict[str, str] = {}

    def resolve_dependencies(query_name: str) -> None:
        sql = _files()[query_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _files() and dependency not in sql_by_name:
                resolve_dependencies(dependency)
        sql_by_name[query_name] = sql

    resolve_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
