"""DuckDB SQL reference implementations of the jobs, used by the tests to verify results.

Each file is named after the result it computes. It references input tables by name and other SQL
files as if they were views. The queries favour readability and correctness over performance.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(query: str) -> list[str]:
    """Return the names of the SQL files a query transitively depends on, in topological order."""
    sql_names = names()
    direct_deps = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", query) if name in sql_names
    ]
    chains = (
        (*resolve_dependencies(read_sql_file(name)), name)
        for name in dict.fromkeys(direct_deps)
    )
    return list(dict.fromkeys(name for chain in chains for name in chain))


def statement(name: str) -> str:
    """Build a self-contained query from a SQL file by inlining its dependencies as CTEs."""
    query = f"SELECT * FROM {name}"
    ctes = ",\n".join(
        f"{view} AS MATERIALIZED (\n{read_sql_file(view)})"
        for view in resolve_dependencies(query)
    )
    return f"WITH {ctes}\n{query}"
