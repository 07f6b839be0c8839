"""Reference definitions of each exact job's output, written as DuckDB SQL over the raw tables.

The definitions are in the ``sql`` directories next to the jobs. They are written for clarity, not for scale, and the
tests compare every job with its definition. A definition can reference another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single SQL statement."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prepend the definitions that the query references, directly or transitively, as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql, re.IGNORECASE):
            if name in _find_sql_files() and name not in dependencies:
                body = _find_sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"
