"""Reference DuckDB SQL used to test the results of the exact queries.

Each statement is named after its query and stored next to the query's code. A `-- uses: a, b` line
declares the other statements it depends on as views.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_equivalent_sql(name: str) -> str:
    """Load the statement `name` as a self-contained query over the input tables."""
    return prepend_views(_read_statement(name))


def prepend_views(statement: str) -> str:
    """Prepend the views that a statement depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_views(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_views(statement: str) -> dict[str, str]:
    views: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            views |= _resolve_views(_read_statement(name)) | {
                name: _read_statement(name)
            }
    return views


def _read_statement(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")
