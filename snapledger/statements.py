"""Reference SQL queries, in DuckDB's dialect, that define each job's expected output for tests.

Each statement is a ``.sql`` file next to its job. A ``-- uses: other, another AS alias`` line makes
other statements available to it as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> set[str]:
    """Return the names that `load_statement` accepts."""
    return set(_SQL_PATHS)


def _read_sql(name: str) -> str:
    return _SQL_PATHS[name].read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies = {}
    for line in _USES_PATTERN.findall(query):
        for item in line.split(", "):
            name, _, alias = item.partition(" AS ")
            dependencies |= _resolve_dependencies(_read_sql(name)) | {
                alias or name: _read_sql(name)
            }
    return dependencies


def load_statement(name: str) -> str:
    """Return a self-contained query over the ledger's tables, with its dependencies inlined as CTEs."""
    query = _read_sql(name)
    ctes = _resolve_dependencies(query) | {"result": query}
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + "\nSELECT * FROM result"
    )
