"""Reference SQL statements for validating query results with DuckDB.

Each ``NAME.sql`` is stored next to the code it describes. It reads feeds by table name and may
depend on other statements, declared on its first line as ``-- uses: a, b``.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def get_statement(name: str) -> str:
    """Return the statement ``name`` with its dependencies included."""
    return with_dependencies(_load_sql_files()[name])


def with_dependencies(sql: str) -> str:
    """Prefix ``sql`` with its dependencies as common table expressions."""
    names = dict.fromkeys(_resolve_dependencies(sql))
    if not names:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{_load_sql_files()[name]})" for name in names)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def list_statement_names() -> list[str]:
    """List all statements in the package."""
    return sorted(_load_sql_files())


def _resolve_dependencies(sql: str) -> list[str]:
    first_line = sql.partition("\n")[0]
    if not first_line.startswith(_DEPENDENCY_PREFIX):
        return []
    direct_deps = [
        name.strip() for name in first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
    ]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
