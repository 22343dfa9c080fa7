"""Reference DuckDB SQL definitions of the named queries, used by the tests to check query results.

Each `sql/<name>.sql` contains one statement over the input tables. A `-- uses: a, b` line declares
dependencies on other definitions, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Approximate queries and trained models have none."""
    return name in _SQL_FILES


def _collect_dependencies(statement: str, resolved: dict[str, str]) -> dict[str, str]:
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            if name not in resolved:
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(dependency_sql, resolved)[name] = dependency_sql
    return resolved


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement for the named query, with its dependencies prepended as CTEs."""
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _collect_dependencies(statement, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
