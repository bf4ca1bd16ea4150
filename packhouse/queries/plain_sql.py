"""Reference implementations of the queries in plain DuckDB SQL, used to verify their results.

``sql/<name>.sql`` references the input tables by name. A ``-- uses: a, b`` line declares
dependencies on other SQL files, whose results it can then query as well.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def statement(name: str) -> str:
    """Return the named statement with its dependencies inlined."""
    return expand_sql_dependencies(_read_sql(name))


def expand_sql_dependencies(sql: str) -> str:
    """Wrap ``sql`` in a ``WITH`` clause that defines each transitive dependency as a CTE."""
    ctes = [
        f"{name} AS (\n{_read_sql(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name.strip() for line in _USES_PATTERN.findall(sql) for name in line.split(",")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_sql(name)), name)
    ]
