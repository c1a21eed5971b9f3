"""Reference queries in plain DuckDB SQL, used to validate the Spark results.

The statements expect each table in a data directory as a view of the same name. A `{{name}}` line
expands to the common table expressions in `sql/shared/name.sql`. The statements in `sql/partial`
cover only some columns of a result.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("marketpanel.queries") / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a complete SQL reference implementation."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_query_sql(query_name: str) -> str:
    """Return a query's SQL with its shared CTE placeholders expanded."""

    def read_shared_ctes(match: re.Match[str]) -> str:
        return (
            (_SQL_DIR / "shared" / f"{match[1]}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )

    return re.sub(
        r"\{\{(\w+)\}\}",
        read_shared_ctes,
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8"),
    )
