"""DuckDB reference SQL that reimplements each query with naive row-wise and pairwise logic.

Each statement is stored next to its query's module, in a file named after the query. It reads the
input tables as views and may use the CTEs in ``shared_rows.sql``. The tests compare every query
against its reference SQL.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("shared_rows.sql")


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs to ``sql`` to form a complete statement."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{sql}\n)"


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
