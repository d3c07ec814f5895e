"""Reference SQL statements for the built-in queries, used to validate the Spark jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_statement_path(query: Callable) -> Path:
    """Return the path of a query's reference SQL: `sql/<query name>.sql` next to its module."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def read_statement(query: Callable) -> str:
    """Read the DuckDB SQL over the input tables that matches `query` with its default arguments."""
    return get_statement_path(query).read_text(encoding="utf-8")
