"""Reference DuckDB SQL defining the expected results of the queries expressible in SQL."""

from collections.abc import Callable
from importlib import resources


def read_corpus_sql(query: Callable) -> str | None:
    """Return the contents of this package's ``<query>.sql``, or None if it doesn't exist."""
    sql_file = resources.files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
