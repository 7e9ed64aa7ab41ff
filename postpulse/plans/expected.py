"""Load the reference SQL that defines a query's expected result."""

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS_PATH = Path(__file__).with_name("definitions.sql")


def get_sql_path(query: Callable) -> Path:
    """Return the path to `<query name>.sql` next to the query's module. The file may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def prepend_definitions(statement: str) -> str:
    """Prepend the shared definitions, such as `posts` and `mentions`, to a SQL statement."""
    return f"{_DEFINITIONS_PATH.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"


def load_expected_sql(query: Callable) -> str:
    """Return self-contained DuckDB SQL that computes the expected result from the input tables."""
    return prepend_definitions(get_sql_path(query).read_text("utf-8"))
