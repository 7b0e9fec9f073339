"""Discovery of predefined queries and their equivalent SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from wardlake import plans

Query = Callable[..., DataFrame]

_PLANS_DIR = Path(__file__).parent


def all_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    subpackages = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{package}.queries")
        for package in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if it has no SQL file.

    The SQL reads the raw tables and matches the query's result with default arguments.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.exists():
        return None
    return f"{_expand_sql_template(_PLANS_DIR / 'current_rows.sql')}SELECT * FROM (\n{_expand_sql_template(sql_path)})"


def _expand_sql_template(path: Path) -> str:
    """Read a SQL file, recursively replacing each ``${name}`` with the contents of ``name.sql``."""

    def resolve_include(match: re.Match) -> str:
        filename = f"{match[1]}.sql"
        (include_path,) = {
            *path.parent.glob(filename),
            *_PLANS_DIR.glob(f"*/{filename}"),
        }
        return f"\n{_expand_sql_template(include_path)}"

    return re.sub(r"\$\{(\w+)\}", resolve_include, path.read_text("utf-8"))
