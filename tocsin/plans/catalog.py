"""Look up the built-in queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PLANS_DIR / "shared"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module."""
    subpackages = [path.parent.name for path in _PLANS_DIR.glob("*/queries.py")]
    modules = [
        importlib.import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    queries = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
    return dict(sorted(queries.items()))


def expand_fragments(sql: str) -> str:
    """Replace each ``${name}`` with the subquery in ``shared/name.sql``."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{_read_sql(_SHARED_SQL_DIR / f'{match[1]}.sql')})",
        sql,
    )


def _read_sql(path: Path) -> str:
    return expand_fragments(path.read_text(encoding="utf-8"))


def sql_statements() -> dict[str, str]:
    """Return the reference SQL for each query that has it, keyed by query name."""
    return {
        path.stem: _read_sql(path)
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
        if path.parent != _SHARED_SQL_DIR
    }
