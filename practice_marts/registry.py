"""Finding the ready-made queries, and the SQL that states their results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Takes a session and a data folder.
Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "analytics",
    "ingest",
    "learning",
    "matching",
    "models",
    "monitoring",
    "plans",
    "quality",
    "sources",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of the ``queries`` modules that work on practice sessions, by name."""
    modules = (
        import_module(f"{__package__}.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """The DuckDB statement kept beside ``query``; None if SQL can't state its result."""
    file = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return file.read_text(encoding="utf-8") if file.exists() else None
