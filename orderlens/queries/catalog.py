"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "warehouse",
    "quality",
    "funnel",
    "retention",
    "leads",
    "sentiment",
    "complaints",
    "segments",
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name and ordered by area."""
    modules = [import_module(f"{__package__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def duckdb_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL, or None if the query fits a model or is approximate."""
    return getattr(
        import_module(f"{query.__module__}_sql"), f"{query.__name__.upper()}_SQL", None
    )
