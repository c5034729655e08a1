"""Predefined queries over an archive. Each takes a SparkSession and the archive folder.

Queries that run a job write its tables to a new scratch folder and return the result. To keep the
tables, run the job from ``plans`` or ``streaming``. Queries expressible in plain SQL have an
equivalent DuckDB statement named ``<QUERY>_SQL`` in the same module, and the tests verify that
the results match.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "feeds",
    "messages",
    "tables",
    "report",
    "quality",
    "market",
    "live",
    "learning",
)


def catalog() -> dict[str, Query]:
    """Return all queries keyed by name."""
    modules = (import_module(f"{__name__}.{name}") for name in MODULES)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB statement for a query, or None if it is not defined."""
    return getattr(
        import_module(query.__module__), f"{query.__name__.upper()}_SQL", None
    )
