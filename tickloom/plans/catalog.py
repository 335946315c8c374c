"""Look up predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import lake, latency, messages, models, prices, streams, windows

Query = Callable[[SparkSession, str], DataFrame]
_QUERY_MODULES = (windows, messages, streams, latency, lake, prices, models)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_for(query: Query) -> str | None:
    """Return the query's equivalent DuckDB statement, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
