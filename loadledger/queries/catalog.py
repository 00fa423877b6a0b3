"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadledger.queries import (
    anomalies,
    billing,
    consumption,
    demand,
    feeds,
    health,
    models,
    register,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feeds,
    store,
    consumption,
    anomalies,
    billing,
    demand,
    health,
    register,
    streams,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
