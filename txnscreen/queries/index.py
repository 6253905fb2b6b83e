"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnscreen.queries import (
    feed,
    learned_models,
    patterns,
    reports,
    screening,
    stages,
    studies,
    upkeep,
    vectors,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            feed,
            stages,
            screening,
            upkeep,
            vectors,
            reports,
            studies,
            patterns,
            learned_models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
