"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import (
    copies,
    daily,
    dimension,
    feeds,
    history,
    insights,
    prices,
    quality,
    snapshots,
    staging,
    steps,
    streams,
)

_QUERY_MODULES = (
    daily,
    feeds,
    staging,
    dimension,
    snapshots,
    quality,
    history,
    prices,
    copies,
    streams,
    insights,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
