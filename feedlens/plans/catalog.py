"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans import (
    estimates,
    importing,
    indexing,
    learning,
    network,
    reports,
    searching,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    searching,
    importing,
    reports,
    indexing,
    streams,
    network,
    learning,
    estimates,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Find the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
