"""Discover the named queries and their equivalent SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jamcast.plans import (
    features,
    feed,
    forecasts,
    models,
    network,
    series,
    storage,
    streams,
    training,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    feed,
    windows,
    series,
    storage,
    features,
    training,
    models,
    forecasts,
    network,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB statement equivalent to ``query``, or ``None`` if none is defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
