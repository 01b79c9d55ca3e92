"""Catalog of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridetime.plans import (
    collection,
    ingestion,
    live,
    positions,
    predictions,
    rides,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (collection, ingestion, positions, zones, rides, predictions, live)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
