"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.queries import (
    analytics,
    coverage,
    devices,
    estimates,
    exports,
    geography,
    history,
    learning,
    live,
    loading,
    maintenance,
    presence,
    snapshots,
    storage,
    upkeep,
)

_QUERY_MODULES = (
    loading,
    exports,
    analytics,
    snapshots,
    upkeep,
    storage,
    history,
    coverage,
    presence,
    devices,
    maintenance,
    geography,
    live,
    estimates,
    learning,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of ``<table>.parquet`` tables."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    return QUERIES[name](spark, data_dir)
