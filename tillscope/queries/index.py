"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs import Reports
from tillscope.queries import (
    baskets,
    customers,
    jobs,
    landing,
    lookups,
    models,
    products,
    quality,
    sales,
    storage,
    streams,
    traffic,
    visits,
)
from tillscope.sources.parquet import write_parquet

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sales,
    customers,
    products,
    baskets,
    visits,
    traffic,
    lookups,
    quality,
    landing,
    storage,
    jobs,
    streams,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


def run(spark: SparkSession, name: str, data_dir: str, output: str = "") -> Reports:
    """Run a built-in query on raw Parquet tables, optionally writing the result to a new ``output`` directory."""
    if name not in QUERIES:
        raise ValueError(f"Unknown query {name!r}; the command 'list' shows them all.")
    result = QUERIES[name](spark, data_dir)
    return {name: write_parquet(result, output) if output else result}
