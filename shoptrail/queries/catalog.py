"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import (
    ads,
    categories,
    estimates,
    pages,
    predictions,
    products,
    reports,
    streams,
    tasks,
    upkeep,
    visitors,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    tasks,
    categories,
    pages,
    products,
    visitors,
    upkeep,
    ads,
    streams,
    estimates,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def duckdb_statement(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
