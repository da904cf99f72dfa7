"""Catalog of the named queries that run on a data directory, and the reference SQL that defines their results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "transforms", "quality", "analytics", "models", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        module = import_module(f"tillhouse.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL over an export's tables, or None for ML-based and approximate queries.

    Reference SQL favors clear correctness over performance. The tests validate each query against its reference.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
