"""Catalog of the named queries in `crowdpulse.plans`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from crowdpulse import plans


class Query(NamedTuple):
    """A query function, its description and the equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return all public functions in `plans` with signature `(spark, data_dir)`, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_public = func.__module__ == module.__name__ and not name.startswith("_")
            if is_public and list(inspect.signature(func).parameters) == [
                "spark",
                "data_dir",
            ]:
                purpose = inspect.getdoc(func).splitlines()[0]
                queries[name] = Query(
                    func, purpose, getattr(module, f"{name.upper()}_SQL", None)
                )
    return dict(sorted(queries.items()))
