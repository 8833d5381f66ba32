"""Helpers that prevent repeated evaluation of expensive column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, transform


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once even inside a higher-order array function."""
    return transform(array(expr), func)[0]


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `expr` only once per row.

    Predicate pushdown inlines a projected expression into the filter, so a payload would be
    parsed again for every condition on it. Wrapping the expression in a generator blocks the
    pushdown.
    """
    return df.withColumn(name, explode_outer(array(expr)))
