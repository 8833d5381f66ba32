"""Helpers for adding columns to DataFrames with arbitrary schemas, and small array expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, lit, sequence, struct, when

from crowdpulse.primitives.columns import with_column_once


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in a `row` struct, so new columns cannot overwrite them."""
    return docs.select(struct("*").alias("row"), "text")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add each field as a column, replacing any of the same name."""
    name = unique_column_name(df, "record")
    return flatten_struct(with_column_once(df, name, struct_col), name)


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Flatten a struct column into one column per field, replacing any of the same name."""
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def index_range(count: Column) -> Column:
    """Return the array 0 to `count - 1`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array column."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)
