"""Helpers for comparing Spark results against DuckDB and pure Python reference results."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from crowdpulse.sources.tables import SCHEMAS, get_table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(get_table_path(data_dir, table)).create_view(table)
    return connection


def _strip_timezones(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(column.to_pylist() for column in _strip_timezones(table).columns),
            strict=True,
        )
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples with naive UTC timestamps, regardless of local time zone."""
    return _to_tuples(df.toArrow())


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against `data_dir` and return tuples with naive UTC timestamps."""
    return _to_tuples(connect(data_dir).sql(sql).to_arrow_table())


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute `df` and sum its shuffle row counts, each accurate to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    type_ids = [
        [field.type.id for field in _strip_timezones(table).schema]
        for table in (actual, expected)
    ]
    assert type_ids[0] == type_ids[1], f"{actual.schema} is not {expected.schema}"
    assert_rows(_to_tuples(actual), _to_tuples(expected))
