"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from termsieve.sources.tables import SCHEMAS, get_table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return _sort_rows(zip(*columns, strict=True))


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing doubles to about nine digits."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column, Spark type name) pairs and its rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = get_table_path(data_dir, table_name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.read_parquet(files).create_view(table_name)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows_equal(df, expected_rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
