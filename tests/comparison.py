"""Assertions that compare a DataFrame with the result of a DuckDB query over the same tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from flowtally.schemas import ARCHIVED_TABLE_SCHEMAS

# Spark-to-DuckDB type names for report columns, listed only where they differ.
_DUCKDB_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each archived table."""
    conn = duckdb.connect()
    for name in ARCHIVED_TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return conn


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        assert [
            (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in actual.dtypes
        ] == [
            (name, str(dtype).lower())
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(actual, expected.fetchall())


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match in any order. Doubles get a tolerance, as summation order varies."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (i, value) for i, value in enumerate(row) if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
