"""Assertion helpers that compare results as multisets of rows, ignoring order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bindery.schemas import FEED_SCHEMAS

_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def rows(result: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    collected = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, collected), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, including duplicates.

    Doubles are compared with a tolerance because summation order can vary.
    """
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"{actual_row} is not {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the same tables."""
    with open_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        types = [str(data_type).lower() for data_type in expected.types]
        expected_dtypes = [
            (n, _DUCKDB_TYPES.get(t, t)) for n, t in zip(expected.columns, types)
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"{result.dtypes} are not {expected_dtypes}"
        assert_rows_equal(result, expected.fetchall())


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each feed in ``data_dir``."""
    conn = duckdb.connect()
    for name in FEED_SCHEMAS:
        table_path = Path(data_dir) / f"{name}.parquet"
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return conn


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )
