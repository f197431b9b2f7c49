"""Helpers for comparing results, ignoring row order and allowing floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting structs to dicts."""
    return [tuple(row.asDict(recursive=True).values()) for row in df.collect()]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = conn.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the SQL statement's result."""
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(df, expected_rows)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(other) and all(
            map(_values_equal, row, other)
        ), f"{row} instead of {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    rounded_float_key = [
        float(f"{value:.6g}") if isinstance(value, float) else -math.inf
        for value in row
    ]
    return non_float_key, rounded_float_key


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, int | float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-7)
    return value == other
