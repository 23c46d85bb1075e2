"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gearhum.sources.inputs import INPUT_SCHEMAS

Result = DataFrame | pa.Table | Iterable[tuple]


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: Result) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    rows = [tuple(_normalize_value(value) for value in row) for row in result]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: Result, expected: Result, tolerance: float = 1e-9) -> None:
    """Assert that the rows match as multisets. NaN equals NaN; floats match within ``tolerance``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(*pair, tolerance) for pair in pairs
        ), f"{actual_row} is not {expected_row}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, column types and rows match."""
    table = actual.toArrow()
    assert _get_column_types(table) == _get_column_types(
        expected
    ), f"{_get_column_types(table)} is not {_get_column_types(expected)}"
    assert_same_rows(table, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (2, value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
