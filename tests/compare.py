"""Compare Spark results with expected rows, in any order and with a tolerance for floats."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_rows(result) -> list[dict]:
    """Collect rows from a DataFrame, Arrow table or list, normalizing timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return [{name: _as_utc(value) for name, value in row.items()} for row in rows]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return [tuple(row.values()) for row in sorted(rows, key=_sort_key)]


def assert_same_rows(actual, expected) -> None:
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(collect_rows(expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert list(actual_row) == list(
            expected_row
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, connection, sql: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _as_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _values_match(actual, expected) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if math.isnan(actual) or math.isnan(expected):
        return math.isnan(actual) and math.isnan(expected)
    return math.isclose(
        actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
    )


def _sort_key(row: dict) -> tuple:
    """Sort by non-float values first, so floating-point error can't reorder distinct keys."""
    exact_keys = [
        (0,) if v is None or isinstance(v, float) else (1, v) for v in row.values()
    ]
    float_keys = [
        (0,) if not isinstance(v, float) else (2,) if math.isnan(v) else (1, v)
        for v in row.values()
    ]
    return exact_keys, float_keys
