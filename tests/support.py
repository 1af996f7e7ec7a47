"""Helpers for comparing results against DuckDB and building small test inputs."""

import math
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitelens.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2025, 1, 31, 12, tzinfo=timezone.utc)


def data_dir(scale_factor: str) -> str:
    """Return the path to the shared test tables for a scale factor such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data folder."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _plain(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return tuple(map(_plain, value)) if isinstance(value, list) else value


def _row_sort_key(row: tuple) -> list:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return [(value is not None, value) for value in non_float_values]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, converting timestamps to UTC and lists to tuples."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [map(_plain, column.to_pylist()) for column in arrow_table.columns]
    return sorted(zip(*columns), key=_row_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return (
            left == right
            or len(left) == len(right)
            and all(map(_values_equal, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that the result's columns and rows match the output of ``sql`` on the folder's tables."""
    expected = run_sql(sql, folder)
    assert result.schema.names == expected.schema.names
    assert_same_rows(rows(result), rows(expected))


def table(spark: SparkSession, table_name: str, data: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts using the schema of the named input table."""
    return spark.createDataFrame(data, SCHEMAS[table_name])


def make_request(
    request_id: int, seconds: float = 0, delay: float = 0, **columns
) -> dict:
    """Build a log row for a request made ``seconds`` after ``BASE_TIMESTAMP`` and logged ``delay`` seconds later."""
    ts = BASE_TIMESTAMP + timedelta(seconds=seconds)
    defaults = {"method": "GET", "path": "/webdir/2.html", "client_ip": "10.0.0.1"}
    timestamps = {"ts": ts, "logged_at": ts + timedelta(seconds=delay)}
    return {"request_id": request_id, **defaults, **timestamps, **columns}


def make_linked_pages(links: dict[str, list[str]]) -> list[tuple[str, str]]:
    """Build ``(name, html)`` rows from a mapping of page names to link targets."""
    return [
        (name, "\n".join(f'<a href="{target}">more</a>' for target in targets))
        for name, targets in links.items()
    ]
