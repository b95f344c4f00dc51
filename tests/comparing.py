"""Helpers for comparing a job's output with its reference SQL query."""

import json
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from isotherm.statements import with_valid_record_ctes, get_result_sql

TABLES = ("stations", "station_feed", "reading_records", "alert_records")


def run_duckdb_sql(source: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the raw tables in the ``source`` directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(source) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def query_valid_records(source: str, sql: str) -> list[tuple]:
    """Query the valid ``readings``, ``alerts``, ``feed`` or ``pairs`` and return the rows."""
    return [
        tuple(row.values())
        for row in run_duckdb_sql(source, with_valid_record_ctes(sql)).to_pylist()
    ]


def assert_matches_sql(result_df: DataFrame, job: Callable, source: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as the reference SQL for ``job``."""
    assert_same_table(result_df.toArrow(), run_duckdb_sql(source, get_result_sql(job)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    assert_same_rows(_table_to_rows(actual), _table_to_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance as summation order varies."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert got == wanted or _close(got, wanted), f"{got} instead of {wanted}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "clock time"
    return str(data_type).removeprefix("large_")


def _table_to_rows(table: pa.Table) -> list[tuple]:
    columns = []
    for name, column in zip(table.column_names, table.columns, strict=True):
        is_timestamp = pa.types.is_timestamp(column.type)
        values = (column.cast("int64") if is_timestamp else column).to_pylist()
        if name == "record_value" and "reason" not in table.column_names:
            values = [_parse_json_members(text) for text in values]
        columns.append(values)
    return list(zip(*columns, strict=True))


def _parse_json_members(text: str) -> tuple:
    """Parse a JSON object into ordered key-value pairs.

    ``averageTemp`` is read as a float for approximate comparison, since its last digits vary.
    """
    members = json.loads(text).items()
    return tuple(
        (name, float(v) if name == "averageTemp" else repr(v)) for name, v in members
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple | None)
    ]
    return (
        exact_values,
        [f"{value:.6g}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
