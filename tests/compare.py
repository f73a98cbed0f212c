"""Helpers for comparing Spark and DuckDB results by column names, types and rows."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillmart.schemas import TableSpec


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(query))


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts. Timestamps keep their time zone, so the system zone has no effect."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return sort_rows(tuple(row.values()) for row in records(data))


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall clock"
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return str(data_type)


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    """Convert lists to strings and timestamps to integers, then sort by the non-float columns."""

    def normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_list(column.type):
            return pc.binary_join(column, "\x1f")
        return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column

    table = pa.table(
        [normalize_column(column) for column in table.columns], table.column_names
    )
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _null_safe_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(left.type):
        return np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    both_null = pc.and_(left.is_null(), right.is_null())
    return pc.coalesce(pc.equal(left, right), both_null).to_numpy()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema}, expected {expected_schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual, expected = _normalize_and_sort(actual), _normalize_and_sort(expected)
    row_matches = np.all(
        list(map(_null_safe_equal, actual.columns, expected.columns)), axis=0
    )
    first_mismatch = np.flatnonzero(~row_matches)[:1]
    assert records(actual.take(first_mismatch)) == records(
        expected.take(first_mismatch)
    ), f"row {records(actual.take(first_mismatch))}, expected {records(expected.take(first_mismatch))}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, query))


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values in ascending order, nulls first."""
    return [value for (value,) in to_sorted_tuples(df.select(name))]


def read_stored_rows(data_dir: str, spec: TableSpec, row_type: type) -> list[tuple]:
    """Read an input table with DuckDB, independently of Spark."""
    return [row_type(**row) for row in records(run_sql(data_dir, f"FROM {spec.name}"))]
