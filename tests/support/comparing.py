"""Helpers for comparing a query's results with those of its SQL specification."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from casemart.sources.inputs import TABLE_SCHEMAS
from casemart.specifications import Specification


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(table)
    return connection


def assert_matches_specification(
    actual: pa.Table, spec: Specification, data_dir: str
) -> None:
    """Assert that column names, types and rows (including duplicates) match the SQL result."""
    expected = connect_duckdb(data_dir).sql(spec.sql).to_arrow_table()
    actual = actual.drop_columns(list(spec.open_columns))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (1,) if value != value else (2, value)
        for value in row
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-13, abs_tol=1e-8)
    return one == other
