"""Helpers for running DuckDB reference queries and comparing results regardless of row order."""

from __future__ import annotations

import math
from dataclasses import asdict

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom import Locations, statements


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table, path in asdict(Locations.of(data_dir)).items():
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
    return connection


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query in DuckDB and return the result as an Arrow table."""
    return (
        connect(data_dir).sql(statements.build_statement(query_name)).to_arrow_table()
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(map(_values_equal, a.values(), b.values()))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates, in any row order. Floats are compared with a tolerance."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert (
        tables[0].column_names == tables[1].column_names
    ), f"{tables[0].column_names} != {tables[1].column_names}"
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
