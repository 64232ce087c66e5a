"""Helpers for comparing a job's result with a DuckDB query over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinrisk.sources.tables import SCHEMAS, table_path


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(folder, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` over the tables in ``folder`` and return an Arrow table."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``result`` matches the output of ``sql``. See :func:`assert_same_table`."""
    assert_same_table(result.toArrow(), run_sql(folder, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats must agree to nine digits."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    ), f"{actual.schema} differs from {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in expected.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), _first_difference(
                actual, expected, name
            )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = [
        f'"{field.name}"'
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    float_keys = [
        f'"{field.name}"::FLOAT'
        for field in table.schema
        if pa.types.is_floating(field.type)
    ]
    with duckdb.connect() as connection:
        return (
            connection.from_arrow(table)
            .order(", ".join(exact_keys + float_keys))
            .to_arrow_table()
        )


def _first_difference(actual: pa.Table, expected: pa.Table, column: str) -> str:
    pairs = enumerate(zip(actual[column], expected[column]))
    row_index = next(
        i
        for i, (actual_value, expected_value) in pairs
        if actual_value != expected_value
    )
    return f"{actual.slice(row_index, 1).to_pylist()} differs from {expected.slice(row_index, 1).to_pylist()}"
