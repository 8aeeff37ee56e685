"""Helpers for comparing a Spark result with an expected table, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barcast.crosscheck import with_cleaned_input_ctes
from barcast.schemas import INPUT_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view on each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_query(connection: duckdb.DuckDBPyConnection, query: str) -> pa.Table:
    """Run a SQL query that may reference the cleaned-input CTEs."""
    return pa.table(connection.sql(with_cleaned_input_ctes(query)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, with a float tolerance for summation order."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        lengths = [
            pc.list_value_length(array).cast("int64") for array in (actual, expected)
        ]
        assert lengths[0].equals(lengths[1]), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_timestamp(actual.type):
        assert actual.equals(expected.cast(actual.type)), f"values differ in {name}"
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, f"types differ in {name}"
        values = [array.drop_null().to_numpy() for array in (actual, expected)]
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-12, equal_nan=False, err_msg=name
        )
    else:
        assert actual.equals(expected), f"values or types differ in {name}"
