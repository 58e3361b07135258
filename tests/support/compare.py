"""Helpers to compare Spark results with expected rows, ignoring row order and rounding error."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorloom.schemas import INPUT_TABLES
from sensorloom.sinks.table_set import TableSet
from sensorloom.sources.tables import table_path


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def collect_tables(tables: TableSet) -> dict[str, list[tuple]]:
    """Collect the rows of each existing table in the set, keyed by table name."""
    return {
        name: rows_of(tables.read(name))
        for name in tables.tables
        if tables.exists(name)
    }


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = table_path(data_dir, name)
            path_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(path_glob).create_view(name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as sorted tuples."""
    return _sort_rows(_to_tuples(run_sql(query, data_dir)))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame is non-empty and matches the query's columns, types and rows."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    assert actual.num_rows > 0


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, within a float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        floats = [value for value in row if isinstance(value, float)]
        return exact_key, [
            (True, 0) if math.isnan(value) else (False, value) for value in floats
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-8)
    return got == wanted
