"""Helpers for comparing a query result with its reference SQL executed in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.sources.schemas import INPUT_TABLES
from shelfwatch.sources.tables import Table
from tests.builders import get_table_path


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_with_duckdb(table: Table, columns: Iterable[str]) -> pa.Table:
    """Read all Parquet files under the table path with DuckDB, including hidden subdirectories."""
    if not any(get_table_path(table).rglob("*.parquet")):
        return pa.table({})
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        relation = connection.read_parquet(
            f"{get_table_path(table)}/**/*.parquet", hive_partitioning=True
        )
        return relation.select(*columns).to_arrow_table()


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as deterministically sorted tuples, with nulls first and floats compared last."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is not None, str(value))
            for value in row
            if not isinstance(value, float)
        ]
        return non_float_key, [
            float(f"{value:.6e}") for value in row if isinstance(value, float)
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Iterable], tolerance: float = 1e-9
) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
        return left == right

    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table, sql: str, input_dir: str | Path) -> None:
    """Assert that column names, types and rows match the result of the reference SQL."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    expected = run_sql(sql, input_dir)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} is not {get_column_types(expected)}"
    assert_rows(actual, collect_sorted_rows(expected))
