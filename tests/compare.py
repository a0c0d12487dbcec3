"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillscope.schemas import ENTITY_IDS, SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each of the shop's raw tables."""
    connection = duckdb.connect()
    for dataset in SCHEMAS:
        table = f"shop_{dataset}" if dataset in ENTITY_IDS else dataset
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples. Floats are compared last so rounding errors do not misalign rows."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual, expected = sort_rows(actual), sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as ``sql`` returns in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, _DUCKDB_TYPES[spark_type]) for name, spark_type in result.dtypes
        ]
        assert columns == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(result, expected.fetchall())
