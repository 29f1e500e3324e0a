"""Helpers for comparing Spark results with expected rows."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from macrofund.definitions import build_definition_sql
from macrofund.schemas import INPUT_SCHEMAS


def run_reference_sql(folder: str, name: str) -> pa.Table:
    """Run the reference SQL for `name` in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(build_definition_sql(name)))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order. Only doubles are compared with a tolerance."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_reference_sql(result: DataFrame, folder: str, name: str) -> None:
    actual = result.toArrow()
    expected = run_reference_sql(folder, name)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, to_tuples(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    return tuple((0,) if value is None else (1, value) for value in row)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
