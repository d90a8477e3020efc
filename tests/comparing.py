"""Helpers for comparing results against expected rows and DuckDB queries."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO

import duckdb
from pyspark.sql import DataFrame, Row

from coinshoal.sources.schemas import TABLES


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(row: tuple) -> tuple:
    exact_fields = tuple(
        repr(value) for value in row if not isinstance(value, (float, tuple))
    )
    return exact_fields, tuple(value for value in row if isinstance(value, float))


def rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect all rows as tuples, sorted in an order that is robust to floating-point rounding."""
    return sorted(
        map(plain, result.collect() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_rows(result: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    got, wanted = rows(result), rows(expected)
    for got_row, wanted_row in zip(got, wanted):
        assert _is_close(got_row, wanted_row), f"got {got_row}, expected {wanted_row}"
    assert len(got) == len(wanted), f"got {len(got)} rows, expected {len(wanted)}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        result = connection.execute(sql).fetchall()
        return [column[0] for column in connection.description], result


def assert_matches_sql(result: list[Row], data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert_rows(result, expected)
    assert (
        not result or list(result[0].asDict()) == columns
    ), f"expected the columns {columns}"


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
