"""Helpers for inspecting DataFrames and comparing them with DuckDB results on the same snapshot."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from io import StringIO
from itertools import zip_longest
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from tests.support.inputs import table

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(snapshot: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(snapshot).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by value with nulls first."""

    def sort_key(value) -> tuple:
        return (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame's rows, sorted with nulls first."""
    return sort_rows(df.collect())


def collect_values(df: DataFrame) -> list:
    """Collect a small DataFrame's first column, sorted with nulls first."""
    return [row[0] for row in collect_rows(df)]


def evaluate_on_texts(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each string and return a mapping from input to result."""
    df = table(spark, "text string", *[(text,) for text in texts])
    return dict(df.select("text", column_fn(df["text"])).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_match(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right


def query_duckdb(sql: str, snapshot: str | Path) -> list[tuple]:
    """Run a DuckDB query against a snapshot and return its rows."""
    with connect_duckdb(snapshot) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, snapshot: str | Path) -> None:
    """Assert that column names, types and rows (including duplicates) match the DuckDB query result.

    Row order is ignored, and doubles are compared with a tolerance for rounding error.
    """
    with connect_duckdb(snapshot) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        expected.create("expected")
        connection.register("actual", df.toArrow())
        extra_rows = sort_rows(
            connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
        )
        missing_rows = sort_rows(
            connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
        )
    for actual_row, expected_row in zip_longest(extra_rows, missing_rows):
        assert (
            actual_row
            and expected_row
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} instead of {expected_row}"
