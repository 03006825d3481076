"""Test helpers for DataFrame assertions, Spark config overrides and fault injection."""

import math
import re
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from hrefinery.schemas import TABLE_SCHEMAS


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


class Interrupted(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def interrupted(owner, name: str, after_calls: int = 0):
    """Patch ``owner.name`` to raise after ``after_calls`` calls, and assert that this interrupts the enclosed job."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_raise(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise Interrupted("interrupted by the test")
        return original(*args, **kwargs)

    with patch.object(owner, name, call_or_raise), pytest.raises(
        Exception, match="interrupted by the test"
    ):
        yield


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timezone-naive UTC timestamps."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = (
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is None, f"{value:.6f}" if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: DataFrame | pa.Table, expected) -> None:
    actual_rows = to_sorted_rows(actual)
    expected_rows = (
        to_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(sql, tables_dir)
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert_same_rows(actual_table, expected_table)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.sub(", tz=(Etc/)?UTC", "", str(field.type)))
        for field in table.schema
    ]


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right
