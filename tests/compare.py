"""Order-insensitive row comparisons, with a tolerance for floating-point summation order."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key, shifting floats off rounding boundaries so near-equal sums sort alike."""
    exact_key = ["float" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [
        f"{value + 1e-8 * math.pi:.7f}" for value in row if isinstance(value, float)
    ]


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, loading the Parquet tables it references from `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{(name := path.stem)}\b", query):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def assert_matches_sql(actual: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the DuckDB query result."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    expected = run_sql(query, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(_rows(actual), _rows(expected))
