"""Helpers for building column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal, keeping its values out of generated code to avoid recompilation."""
    return from_json(lit(json.dumps(value)), schema)


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Return the columns of a mapping, each aliased to its key."""
    return [column.alias(name) for name, column in columns.items()]


def first_match(cases: dict[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition; a null condition does not match."""
    (label, condition), *remaining_cases = cases.items()
    result = when(condition, label)
    for label, condition in remaining_cases:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression for use in `select` so that downstream filters do not recompute it.

    Predicate pushdown inlines an expression into each filter, but stops at a generator.
    """
    return explode(array(value))
