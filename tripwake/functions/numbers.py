"""Strict parsing of numeric strings; invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tripwake.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above every number."""
    return F.abs(number) < float("inf")


def finite_or_null(number: ColumnOrName) -> Column:
    """Return the number if it is finite, otherwise null."""
    return when(is_finite(number), as_column(number))


def integer_text(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a bigint, ignoring surrounding whitespace."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def decimal_text(text: ColumnOrName) -> Column:
    """Parse a decimal string, with an optional fraction and exponent, as a finite double."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def zero_if_null(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))
