"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's values in the memory of one task. This module instead
builds a histogram of distinct values and uses cumulative counts to find the value at a given rank:

    ranked_values(readings, ["route_id"], "speed").groupBy("route_id").agg(median("speed"))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, try_divide, when

from tripwake.functions.columns import ColumnOrName, as_column, alias_columns
from tripwake.operators.sequences import Sequences, overall, running
from tripwake.storage.scratch import materialize


def ranked_values(
    rows: DataFrame, keys: Sequence[str], value: str, **partial_aggs: Column
) -> DataFrame:
    """Build the histogram used by this module's aggregates: one row per group and distinct value.

    `n` is the value's row count; it is 0 for nulls, which are not ranked. `partial_aggs` are extra
    partial aggregates over the same rows, to be combined when the quantiles are computed.
    """
    histogram = rows.groupBy(*keys, value).agg(
        count(value).alias("n"), *alias_columns(partial_aggs)
    )
    groups = Sequences.of(materialize(histogram, "histogram"), keys, [value])
    return groups.scan(n_up_to=running("sum", "n"), n_in_group=overall("sum", "n")).rows


def _at_rank(value: ColumnOrName, rank: Column) -> Column:
    return F.min(when(col("n_up_to") >= rank, as_column(value)))


def percentile(value: ColumnOrName, fraction: float) -> Column:
    """Return the value at zero-based rank `fraction * (n - 1)`, using linear interpolation.

    To aggregate several groups into one row, set `value` to null outside the target group.
    """
    rank = (col("n_in_group") - 1) * fraction
    low = _at_rank(value, floor(rank) + 1)
    high = _at_rank(value, ceil(rank) + 1)
    weight = F.max(when(as_column(value).isNotNull(), rank % 1))
    return when(low == high, low.cast("double")).otherwise(
        low * (1 - weight) + high * weight
    )


def median(value: ColumnOrName) -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    return percentile(value, 0.5)


def nearest_rank(value: ColumnOrName, percent: int) -> Column:
    """Return the smallest value with at least `percent` percent of the group at or below it."""
    return _at_rank(value, expr(f"(n_in_group * {percent} + 99) div 100"))


def mean(value: str) -> Column:
    """Return the mean of the original rows by weighting each value by its count."""
    return try_divide(F.sum(col(value).cast("double") * col("n")), F.sum("n"))
