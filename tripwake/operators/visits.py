"""Deduplicated stop visits: one row for each time a trip serves a stop.

Records may be resent, sometimes with corrections. They are deduplicated on trip, stop and
scheduled time, keeping the last to arrive. Records missing any of these keys are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, max_by, struct

from tripwake.functions.columns import alias_columns
from tripwake.operators.sequences import Sequences, previous

VISIT_ORDER = ("stop_time", "location_id")

# Counts of riders or lift uses above this are sensor faults.
MAX_COUNT = 100
BAND_SECONDS = 3 * 3600


def _visit_records(stop_visits: DataFrame) -> DataFrame:
    """Drop records with null keys and cast times to bigint so their differences cannot overflow."""
    time_columns = ("stop_time", "arrive_time", "leave_time")
    has_all_keys = (
        "trip_id IS NOT NULL AND location_id IS NOT NULL AND stop_time IS NOT NULL"
    )
    return stop_visits.where(has_all_keys).withColumns(
        {c: col(c).cast("bigint") for c in time_columns}
    )


def _latest_value_aggs(columns: tuple[str, ...]) -> dict[str, Column]:
    return {
        "visit_id": F.max("visit_id"),
        **{name: max_by(name, "visit_id") for name in columns},
    }


def visits(stop_visits: DataFrame, *columns: str) -> DataFrame:
    """Return `visit_id`, `trip_id`, `stop_time`, `location_id` and `columns` for each visit."""
    return (
        _visit_records(stop_visits)
        .groupBy("trip_id", *VISIT_ORDER)
        .agg(*alias_columns(_latest_value_aggs(columns)))
    )


def trip_visits(stop_visits: DataFrame, *columns: str) -> Sequences:
    """Return deduplicated visits as one sequence per trip, ordered by scheduled time, then stop."""
    return Sequences.of_distinct(
        _visit_records(stop_visits),
        ["trip_id"],
        VISIT_ORDER,
        **_latest_value_aggs(columns),
    )


def consecutive_visits(stop_visits: DataFrame, *columns: str) -> DataFrame:
    """Pair each visit with the previous one in the `before` struct, omitting each trip's first."""
    with_previous = trip_visits(stop_visits, *columns).scan(
        before=previous(*VISIT_ORDER, *columns)
    )
    return with_previous.rows.where("before IS NOT NULL")


def first_and_last_visits(stop_visits: DataFrame, *columns: str) -> DataFrame:
    """Return one row per trip with `n_visits` and its `first` and `last` visits as structs."""
    visit = struct(*VISIT_ORDER, *columns)
    return (
        visits(stop_visits, *columns)
        .groupBy("trip_id")
        .agg(
            count("*").alias("n_visits"),
            F.min(visit).alias("first"),
            F.max(visit).alias("last"),
        )
    )


def plausible_count(column: str) -> Column:
    """Return a count of riders or lift uses, replacing null or out-of-range values with 0."""
    return expr(f"bigint(if({column} BETWEEN 0 AND {MAX_COUNT}, {column}, 0))")


def time_band(time_of_day: str, band_seconds: int = BAND_SECONDS) -> Column:
    """Return the time band index within the service day, without wrapping at midnight."""
    return floor(col(time_of_day) / band_seconds).cast("int")
