"""Reconstruct trips from raw readings: derive timestamps, fill positions and compute speeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tripwake.functions.clock import reading_timestamp, seconds_between
from tripwake.functions.columns import first_match, is_true, with_pushdown_barrier
from tripwake.functions.geo import SERVICE_AREA
from tripwake.functions.numbers import finite_or_null, is_finite
from tripwake.operators.reading_rules import READING_DEDUP_KEYS
from tripwake.operators.sequences import Sequences, last_known, next_known, previous
from tripwake.schemas import ARRIVAL_ORDER_COLUMNS
from tripwake.storage.scratch import materialize

BREADCRUMB_COLUMNS = ("tstamp", "latitude", "longitude", "speed", "trip_id")


def timed_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a valid time, with `tstamp`, `trip_id`, `latitude` and `longitude`."""
    column_renames = {"gps_latitude": "latitude", "gps_longitude": "longitude"}
    return (
        readings.select("*", with_pushdown_barrier(reading_timestamp()).alias("tstamp"))
        .where("tstamp IS NOT NULL")
        .withColumn("trip_id", col("event_no_trip"))
        .withColumnsRenamed(column_renames)
    )


def trip_readings(readings: DataFrame) -> DataFrame:
    """Return timestamped readings that have a trip ID."""
    return timed_readings(readings.where("event_no_trip IS NOT NULL"))


def _step_columns(prev_reading: Column) -> dict[str, Column]:
    """Compute distance, time and speed since `prev_reading`; speed is 0 if no time elapsed."""
    meters = col("meters") - prev_reading["meters"]
    seconds = (col("tstamp") - prev_reading["tstamp"]).cast("bigint")
    speed = when(seconds == 0, 0.0).otherwise(try_divide(meters, seconds))
    return {"d_meters": meters, "d_seconds": seconds, "speed": speed}


def _build_breadcrumbs(trips: Sequences, keep: Sequence[str] = ()) -> DataFrame:
    return (
        trips.scan(
            before=previous("meters", "tstamp"),
            latitude=last_known("latitude"),
            longitude=last_known("longitude"),
        )
        .with_columns(**_step_columns(col("before")))
        .scan(speed=next_known("speed"))
        .rows.select(*BREADCRUMB_COLUMNS, *keep)
    )


def rebuild_breadcrumbs(
    readings: DataFrame,
    within: Sequence[str],
    arrival: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build breadcrumbs from readings partitioned by trip and `within`, ordered by time of day.

    Each missing coordinate is forward-filled. Speed is the odometer change per second since the
    previous reading; missing speeds are backfilled from the next known speed.
    """
    trips = Sequences.of(
        trip_readings(readings), [*within, "trip_id"], ["act_time", *arrival]
    )
    return _build_breadcrumbs(trips, keep)


def rebuild_across_flushes(accepted: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build breadcrumbs for whole trips from accepted readings, ordered by time and arrival."""
    trips = Sequences.of(
        trip_readings(accepted), ["trip_id"], ["tstamp", *ARRIVAL_ORDER_COLUMNS]
    )
    return _build_breadcrumbs(trips, keep)


def rebuild_whole_trips(staged: DataFrame) -> DataFrame:
    """Build breadcrumbs for whole trips from unvalidated staged readings.

    Readings with an invalid odometer value or coordinate are dropped. The rest are deduplicated,
    keeping the first to arrive.
    """
    is_invalid = (col("meters") < 0) | ~is_finite("meters") | ~SERVICE_AREA.holds()
    deduplicated = (
        trip_readings(staged)
        .where(~is_true(is_invalid))
        .groupBy(*READING_DEDUP_KEYS)
        .agg(
            F.min("seq").alias("seq"),
            *(
                min_by(name, "seq").alias(name)
                for name in ("tstamp", "latitude", "longitude")
            ),
        )
        .selectExpr(
            "event_no_trip AS trip_id",
            "tstamp",
            "seq",
            "meters",
            "latitude",
            "longitude",
        )
    )
    return _build_breadcrumbs(
        Sequences.of(
            materialize(deduplicated, "firsts"), ["trip_id"], ["tstamp", "seq"]
        )
    )


def backfill_speeds_across_trips(staged: DataFrame) -> DataFrame:
    """Reproduce the speeds of a loader that backfills after concatenating all trips.

    A missing speed is backfilled in order of trip and time of day, and is flagged `borrowed` if
    it comes from a later trip. This explains the speeds in tables loaded that way; `d_meters`
    and `d_seconds` show each reading's distance and time deltas.
    """
    readings = trip_readings(staged).select(
        "seq", "trip_id", "act_time", "tstamp", finite_or_null("meters").alias("meters")
    )
    prev_in_trip = when(col("before.trip_id") == col("trip_id"), col("before"))
    speed_source = when(col("speed").isNotNull(), struct("speed", "trip_id"))
    return (
        Sequences.of(readings, [], ["trip_id", "act_time", "seq"])
        .scan(before=previous("trip_id", "meters", "tstamp"))
        .with_columns(**_step_columns(prev_in_trip))
        .scan(source=next_known(speed_source))
        .rows.select(
            "seq",
            "trip_id",
            "tstamp",
            "d_meters",
            "d_seconds",
            "source.speed",
            is_true(col("source.trip_id") != col("trip_id")).alias("borrowed"),
        )
    )


def interpolate_between_fixes(start: str, end: str, time: str) -> dict[str, Column]:
    """Linearly interpolate the coordinates at `time` between two (tstamp, position) structs."""
    fraction = try_divide(
        seconds_between(f"{start}.tstamp", time),
        seconds_between(f"{start}.tstamp", f"{end}.tstamp"),
    )
    fraction = coalesce(fraction, lit(0.0))
    return {
        axis: col(f"{start}.{axis}") + expr(f"{end}.{axis} - {start}.{axis}") * fraction
        for axis in ("latitude", "longitude")
    }


def interpolate_positions(staged: DataFrame) -> DataFrame:
    """Interpolate positions that are missing or outside the service area from adjacent GPS fixes.

    `origin` is 'measured', 'interpolated', or 'unknown' if the trip has no valid fix on one
    side, in which case the position is null.
    """
    valid_fix = when(SERVICE_AREA.holds(), struct("tstamp", "latitude", "longitude"))
    origin = first_match(
        {
            "measured": SERVICE_AREA.holds(),
            "interpolated": expr("before IS NOT NULL AND after IS NOT NULL"),
        },
        otherwise="unknown",
    )
    readings = trip_readings(staged).select(
        "seq", "trip_id", "tstamp", "latitude", "longitude"
    )
    return (
        Sequences.of(readings, ["trip_id"], ["tstamp", "seq"])
        .scan(before=last_known(valid_fix), after=next_known(valid_fix))
        .with_columns(
            origin=origin, **interpolate_between_fixes("before", "after", "tstamp")
        )
        .rows.drop("before", "after")
    )
