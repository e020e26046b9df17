"""Extract valid speeds, track points and trip spans from the breadcrumb table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripwake.functions.geo import SERVICE_AREA, great_circle_meters, grid_cell
from tripwake.operators.sequences import Sequences

# Thresholds in meters per second below which a bus counts as slow or halted, respectively.
SLOW_SPEED = 2.0
HALT_SPEED = 0.5
# Maximum plausible bus speed; higher values are sensor faults.
MAX_BUS_SPEED = 40.0

# Cells of about 220 by 155 meters.
CELLS_PER_DEGREE = 500

POINT_COLUMNS = ("tstamp", "latitude", "longitude")


def has_valid_speed() -> Column:
    """Check that the speed is finite and non-negative. Odometer resets cause negative speeds."""
    return expr("speed >= 0 AND speed < double('inf')")


def is_slow() -> Column:
    return col("speed") < SLOW_SPEED


def is_halted() -> Column:
    return expr(f"speed >= 0 AND speed < {HALT_SPEED}")


def speeds_by_cell(
    breadcrumb: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return rows in the service area that have a valid speed, with their grid cell."""
    valid_rows = breadcrumb.where(SERVICE_AREA.holds() & has_valid_speed())
    return valid_rows.withColumns(grid_cell(cells_per_degree))


def timed_rows(breadcrumb: DataFrame) -> DataFrame:
    """Return rows with a trip ID and a timestamp."""
    return breadcrumb.where("trip_id IS NOT NULL AND tstamp IS NOT NULL")


def located_rows(breadcrumb: DataFrame) -> DataFrame:
    """Return rows with a trip ID, a timestamp and a position in the service area."""
    return timed_rows(breadcrumb).where(SERVICE_AREA.holds())


def tracks(breadcrumb: DataFrame, **aggregates: Column) -> Sequences:
    """Return each trip's distinct points in the service area, ordered by time and then position.

    `aggregates` are computed over each point's duplicate rows.
    """
    return Sequences.of_distinct(
        located_rows(breadcrumb), ["trip_id"], POINT_COLUMNS, **aggregates
    )


def meters_from(point_column: str) -> Column:
    """Return the great-circle distance from the struct in `point_column` to the row's position."""
    return great_circle_meters(f"{point_column}.latitude", f"{point_column}.longitude")


def trip_spans(breadcrumb: DataFrame) -> DataFrame:
    """Return `started_at` and `ended_at` for each trip, whether or not its positions are valid."""
    time_bounds = F.min("tstamp").alias("started_at"), F.max("tstamp").alias("ended_at")
    return timed_rows(breadcrumb).groupBy("trip_id").agg(*time_bounds)


def max_rows_per_trip(rows: DataFrame) -> int:
    """Return the row count of the largest trip, reading only the `trip_id` column."""
    row_counts = rows.where("trip_id IS NOT NULL").groupBy("trip_id").count()
    return row_counts.agg(F.max("count")).first()[0] or 0
