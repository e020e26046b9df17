"""Spatial and temporal matching of GPS readings to stops without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    hypot,
    least,
    lit,
    rint,
    struct,
    when,
)

from tripwake.functions.clock import add_seconds, seconds_between
from tripwake.functions.geo import CENTRE_X_FEET, CENTRE_Y_FEET, project_to_feet
from tripwake.functions.numbers import is_finite
from tripwake.operators.quantiles import median, ranked_values
from tripwake.operators.sequences import Sequences, last_known, next_known, running
from tripwake.operators.tracks import (
    POINT_COLUMNS,
    has_valid_speed,
    is_halted,
    is_slow,
    located_rows,
    timed_rows,
)
from tripwake.operators.visits import consecutive_visits, visits
from tripwake.storage.scratch import materialize

# Speeds up to this limit are summed exactly. Outliers are summed separately to preserve precision.
_MAX_EXACT_SPEED = 1e6


def stop_locations(stop_visits: DataFrame) -> DataFrame:
    """Return each stop's median reported coordinates as `stop_x` and `stop_y`."""
    coordinates = stop_visits.where(
        col("location_id").isNotNull()
        & is_finite("x_coordinate")
        & is_finite("y_coordinate")
    ).selectExpr(
        "location_id", "stack(2, 'x', x_coordinate, 'y', y_coordinate) AS (axis, feet)"
    )
    medians = (
        median(expr(f"if(axis = '{axis}', feet, NULL)")).alias(f"stop_{axis}")
        for axis in "xy"
    )
    return (
        ranked_values(coordinates, ["location_id", "axis"], "feet")
        .groupBy("location_id")
        .agg(*medians)
    )


def nearest_stops(
    breadcrumb: DataFrame, stop_visits: DataFrame, within_feet: float = 150
) -> DataFrame:
    """Match each distinct halted reading to the nearest stop at most `within_feet` away.

    Ties are broken by lowest stop id. Each stop is replicated to its 3x3 block of grid cells, so
    a reading is joined only to nearby stops.
    """
    cell_size = within_feet * 1.001
    cell_keys = ["square_x", "square_y"]
    stops = (
        stop_locations(stop_visits)
        .groupBy("stop_x", "stop_y")
        .agg(F.min("location_id").alias("location_id"))
    )
    for axis in "xy":
        stops = stops.withColumn("shift", explode(lit([-1, 0, 1]))).withColumn(
            f"square_{axis}", rint(col(f"stop_{axis}") / cell_size) + col("shift")
        )
    projected = project_to_feet()
    x = projected["x"] + CENTRE_X_FEET
    y = projected["y"] + CENTRE_Y_FEET
    distance = hypot(x - col("stop_x"), y - col("stop_y"))
    candidate = when(
        distance <= within_feet, struct(distance.alias("distance_feet"), "location_id")
    )
    return (
        located_rows(breadcrumb)
        .where(is_halted())
        .select("trip_id", *POINT_COLUMNS)
        .distinct()
        .withColumns({"square_x": rint(x / cell_size), "square_y": rint(y / cell_size)})
        .join(materialize(stops.drop("shift"), "stops"), cell_keys, "left")
        .groupBy("trip_id", *POINT_COLUMNS)
        .agg(F.min(candidate).alias("nearest"))
        .select(
            "trip_id", *POINT_COLUMNS, "nearest.location_id", "nearest.distance_feet"
        )
    )


def nearest_readings(
    stop_visits: DataFrame, breadcrumb: DataFrame, within_seconds: float = 60
) -> DataFrame:
    """As-of join each arrival to its trip's nearest reading, preferring the earlier one on ties.

    Arrivals and readings are sorted into one timeline per trip, so the only candidates are
    the previous and next reading.
    """
    arrivals = (
        visits(stop_visits, "service_date", "arrive_time")
        .where("arrive_time IS NOT NULL")
        .select(
            "trip_id",
            add_seconds("service_date", "arrive_time").alias("moment"),
            "visit_id",
            "location_id",
        )
    )
    readings = located_rows(breadcrumb).select(
        "trip_id", col("tstamp").alias("moment"), *POINT_COLUMNS
    )
    timeline = Sequences.of_distinct(
        readings.unionByName(
            materialize(arrivals, "arrivals"), allowMissingColumns=True
        ),
        ["trip_id"],
        ["moment", "visit_id", "location_id"],
        reading=F.min(when(col("visit_id").isNull(), struct(*POINT_COLUMNS))),
    )

    def build_candidate(column: str) -> Column:
        gap = F.abs(seconds_between("moment", f"{column}.tstamp"))
        return when(
            gap <= within_seconds,
            struct(gap.alias("apart"), col(column).alias("point")),
        )

    return (
        timeline.scan(before=last_known("reading"), after=next_known("reading"))
        .rows.where("visit_id IS NOT NULL")
        .withColumn(
            "nearest", least(build_candidate("before"), build_candidate("after"))
        )
        .select(
            "visit_id",
            "trip_id",
            "location_id",
            col("moment").alias("arrived_at"),
            "nearest.point.*",
        )
    )


def _segment_boundaries(stop_visits: DataFrame) -> DataFrame:
    """Return a start row (`sign` -1) and an end row (`sign` 1) for each stop-to-stop segment."""
    return (
        consecutive_visits(stop_visits, "service_date", "arrive_time", "leave_time")
        .withColumns(
            {
                "left_at": add_seconds("before.service_date", "before.leave_time"),
                "arrived_at": add_seconds("service_date", "arrive_time"),
            }
        )
        .where("left_at < arrived_at")
        .selectExpr(
            "trip_id",
            "visit_id",
            "before.location_id AS from_location_id",
            "location_id AS to_location_id",
            "stack(2, left_at, -1, arrived_at, 1) AS (tstamp, sign)",
        )
    )


def segment_speeds(stop_visits: DataFrame, breadcrumb: DataFrame) -> DataFrame:
    """Aggregate speed readings between departure and the next arrival for each pair of stops.

    Segments may overlap, so a range join could be quadratic. Instead, compute running totals
    per trip and subtract the totals at each segment's start from those at its end.
    """
    stop_pair_keys = ["from_location_id", "to_location_id"]
    readings = (
        timed_rows(breadcrumb)
        .where(has_valid_speed())
        .select("trip_id", "tstamp", "speed")
    )
    in_exact_range = col("speed") <= _MAX_EXACT_SPEED
    metrics = {
        "n": count("speed"),
        "n_slow": count_if(is_slow()),
        "total": F.sum(when(in_exact_range, col("speed").cast("decimal(22, 15)"))),
        "n_huge": count_if(~in_exact_range),
        "huge_total": F.sum(when(~in_exact_range, col("speed"))),
    }
    boundaries = materialize(_segment_boundaries(stop_visits), "runs")
    timeline = Sequences.of_distinct(
        readings.unionByName(boundaries, allowMissingColumns=True),
        ["trip_id"],
        ["tstamp", "visit_id", "sign", *stop_pair_keys],
        **metrics,
    )
    segments = (
        timeline.scan(**{name: running("sum", name) for name in metrics})
        .rows.where("visit_id IS NOT NULL")
        .groupBy("trip_id", "visit_id", *stop_pair_keys)
        .agg(
            *(expr(f"sum(if(sign > 0, {name}, -{name})) AS {name}") for name in metrics)
        )
        .where("n > 0")
    )
    return segments.groupBy(stop_pair_keys).agg(
        count("*").alias("n_runs"),
        F.sum("n").alias("n_readings"),
        F.sum("n_slow").alias("n_slow"),
        expr(
            "sum(nvl(double(total), 0) + if(n_huge > 0, huge_total, 0)) / sum(n) AS mean_speed"
        ),
    )
