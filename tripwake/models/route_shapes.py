"""Estimate each route's centre line, and the speeds along it, from noisy GPS tracks.

The fit is based on principal curves (Hastie and Stuetzle, 1989). The initial line is the median
position of typical-length trips at each fraction of their distance. Readings are then snapped to
the line, and each vertex moves to the median of its nearby readings. Medians make the fit robust
to GPS outliers and to detours by individual trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    min_by,
    percentile_approx,
    sequence,
    struct,
    when,
)

from tripwake.functions.clock import seconds_between
from tripwake.functions.geo import (
    METERS_PER_FOOT,
    distance_to_segment,
    unproject_to_degrees,
    project_to_feet,
    fraction_along_segment,
)
from tripwake.operators.sequences import (
    Sequences,
    following,
    overall,
    position,
    previous,
    running,
)
from tripwake.operators.tracks import MAX_BUS_SPEED, has_valid_speed, is_slow, tracks
from tripwake.operators.trips import routed_trips
from tripwake.storage.scratch import materialize

_LINE_KEYS = ["route_id", "direction"]
_GRID_KEYS = ["square_x", "square_y"]

VERTEX_SPACING_FEET = 300
SNAP_FEET = 250
# Steps shorter than this are GPS jitter from a stationary bus.
_JITTER_FEET = 40
_MAX_SILENCE_SECONDS = 120
_USUAL_LENGTH_TOLERANCE = 0.1


def _median(column: str) -> Column:
    return percentile_approx(column, 0.5, 1000).alias(column)


def _feet_to(point: str) -> Column:
    return expr(f"hypot(x - {point}.x, y - {point}.y)")


def _route_points(breadcrumb: DataFrame, trip: DataFrame) -> DataFrame:
    """Return track points with their line and `step`, cumulative `driven` and total `length` feet.

    A point is kept only if it is plausibly close, in time and distance, to an adjacent point.
    """

    def is_reachable(point: str) -> Column:
        gap_seconds = F.abs(seconds_between("tstamp", f"{point}.tstamp"))
        max_feet = _JITTER_FEET + gap_seconds * MAX_BUS_SPEED / METERS_PER_FOOT
        return (gap_seconds <= _MAX_SILENCE_SECONDS) & (_feet_to(point) <= max_feet)

    step_feet = when(_feet_to("before") >= _JITTER_FEET, _feet_to("before")).otherwise(
        0.0
    )
    return (
        tracks(breadcrumb, speed=F.max(when(has_valid_speed(), col("speed"))))
        .with_columns(**project_to_feet())
        .scan(before=previous("tstamp", "x", "y"), after=following("tstamp", "x", "y"))
        .where(is_reachable("before") | is_reachable("after"))
        .scan(before=previous("x", "y"))
        .with_columns(step=step_feet)
        .scan(driven=running("sum", "step"), length=overall("sum", "step"))
        .rows.join(routed_trips(trip), "trip_id")
        .select(
            *_LINE_KEYS,
            "trip_id",
            "tstamp",
            "x",
            "y",
            "speed",
            "before",
            "step",
            "driven",
            "length",
        )
    )


def _n_segments(spacing_feet: float) -> Column:
    return ceil(col("line_feet") / spacing_feet)


def _build_segments(vertex_points: DataFrame) -> DataFrame:
    """Connect the median positions per `vertex_no` into segments of total length `line_feet`."""
    vertices = vertex_points.groupBy(*_LINE_KEYS, "vertex_no").agg(
        _median("x"), _median("y")
    )
    segments = (
        Sequences.of(materialize(vertices, "vertices"), _LINE_KEYS, ["vertex_no"])
        .scan(b=following("x", "y"))
        .with_columns(a=struct("x", "y"), feet=_feet_to("b"))
        .where("feet > 0")
        .scan(
            segment_no=position(),
            end=running("sum", "feet"),
            line_feet=overall("sum", "feet"),
        )
        .rows.withColumn("start_feet", col("end") - col("feet"))
        .select(*_LINE_KEYS, "segment_no", "start_feet", "line_feet", "feet", "a", "b")
    )
    return materialize(segments, "segments")


def _initial_centre_line(points: DataFrame, spacing_feet: float) -> DataFrame:
    """Build the initial line by interpolating typical-length trips at evenly spaced vertices."""
    trip_lengths = points.where("length > 0").selectExpr(
        *_LINE_KEYS, "trip_id", "length AS line_feet"
    )
    median_lengths = (
        trip_lengths.distinct().groupBy(_LINE_KEYS).agg(_median("line_feet"))
    )
    first = "ceil((driven - step) / stride)"
    last = "floor(driven / stride + 1e-9)"
    overshoot_fraction = "(driven - vertex_no * stride) / step"
    vertex_points = (
        points.join(materialize(median_lengths, "lengths"), _LINE_KEYS)
        .where(
            f"step > 0 AND abs(length - line_feet) <= {_USUAL_LENGTH_TOLERANCE} * line_feet"
        )
        .withColumn("stride", col("length") / _n_segments(spacing_feet))
        .withColumn(
            "vertex_no",
            expr(f"explode(if({first} > {last}, NULL, sequence({first}, {last})))"),
        )
        .withColumns(
            {
                axis: expr(f"{axis} + (before.{axis} - {axis}) * {overshoot_fraction}")
                for axis in "xy"
            }
        )
    )
    return _build_segments(vertex_points)


def _refine_centre_line(
    points: DataFrame, segments: DataFrame, spacing_feet: float
) -> DataFrame:
    vertex_no = F.round(col("along") / col("line_feet") * _n_segments(spacing_feet))
    return _build_segments(
        snap_to_segments(points, segments).withColumn("vertex_no", vertex_no)
    )


def snap_to_segments(points: DataFrame, segments: DataFrame) -> DataFrame:
    """Snap points to their line, adding `segment_no`, distance `along` it and `offset` in feet.

    Points more than `SNAP_FEET` away are dropped. Segments are indexed by their surrounding grid
    cells, so each point joins only to nearby segments.
    """
    cell_size = 1.5 * SNAP_FEET
    grid_index = (
        segments.selectExpr(
            "*", f"explode(sequence(0, ceil(feet / {SNAP_FEET}))) AS step"
        )
        .withColumn("share", expr(f"least(1, step * {SNAP_FEET} / feet)"))
        .withColumn("shift", explode(sequence(lit(0), lit(8))))
        .selectExpr(
            *segments.columns,
            f"floor((a.x + share * (b.x - a.x)) / {cell_size}) + shift % 3 - 1 AS square_x",
            f"floor((a.y + share * (b.y - a.y)) / {cell_size}) + shift div 3 - 1 AS square_y",
        )
        .distinct()
    )
    distance_along = col("start_feet") + col("feet") * fraction_along_segment("a", "b")
    # Adjacent segments are equidistant at their shared vertex; break ties by segment order.
    sort_key = expr("offset + segment_no * 1e-9")
    return (
        points.withColumns(
            {f"square_{axis}": floor(col(axis) / cell_size) for axis in "xy"}
        )
        .join(materialize(grid_index, "squares"), [*_LINE_KEYS, *_GRID_KEYS])
        .withColumns({"offset": distance_to_segment("a", "b"), "along": distance_along})
        .where(col("offset") <= SNAP_FEET)
        .groupBy(*_LINE_KEYS, "line_feet", "trip_id", "tstamp", "x", "y", "speed")
        .agg(
            *(
                min_by(name, sort_key).alias(name)
                for name in ("offset", "segment_no", "along")
            )
        )
    )


def route_shapes(
    breadcrumb: DataFrame,
    trip: DataFrame,
    refinements: int = 1,
    spacing_feet: float = VERTEX_SPACING_FEET,
) -> DataFrame:
    """Return the centre line segments of each route and direction, with their speed statistics."""
    points = materialize(_route_points(breadcrumb, trip), "points")
    segments = _initial_centre_line(points, spacing_feet)
    for _ in range(refinements):
        segments = _refine_centre_line(points, segments, spacing_feet)
    speed_stats = (
        snap_to_segments(points, segments)
        .groupBy(*_LINE_KEYS, "segment_no")
        .agg(
            count("*").alias("n_readings"),
            count_if(is_slow()).alias("n_slow"),
            avg("speed").alias("mean_speed"),
            (avg("offset") * METERS_PER_FOOT).alias("mean_offset_meters"),
        )
    )
    endpoint_columns = (
        degrees.alias(f"{prefix}_{axis}")
        for prefix, vertex in (("from", "a"), ("to", "b"))
        for axis, degrees in unproject_to_degrees(vertex).items()
    )
    geometry = segments.select(
        *_LINE_KEYS,
        "segment_no",
        (col("start_feet") * METERS_PER_FOOT).alias("start_meters"),
        (col("feet") * METERS_PER_FOOT).alias("length_meters"),
        *endpoint_columns,
    )
    return geometry.join(speed_stats, [*_LINE_KEYS, "segment_no"], "left").fillna(
        0, ["n_readings", "n_slow"]
    )
