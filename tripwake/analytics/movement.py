"""Per-trip movement reports: paths, standstills and geofence passes.

All reports deduplicate points, so loading a trip twice does not affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tripwake.functions.clock import add_seconds, period_start, seconds_between
from tripwake.functions.columns import is_true
from tripwake.functions.geo import (
    CENTRE_LATITUDE,
    CENTRE_LONGITUDE,
    SERVICE_AREA,
    great_circle_meters,
    project_to_feet,
)
from tripwake.functions.numbers import finite_or_null
from tripwake.operators.sequences import Sequences, following, previous, running
from tripwake.operators.simplify import simplify
from tripwake.operators.tracks import (
    POINT_COLUMNS,
    is_halted,
    located_rows,
    meters_from,
    max_rows_per_trip,
    timed_rows,
    tracks,
)
from tripwake.operators.trajectory import interpolate_between_fixes


def _join_trip_attributes(
    df: DataFrame, trip: DataFrame, *attributes: str
) -> DataFrame:
    return trip.select("trip_id", *attributes).join(df, "trip_id", "right")


def trip_summary(breadcrumb: DataFrame, trip: DataFrame) -> DataFrame:
    """Summarise each track's time span, length, mean and top speed, with its route and vehicle."""
    totals = (
        tracks(breadcrumb, speed=F.max(finite_or_null("speed")))
        .scan(before=previous("latitude", "longitude"))
        .rows.groupBy("trip_id")
        .agg(
            F.min("tstamp").alias("started_at"),
            F.max("tstamp").alias("ended_at"),
            count("*").alias("n_points"),
            F.sum(coalesce(meters_from("before"), lit(0.0))).alias("path_meters"),
            F.max("speed").alias("top_speed"),
        )
    )
    mean_speed = try_divide("path_meters", seconds_between("started_at", "ended_at"))
    summary = totals.select(
        *totals.columns[:-1], mean_speed.alias("mean_speed"), "top_speed"
    )
    return _join_trip_attributes(summary, trip, "route_id", "vehicle_id", "direction")


def trip_lines(breadcrumb: DataFrame, trip: DataFrame) -> DataFrame:
    """Return each track as coordinate arrays, dropping consecutive duplicate positions.

    Each polyline must fit in a single row. `simplified_tracks` has no such limit.
    """
    position = struct("latitude", "longitude")
    polylines = (
        tracks(breadcrumb)
        .scan(before=previous("latitude", "longitude"))
        .where(~position.eqNullSafe(col("before")))
        .as_arrays(["longitude", "latitude"])
        .selectExpr(
            "trip_id",
            "bigint(size(longitude)) AS n_points",
            "longitude AS longitudes",
            "latitude AS latitudes",
        )
        .where("n_points >= 2")
    )
    return _join_trip_attributes(polylines, trip, "route_id")


def simplified_tracks(breadcrumb: DataFrame, tolerance_feet: float = 80) -> DataFrame:
    """Simplify each track to the points needed to draw it within `tolerance_feet`."""
    polylines = tracks(breadcrumb).with_columns(**project_to_feet())
    simplified = simplify(
        polylines, tolerance_feet, longest=max_rows_per_trip(breadcrumb)
    )
    return simplified.select("trip_id", "point_no", *POINT_COLUMNS)


def playback_positions(
    breadcrumb: DataFrame, tick_seconds: int = 60, max_gap_seconds: int = 120
) -> DataFrame:
    """Resample trip positions every `tick_seconds`, interpolating gaps up to `max_gap_seconds`."""
    points = Sequences.of_distinct(
        located_rows(breadcrumb),
        ["trip_id"],
        ["tstamp"],
        here=F.min(struct(*POINT_COLUMNS)),
    )
    offsets = sequence(
        lit(0), lit(max_gap_seconds + tick_seconds - 1), lit(tick_seconds)
    )
    can_interpolate = seconds_between("tstamp", "after.here.tstamp") <= max_gap_seconds
    return (
        points.scan(after=following("here"))
        .rows.select(
            "trip_id",
            "here",
            when(can_interpolate, col("after.here"))
            .otherwise(col("here"))
            .alias("there"),
            period_start("tstamp", tick_seconds).alias("tick"),
        )
        .withColumn("offset", explode(offsets))
        .withColumn("tick", add_seconds("tick", "offset"))
        .where("tick = here.tstamp OR tick > here.tstamp AND tick < there.tstamp")
        .withColumns(interpolate_between_fixes("here", "there", "tick"))
        .selectExpr(
            "trip_id",
            "tick",
            "latitude",
            "longitude",
            "tick > here.tstamp AS interpolated",
        )
    )


def geofence_passes(
    breadcrumb: DataFrame,
    trip: DataFrame,
    latitude: float = CENTRE_LATITUDE,
    longitude: float = CENTRE_LONGITUDE,
    radius_meters: float = 600,
) -> DataFrame:
    """Return one row per run of consecutive track points inside a circular geofence.

    A pass is `complete` if the track has points both before entry and after exit.
    """
    is_inside = great_circle_meters(lit(latitude), lit(longitude)) <= radius_meters
    passes = (
        tracks(breadcrumb)
        .with_columns(inside=is_inside)
        .scan(before=previous("inside"), after=following("inside"))
        .where("inside")
        .scan(pass_no=running("sum", expr("int(before.inside IS NOT TRUE)")))
        .rows.groupBy("trip_id", "pass_no")
        .agg(
            F.min("tstamp").alias("entered_at"),
            F.max("tstamp").alias("left_at"),
            count("*").alias("n_points"),
            expr("bool_and(before IS NOT NULL AND after IS NOT NULL)").alias(
                "complete"
            ),
        )
    )
    return _join_trip_attributes(passes, trip, "route_id").select(
        "trip_id",
        "pass_no",
        "route_id",
        "entered_at",
        "left_at",
        "n_points",
        "complete",
    )


def standstills(
    breadcrumb: DataFrame, min_seconds: float = 30, max_gap_seconds: float = 60
) -> DataFrame:
    """Return each trip's stationary episodes of at least `min_seconds`, with their mean position.

    A timestamp counts as halted only if all its rows are halted. An episode ends on movement or
    on a gap between readings longer than `max_gap_seconds`.
    """
    valid_coords = {
        axis: when(SERVICE_AREA.holds(), col(axis))
        for axis in ("latitude", "longitude")
    }
    df = timed_rows(breadcrumb).withColumns(
        {**valid_coords, "halted": is_true(is_halted())}
    )
    # Moving rows sort first within a timestamp, so `moved_at` is already set for its halted rows.
    points = Sequences.of_distinct(
        df, ["trip_id"], ["tstamp", "halted", "latitude", "longitude"]
    )
    gap_seconds = seconds_between("before.tstamp", "tstamp")
    ends_episode = ~col("halted") | is_true(gap_seconds > max_gap_seconds)
    return (
        points.scan(
            before=previous("tstamp"),
            moved_at=running("max", expr("if(halted, NULL, tstamp)")),
        )
        .scan(episode_no=running("sum", ends_episode.cast("int")))
        .rows.where("moved_at IS NULL OR moved_at < tstamp")
        .groupBy("trip_id", "episode_no")
        .agg(
            F.min("tstamp").alias("started_at"),
            F.max("tstamp").alias("ended_at"),
            expr("count_if(tstamp IS DISTINCT FROM before.tstamp)").alias("n_instants"),
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
        )
        .where(seconds_between("started_at", "ended_at") >= min_seconds)
        .drop("episode_no")
    )
