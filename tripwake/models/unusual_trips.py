"""Detect anomalous trips, such as detours, incidents and faulty GPS units.

Each trip has six measures, where higher is worse. Each is converted to a robust z-score using the
median and interquartile range of the trip's peers. Peers are trips with the same route, direction
and time of day, falling back to a broader group if there are too few.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    struct,
    when,
)

from tripwake.functions.clock import add_seconds, is_weekday
from tripwake.functions.codes import DIRECTION_NAMES, map_code_to_name
from tripwake.functions.columns import is_true
from tripwake.functions.geo import CELL_COLUMNS, SERVICE_AREA, grid_cell
from tripwake.operators.joins import lookup_join
from tripwake.operators.sequences import running
from tripwake.operators.tracks import (
    CELLS_PER_DEGREE,
    MAX_BUS_SPEED,
    is_slow,
    located_rows,
)
from tripwake.operators.trips import routed_trips
from tripwake.operators.visits import trip_visits
from tripwake.session import run_in_parallel
from tripwake.storage.scratch import materialize


class Measure(NamedTuple):
    """Scoring settings. `least_spread` prevents inflated scores when peers have little variance."""

    finding: str
    least_spread: float


MEASURES = {
    "off_route_share": Measure("detour", 0.04),
    "missed_stop_share": Measure("missed_stops", 0.06),
    "slow_share": Measure("held_up", 0.06),
    "time_lost_seconds": Measure("lost_time", 60),
    "longest_stay_seconds": Measure("long_stay", 30),
    "faulty_share": Measure("faulty_unit", 0.05),
}

MIN_PEERS = 8
_MIN_READINGS = 10
# Shares of a line's trips: a cell visited by less than the first is off-route, and a stop served
# by at least the second is a regular stop.
_RARE_SHARE = 0.1
_USUAL_SHARE = 0.5
_IQR_PER_STDDEV = 1.349


def _reading_measures(breadcrumb: DataFrame) -> DataFrame:
    is_valid = is_true(SERVICE_AREA.holds() & col("speed").between(0, MAX_BUS_SPEED))
    has_min_readings = count("*") >= _MIN_READINGS
    return (
        breadcrumb.where("trip_id IS NOT NULL")
        .groupBy("trip_id")
        .agg(
            F.min("tstamp").alias("first_reading"),
            when(has_min_readings, avg(when(is_valid, is_slow().cast("int")))).alias(
                "slow_share"
            ),
            when(has_min_readings, avg((~is_valid).cast("int"))).alias("faulty_share"),
        )
    )


def _visit_measures(stop_visits: DataFrame) -> DataFrame:
    columns = ("service_date", "route_number", "direction", "arrive_time", "leave_time")
    direction = map_code_to_name(col("direction").cast("string"), DIRECTION_NAMES)
    line = struct(col("route_number").alias("route_id"), direction.alias("direction"))
    has_line = expr("route_number IS NOT NULL AND direction IN (0, 1)")
    first_visit_with_line = F.min(
        when(has_line, struct("stop_time", line.alias("line")))
    )
    delay = expr("arrive_time - stop_time")
    return (
        trip_visits(stop_visits, *columns)
        .scan(least_delay=running("min", delay))
        .rows.groupBy("trip_id")
        .agg(
            first_visit_with_line["line"].alias("reported_line"),
            F.min(add_seconds("service_date", "stop_time")).alias("first_stop"),
            F.max(delay - col("least_delay")).cast("double").alias("time_lost_seconds"),
            expr("double(max(leave_time - arrive_time))").alias("longest_stay_seconds"),
        )
    )


def _per_trip_measures(
    breadcrumb: DataFrame, trip: DataFrame, stop_visits: DataFrame
) -> DataFrame:
    """Compute each trip's line, start time and the measures that do not depend on other trips."""
    stored_lines = routed_trips(trip).select(
        "trip_id", struct("route_id", "direction").alias("line")
    )
    return (
        _reading_measures(breadcrumb)
        .join(_visit_measures(stop_visits), "trip_id", "full")
        .join(stored_lines, "trip_id", "left")
        .withColumn("line", coalesce("line", "reported_line"))
        .withColumn("started_at", coalesce("first_reading", "first_stop"))
        .drop("reported_line", "first_reading", "first_stop")
    )


def _with_place_frequency(
    trip_locations: DataFrame, trips: DataFrame, location_keys: list[str]
) -> DataFrame:
    """Return each trip's distinct locations with frequencies, for lines with enough trips.

    `n_touching` of the line's `n_trips` visited the location. `n_usual` is the number of
    locations that the line visits regularly.
    """
    trip_lines = trips.where("line IS NOT NULL").select("trip_id", "line")
    trip_locations = materialize(
        trip_locations.select("trip_id", *location_keys)
        .distinct()
        .join(trip_lines, "trip_id"),
        "touches",
    )
    trip_counts = trip_locations.groupBy("line").agg(
        count_distinct("trip_id").alias("n_trips")
    )
    location_counts = (
        trip_locations.groupBy("line", *location_keys)
        .agg(count("*").alias("n_touching"))
        .join(trip_counts.where(col("n_trips") >= MIN_PEERS), "line")
        .withColumn("usual", expr(f"n_touching >= {_USUAL_SHARE} * n_trips"))
    )
    regular_counts = location_counts.groupBy("line").agg(
        count_if("usual").alias("n_usual")
    )
    return trip_locations.join(
        location_counts.join(regular_counts, "line"), ["line", *location_keys]
    )


def _off_route_share(breadcrumb: DataFrame, trips: DataFrame) -> DataFrame:
    cells = located_rows(breadcrumb).withColumns(grid_cell(CELLS_PER_DEGREE))
    is_off_route = expr(f"int(n_touching - 1 < {_RARE_SHARE} * (n_trips - 1))")
    share = F.sum(is_off_route) / greatest(count("*"), lit(_MIN_READINGS))
    return (
        _with_place_frequency(cells, trips, list(CELL_COLUMNS))
        .groupBy("trip_id")
        .agg(share.alias("off_route_share"))
    )


def _missed_stop_share(stop_visits: DataFrame, trips: DataFrame) -> DataFrame:
    stops = _with_place_frequency(
        stop_visits.where("location_id IS NOT NULL"), trips, ["location_id"]
    )
    return stops.groupBy("trip_id").agg(
        expr("1 - try_divide(count_if(usual), max(n_usual)) AS missed_stop_share")
    )


def _with_peer_stats(trips: DataFrame) -> DataFrame:
    """Add `peers`: the size and quartiles of the most specific peer group that is large enough."""
    period = struct(is_weekday("started_at"), expr("hour(started_at) div 3")).cast(
        "string"
    )
    line = col("line").cast("string")
    group_keys = {
        "line_and_time": concat(line, period),
        "line": line,
        "network": lit(""),
    }
    quartiles = (
        percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name)
        for name in MEASURES
    )
    peer_stats = materialize(
        trips.withColumn("group", explode(array_compact(array(*group_keys.values()))))
        .groupBy("group")
        .agg(struct(count("*").alias("n"), *quartiles).alias("found"))
        .where(f"found.n >= {MIN_PEERS} OR group = ''"),
        "peers",
    )
    for name, group_key in group_keys.items():
        with_stats = lookup_join(
            trips.withColumn("group", group_key),
            peer_stats,
            ["group"],
            salt_by="trip_id",
        )
        trips = with_stats.withColumnRenamed("found", f"{name}_peers")
    return trips.withColumn(
        "peers", coalesce(*(f"{name}_peers" for name in group_keys))
    )


def _anomaly_score(name: str) -> Column:
    finding, min_spread = MEASURES[name]
    q1, median, q3 = (col(f"peers.{name}")[i] for i in range(3))
    spread = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(min_spread))
    score = greatest((col(name) - median) / spread, lit(0.0))
    return struct(score.alias("score"), lit(finding).alias("finding"))


def score_trips(
    breadcrumb: DataFrame,
    trip: DataFrame,
    stop_visits: DataFrame,
    threshold: float = 4.0,
) -> DataFrame:
    """Return the measures and highest anomaly `score` of every trip with readings or visits.

    Trips scoring at least `threshold` are flagged `unusual`, with the anomaly type in `finding`.
    """
    trips = materialize(_per_trip_measures(breadcrumb, trip, stop_visits), "trips")
    off_route, missed_stops = run_in_parallel(
        trip.sparkSession,
        lambda: _off_route_share(breadcrumb, trips),
        lambda: _missed_stop_share(stop_visits, trips),
    )
    trip_measures = trips.join(off_route, "trip_id", "left").join(
        missed_stops, "trip_id", "left"
    )
    is_unusual = col("worst.score") >= threshold
    return (
        _with_peer_stats(materialize(trip_measures, "measures"))
        .withColumn("worst", greatest(*map(_anomaly_score, MEASURES)))
        .select(
            "trip_id",
            "line.*",
            "started_at",
            *MEASURES,
            col("peers.n").alias("n_peers"),
            "worst.score",
            is_unusual.alias("unusual"),
            when(is_unusual, col("worst.finding")).alias("finding"),
        )
    )
