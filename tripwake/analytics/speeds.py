"""Bus speed and congestion metrics by location and time.

The service area bounds the number of grid cells, so per-cell work does not grow with the number
of readings. Input rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tripwake.functions.clock import is_weekday
from tripwake.functions.columns import first_match
from tripwake.functions.geo import CELL_COLUMNS, SERVICE_AREA, web_tile
from tripwake.operators.components import connected_components
from tripwake.operators.quantiles import mean, median, percentile, ranked_values
from tripwake.operators.tracks import (
    CELLS_PER_DEGREE,
    has_valid_speed,
    is_slow,
    speeds_by_cell,
)
from tripwake.operators.trips import routed_trips
from tripwake.storage.scratch import materialize

RUSH_HOURS = {"morning": (7, 8), "evening": (16, 17)}
MAX_MAPPED_SPEED = 100


def speed_grid(
    breadcrumb: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the reading count and the mean, minimum and maximum speed per grid cell."""
    return (
        speeds_by_cell(breadcrumb, cells_per_degree)
        .groupBy(*CELL_COLUMNS)
        .agg(
            count("*").alias("n_readings"),
            avg("speed").alias("mean_speed"),
            F.min("speed").alias("min_speed"),
            F.max("speed").alias("max_speed"),
        )
    )


def tile_pyramid(
    breadcrumb: DataFrame, min_zoom: int = 10, max_zoom: int = 16
) -> DataFrame:
    """Compute speed metrics per web map tile, rolling up lower zoom levels from `max_zoom`."""
    max_zoom_tiles = (
        speeds_by_cell(breadcrumb)
        .withColumns(web_tile(max_zoom))
        .groupBy("tile_x", "tile_y")
        .agg(
            count("*").alias("n"),
            count_if(is_slow()).alias("n_slow"),
            F.sum("speed").alias("total"),
        )
    )
    ancestor_coords = [
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS {axis}")
        for axis in ("tile_x", "tile_y")
    ]
    return (
        max_zoom_tiles.withColumn(
            "zoom", explode(sequence(lit(min_zoom), lit(max_zoom)))
        )
        .groupBy("zoom", *ancestor_coords)
        .agg(
            F.sum("n").alias("n_readings"),
            F.sum("n_slow").alias("n_slow"),
            (F.sum("total") / F.sum("n")).alias("mean_speed"),
        )
    )


def rush_hour_points(
    breadcrumb: DataFrame,
    trip: DataFrame,
    hours: Mapping[str, Sequence[int]] = RUSH_HOURS,
    service_key: str = "Weekday",
) -> DataFrame:
    """Return the speed points of each route and direction for the named periods in `hours`.

    Speeds are rounded down because the map export only accepts integers.
    """
    rush_period = first_match(
        {name: F.hour("tstamp").isin(*period) for name, period in hours.items()}
    )
    routes = routed_trips(trip).where(col("service_key") == service_key)
    return (
        breadcrumb.where(
            SERVICE_AREA.holds() & col("speed").between(0, MAX_MAPPED_SPEED)
        )
        .withColumn("rush", rush_period)
        .where("rush IS NOT NULL")
        .join(routes, "trip_id")
        .select(
            "route_id",
            "direction",
            "rush",
            "longitude",
            "latitude",
            floor("speed").alias("speed"),
        )
    )


def bottleneck_cells(
    breadcrumb: DataFrame, trip: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` cells with the most slow readings for each route and direction."""
    route_keys = ["route_id", "direction"]
    per_trip = (
        speeds_by_cell(breadcrumb)
        .groupBy("trip_id", *CELL_COLUMNS)
        .agg(
            count("*").alias("n"),
            count_if(is_slow()).alias("slow"),
            F.sum("speed").alias("total"),
        )
    )
    metrics = {
        "n_readings": F.sum("n"),
        "n_slow": F.sum("slow"),
        "n_slow_trips": count_if(col("slow") > 0),
        "mean_speed": F.sum("total") / F.sum("n"),
    }
    rank_window = Window.partitionBy(route_keys).orderBy(desc("n_slow"), *CELL_COLUMNS)
    return (
        per_trip.join(routed_trips(trip), "trip_id")
        .groupBy(*route_keys, *CELL_COLUMNS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .where("n_slow > 0")
        .withColumn("cell_rank", row_number().over(rank_window))
        .where(col("cell_rank") <= top_n)
        .select(*route_keys, col("cell_rank").cast("bigint"), *CELL_COLUMNS, *metrics)
    )


def peak_slowdown(breadcrumb: DataFrame, min_readings: int = 3) -> DataFrame:
    """Compare each cell's median speed in weekday rush hours with its off-peak median."""
    rush_hours = [hour for period in RUSH_HOURS.values() for hour in period]
    readings = speeds_by_cell(breadcrumb.where("tstamp IS NOT NULL")).withColumn(
        "peak", is_weekday("tstamp") & F.hour("tstamp").isin(rush_hours)
    )
    is_peak = col("peak")
    n = col("n")
    speed = col("speed")
    return (
        ranked_values(readings, [*CELL_COLUMNS, "peak"], "speed")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum(when(is_peak, n)).alias("n_peak"),
            F.sum(when(~is_peak, n)).alias("n_offpeak"),
            median(when(is_peak, speed)).alias("peak_speed"),
            median(when(~is_peak, speed)).alias("offpeak_speed"),
        )
        .where(f"n_peak >= {min_readings} AND n_offpeak >= {min_readings}")
        .withColumn("speed_ratio", try_divide("peak_speed", "offpeak_speed"))
    )


def route_hourly_speed(breadcrumb: DataFrame, trip: DataFrame) -> DataFrame:
    """Compute mean, median and 85th percentile speed per route, direction, service key and hour."""
    service_columns = ["route_id", "direction", "service_key"]
    group_keys = [*service_columns, "hour_of_day"]
    valid_trips = trip.dropna(subset=service_columns)
    readings = breadcrumb.where(has_valid_speed() & col("tstamp").isNotNull()).select(
        "trip_id", F.hour("tstamp").alias("hour_of_day"), "speed"
    )
    counts = (
        readings.groupBy("trip_id", "hour_of_day")
        .count()
        .join(valid_trips, "trip_id")
        .groupBy(group_keys)
        .agg(F.sum("count").alias("n_readings"), count("*").alias("n_trips"))
    )
    distribution = (
        ranked_values(readings.join(valid_trips, "trip_id"), group_keys, "speed")
        .groupBy(group_keys)
        .agg(
            mean("speed").alias("mean_speed"),
            median("speed").alias("p50_speed"),
            percentile("speed", 0.85).alias("p85_speed"),
        )
    )
    return counts.join(distribution, group_keys)


def congestion_zones(
    breadcrumb: DataFrame, speed_threshold: float = 5, min_readings: int = 3
) -> DataFrame:
    """Group cells in which at least half the readings are slow into connected zones.

    Diagonal neighbours count as adjacent. A zone is identified by its minimum cell (`zone_y`,
    `zone_x`). Horizontally adjacent cells are first merged into strips, which leaves far fewer
    edges for the connected components step.
    """
    congested = (
        speeds_by_cell(breadcrumb)
        .groupBy(*CELL_COLUMNS)
        .agg(
            count("*").alias("n_readings"),
            count_if(col("speed") < speed_threshold).alias("n_slow"),
        )
        .where(f"n_readings >= {min_readings} AND 2 * n_slow >= n_readings")
    )
    grid_row_window = Window.partitionBy("cell_y").orderBy("cell_x")
    is_strip_start = ~lag("cell_x").over(grid_row_window).eqNullSafe(col("cell_x") - 1)
    strip_start_x = F.max(when(is_strip_start, col("cell_x"))).over(grid_row_window)
    strip_id = struct(col("cell_y").alias("zone_y"), strip_start_x.alias("zone_x"))
    cells = materialize(
        congested.select(*CELL_COLUMNS, "n_readings", strip_id.alias("node")), "cells"
    )

    south_neighbours = cells.selectExpr(
        "cell_y + 1 AS cell_y",
        "explode(sequence(cell_x - 1, cell_x + 1)) AS cell_x",
        "node AS other",
    )
    roots = connected_components(
        cells.join(south_neighbours, list(CELL_COLUMNS)).select("node", "other")
    )
    zoned_cells = cells.join(roots, "node", "left").select(
        *CELL_COLUMNS, "n_readings", coalesce("root", "node").alias("zone")
    )
    zone_sizes = zoned_cells.groupBy("zone").agg(
        count("*").alias("zone_cells"), F.sum("n_readings").alias("zone_readings")
    )
    return zoned_cells.join(zone_sizes, "zone").select(
        *CELL_COLUMNS, "n_readings", "zone.*", "zone_cells", "zone_readings"
    )
