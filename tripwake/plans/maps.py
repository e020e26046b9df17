"""Speed maps: extracts, GeoJSON, grids, tiles and bottlenecks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripwake.analytics import movement, sketches, speeds
from tripwake.jobs import map_files
from tripwake.sources.extracts import parse_extract_points, read_extract_files
from tripwake.sources.tables import read_table, read_tables
from tripwake.storage.outputs import write_and_read_partitions, store
from tripwake.storage.scratch import materialize, new_scratch_path

_MAP_KEY_TYPES = {"route_id": "bigint", "direction": "string", "rush": "string"}


def map_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hours: Mapping[str, Sequence[int]] = speeds.RUSH_HOURS,
    service_key: str = "Weekday",
) -> DataFrame:
    """Write rush-hour speed points to extracts by route and direction, and return the points."""
    tables = read_tables(spark, data_dir, "breadcrumb", "trip")
    points = materialize(speeds.rush_hour_points(*tables, hours, service_key), "points")
    path = f"{out_dir or new_scratch_path(spark, 'map')}/extracts"
    map_files.write_extracts(points, path, *_MAP_KEY_TYPES)
    return points


def geojson_export_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the valid lines of text extracts as GeoJSON point features."""
    points = parse_extract_points(read_table(spark, data_dir, "map_lines"))
    return map_files.export_points(
        points, f"{out_dir or new_scratch_path(spark, 'map')}/points"
    )


def rush_hour_map_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write extracts and convert them to one GeoJSON map per route, direction and rush hour."""
    out_dir = out_dir or new_scratch_path(spark, "map")
    selected = map_extract(spark, data_dir, out_dir).select(
        *_MAP_KEY_TYPES, "longitude", "latitude", "speed"
    )
    if selected.isEmpty():
        return selected
    points = parse_extract_points(
        read_extract_files(spark, f"{out_dir}/extracts", _MAP_KEY_TYPES), footer=False
    )
    return map_files.export_points(
        points, f"{out_dir}/points", list(_MAP_KEY_TYPES)
    ).select(selected.columns)


def trip_linestrings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each trip's path as a GeoJSON LineString with its route."""
    lines = movement.trip_lines(*read_tables(spark, data_dir, "breadcrumb", "trip"))
    return map_files.export_lines(
        lines, f"{out_dir or new_scratch_path(spark, 'map')}/lines"
    )


def speed_tile_pyramid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write speed statistics per web map tile, partitioned by zoom level."""
    tiles = speeds.tile_pyramid(read_table(spark, data_dir, "breadcrumb"))
    return store(tiles, f"{out_dir or new_scratch_path(spark, 'map')}/tiles", "zoom")


def approx_distinct_trips_per_cell(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write trip sketches per cell and day, and use them to estimate distinct trip counts."""
    daily_sketches = sketches.daily_trip_sketches(
        read_table(spark, data_dir, "breadcrumb")
    )
    path = f"{out_dir or new_scratch_path(spark, 'map')}/trip_sketches"
    return sketches.distinct_trips(
        write_and_read_partitions(daily_sketches, path, "reading_date")
    )


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the speeds of all readings by grid cell."""
    return speeds.speed_grid(read_table(spark, data_dir, "breadcrumb"))


def bottleneck_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten grid cells per route and direction by frequency of low speeds."""
    return speeds.bottleneck_cells(*read_tables(spark, data_dir, "breadcrumb", "trip"))


def peak_slowdown_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rush-hour and off-peak speeds for each grid cell."""
    return speeds.peak_slowdown(read_table(spark, data_dir, "breadcrumb"))


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent low-speed grid cells into congestion zones."""
    return speeds.congestion_zones(read_table(spark, data_dir, "breadcrumb"))


def approx_frequent_halt_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which grid cells have the most stationary readings, using fixed memory."""
    return sketches.frequent_halt_cells(read_table(spark, data_dir, "breadcrumb"))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a weighted sample of up to ten readings per grid cell to keep point maps small."""
    return sketches.point_sample(read_table(spark, data_dir, "breadcrumb"))
