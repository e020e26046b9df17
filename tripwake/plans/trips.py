"""Trip and vehicle analytics derived from GPS readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwake.analytics import fleet, matching, movement, sketches, speeds
from tripwake.sources.tables import read_table, read_tables


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trip's times, path length and speeds."""
    return movement.trip_summary(*read_tables(spark, data_dir, "breadcrumb", "trip"))


def trip_playback_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every trip to whole minutes for playback of vehicle positions."""
    return movement.playback_positions(read_table(spark, data_dir, "breadcrumb"))


def trip_shape_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's path with a tolerance of 80 feet."""
    return movement.simplified_tracks(read_table(spark, data_dir, "breadcrumb"))


def geofence_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the timing of each pass through the city centre geofence."""
    return movement.geofence_passes(*read_tables(spark, data_dir, "breadcrumb", "trip"))


def standstill_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time, location and duration of stationary periods within trips."""
    return movement.standstills(read_table(spark, data_dir, "breadcrumb"))


def longest_trips_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three trips by duration for each route and direction."""
    return fleet.longest_trips(*read_tables(spark, data_dir, "breadcrumb", "trip"))


def vehicle_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vehicle's daily time in service and between trips."""
    return fleet.daily_usage(*read_tables(spark, data_dir, "breadcrumb", "trip"))


def trips_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent trips over time."""
    return fleet.trips_in_service(read_table(spark, data_dir, "breadcrumb"))


def route_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's speed distribution by direction, service type and hour."""
    return speeds.route_hourly_speed(
        *read_tables(spark, data_dir, "breadcrumb", "trip")
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per route and for the network, without sorting."""
    return sketches.speed_quantiles(*read_tables(spark, data_dir, "breadcrumb", "trip"))


def halts_nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stationary readings to the nearest stop to distinguish dwell from traffic delay."""
    return matching.nearest_stops(
        *read_tables(spark, data_dir, "breadcrumb", "stop_visits")
    )


def stop_nearest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stop visit to the reading nearest in time on the same trip."""
    return matching.nearest_readings(
        *read_tables(spark, data_dir, "stop_visits", "breadcrumb")
    )


def segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure speeds between consecutive stops to identify slow segments."""
    return matching.segment_speeds(
        *read_tables(spark, data_dir, "stop_visits", "breadcrumb")
    )
