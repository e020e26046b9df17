"""Transit service metrics derived from stop records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwake.analytics import network, punctuality, ridership, transfers
from tripwake.sources.tables import read_table


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of early, on-time and late departures by route and day."""
    return punctuality.on_time_performance(read_table(spark, data_dir, "stop_visits"))


def stop_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delay by route, direction, stop and time band."""
    return punctuality.stop_delay_profile(read_table(spark, data_dir, "stop_visits"))


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the stop-to-stop segments where delay accumulates."""
    return punctuality.segment_run_times(read_table(spark, data_dir, "stop_visits"))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure headways and the resulting wait times at each stop."""
    return punctuality.headway_regularity(read_table(spark, data_dir, "stop_visits"))


def delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether layovers absorb the delay of the previous trip."""
    return punctuality.delay_carryover(read_table(spark, data_dir, "stop_visits"))


def timetable_run_time_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommended run times and recovery times for the timetable."""
    return punctuality.recommended_run_times(read_table(spark, data_dir, "stop_visits"))


def ridership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum boardings, alightings and lift uses in a cube over route, stop and hour."""
    return ridership.ridership_cube(read_table(spark, data_dir, "stop_visits"))


def trip_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the passenger load after each stop."""
    return ridership.load_profile(read_table(spark, data_dir, "stop_visits"))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many riders travel between each pair of stops."""
    return ridership.origin_destination_flows(
        read_table(spark, data_dir, "stop_visits")
    )


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each arrival's next connection to another route."""
    return transfers.transfer_waits(read_table(spark, data_dir, "stop_visits"))


def route_stop_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each route's most common stop sequence and its variants."""
    return network.stop_patterns(read_table(spark, data_dir, "stop_visits"))


def travel_time_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical in-vehicle time from the busiest stop to every other stop."""
    return network.travel_time_from_hub(read_table(spark, data_dir, "stop_visits"))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival at each stop when leaving the busiest stop at 07:00."""
    return network.earliest_arrival_from_hub(read_table(spark, data_dir, "stop_visits"))
