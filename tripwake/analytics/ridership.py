"""Ridership metrics from passenger counters. Missing and implausible counts are treated as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tripwake.operators.riders import rider_flows, riders_aboard
from tripwake.operators.sequences import overall
from tripwake.operators.visits import plausible_count, time_band, visits


def ridership_cube(stop_visits: DataFrame) -> DataFrame:
    """Aggregate ridership over a cube of route, stop and hour; null marks a rolled-up dimension."""
    return (
        visits(stop_visits, "route_number", "ons", "offs", "lift")
        .where("route_number IS NOT NULL")
        .withColumn("service_hour", time_band("stop_time", 3600))
        .cube("route_number", "location_id", "service_hour")
        .agg(
            count("*").alias("n_visits"),
            count_distinct("trip_id").alias("n_trips"),
            F.sum(plausible_count("ons")).alias("boardings"),
            F.sum(plausible_count("offs")).alias("alightings"),
            F.sum(plausible_count("lift")).alias("lift_uses"),
        )
    )


def load_profile(stop_visits: DataFrame) -> DataFrame:
    """Return the passenger load after each visit; `is_peak` flags each trip's first maximum."""
    peak_sort_key = expr("struct(riders, -stop_no AS earliness)")
    return (
        riders_aboard(stop_visits)
        .scan(fullest=overall("max", peak_sort_key))
        .rows.select(
            "visit_id",
            "trip_id",
            "location_id",
            "stop_no",
            "riders",
            "unmatched_offs",
            (peak_sort_key == col("fullest")).alias("is_peak"),
        )
    )


def origin_destination_flows(
    stop_visits: DataFrame, min_riders: float = 1e-6
) -> DataFrame:
    """Estimate riders per origin-destination pair, keeping flows above `min_riders`."""
    return rider_flows(stop_visits).where(col("riders") > min_riders)
