"""Inserts and updates for the trip table, and joins between warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, max_by, min_by, struct, when

from tripwake.functions.codes import in_domain
from tripwake.schemas import ARRIVAL_ORDER_COLUMNS


def build_trip_inserts(
    readings: DataFrame, trip: DataFrame, arrival_columns: Sequence[str]
) -> DataFrame:
    """Build rows for trips that appear in `readings` but are not in `trip` yet.

    The vehicle ID comes from the first reading to arrive, even if it is null. Route, service key
    and direction stay null until stop events supply them.
    """
    arrival_order = (
        arrival_columns[0] if len(arrival_columns) == 1 else struct(*arrival_columns)
    )
    return (
        readings.where("event_no_trip IS NOT NULL")
        .groupBy(col("event_no_trip").alias("trip_id"))
        .agg(min_by("vehicle_id", arrival_order).alias("vehicle_id"))
        .join(trip.select("trip_id"), "trip_id", "left_anti")
        .selectExpr(
            "trip_id",
            "bigint(NULL) AS route_id",
            "vehicle_id",
            "string(NULL) AS service_key",
            "string(NULL) AS direction",
        )
    )


def build_trip_updates(events: DataFrame, trip: DataFrame) -> DataFrame:
    """Build updated rows for trips that match stop events on trip and vehicle ID.

    Service key and direction come from the last event to arrive. The route comes from the last
    event with a non-null route.
    """
    arrival_order = struct(*ARRIVAL_ORDER_COLUMNS)
    route_arrival_order = when(col("route_number").isNotNull(), arrival_order)
    latest_events = events.groupBy(
        "trip_id", col("vehicle_number").alias("vehicle_id")
    ).agg(
        max_by(struct("service_key", "direction"), arrival_order).alias("event"),
        max_by("route_number", route_arrival_order).alias("route_number"),
    )
    return trip.join(latest_events, ["trip_id", "vehicle_id"]).select(
        "trip_id",
        coalesce("route_number", "route_id").alias("route_id"),
        "vehicle_id",
        "event.service_key",
        "event.direction",
    )


def event_variants(stopevent: DataFrame) -> DataFrame:
    """Return distinct stop events with the trip table's column names and an `n_events` count."""
    return stopevent.groupBy(
        "trip_id",
        col("vehicle_number").alias("vehicle_id"),
        col("route_number").alias("route_id"),
        "service_key",
        "direction",
    ).agg(count("*").alias("n_events"))


def trip_stop_events(trip: DataFrame, stopevent: DataFrame) -> DataFrame:
    """Return distinct stop events that match `trip` on trip and vehicle ID."""
    join_keys = ["trip_id", "vehicle_id"]
    return (
        event_variants(stopevent)
        .drop("n_events")
        .join(trip.select(join_keys), join_keys)
    )


def routed_trips(trip: DataFrame) -> DataFrame:
    """Return trips that have a route and a valid direction."""
    return trip.where(col("route_id").isNotNull() & in_domain("direction"))


def find_orphans(rows: DataFrame, trip: DataFrame) -> DataFrame:
    """Return rows whose non-null `trip_id` has no match in `trip`."""
    return rows.where("trip_id IS NOT NULL").join(
        trip.select("trip_id"), "trip_id", "left_anti"
    )
