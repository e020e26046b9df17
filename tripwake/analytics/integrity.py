"""Constraint and cross-table consistency checks for the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tripwake.functions.codes import DOMAINS, in_domain
from tripwake.functions.columns import first_match
from tripwake.operators.trips import event_variants, find_orphans


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    tagged = (
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def orphan_trips(tables: dict[str, DataFrame], trip: DataFrame) -> DataFrame:
    """Return trip ids referenced in `tables` but missing from `trip`, with their row counts.

    Rows are aggregated before the join so it sees at most one row per trip. If `trip` is small
    enough to broadcast, Spark pushes the join below the aggregation automatically.
    """

    def count_orphan_rows(df: DataFrame) -> DataFrame:
        per_trip = (
            df.groupBy(df.columns)
            .count()
            .groupBy("trip_id")
            .agg(F.sum("count").alias("n_rows"), count("*").alias("n_distinct_rows"))
        )
        return find_orphans(per_trip, trip)

    return _union_tables({name: count_orphan_rows(df) for name, df in tables.items()})


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows and trips for each invalid service key or direction in `tables`."""
    codes = _union_tables(
        {name: df.select("trip_id", *DOMAINS) for name, df in tables.items()}
    )
    return (
        codes.where(reduce(lambda a, b: a | b, (~in_domain(name) for name in DOMAINS)))
        .withColumns({name: when(~in_domain(name), col(name)) for name in DOMAINS})
        .unpivot(["table_name", "trip_id"], list(DOMAINS), "column_name", "bad_value")
        .where("bad_value IS NOT NULL")
        .groupBy("table_name", "column_name", "bad_value")
        .agg(count("*").alias("n_rows"), count_distinct("trip_id").alias("n_trips"))
    )


def reconcile(trip: DataFrame, stopevent: DataFrame) -> DataFrame:
    """Classify each trip id by why it has zero, one or multiple rows in the joined view.

    `n_matched` counts the events that match the trip's vehicle, and `n_variants` the distinct
    combinations of route, service key and direction among them.
    """
    attributes = struct("route_id", "service_key", "direction")
    stored_trips = trip.select(
        "trip_id", col("vehicle_id").alias("trip_vehicle"), attributes.alias("stored")
    )
    vehicle_matches = col("vehicle_id") == col("trip_vehicle")
    trips = (
        event_variants(stopevent.where("trip_id IS NOT NULL"))
        .join(stored_trips, "trip_id", "full")
        .groupBy("trip_id")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum(when(vehicle_matches, col("n_events"))).alias("n_matched"),
            count_if(vehicle_matches).alias("n_variants"),
            count("stored").alias("n_known"),
            count_if(vehicle_matches & (attributes == col("stored"))).alias(
                "n_agreeing"
            ),
        )
        .fillna(0, ["n_events", "n_matched"])
    )
    status_conditions = {
        "unknown_trip": col("n_known") == 0,
        "no_events": col("n_events") == 0,
        "vehicle_mismatch": col("n_matched") == 0,
        "conflicting": col("n_variants") > 1,
        "trip_differs": col("n_agreeing") == 0,
    }
    status = first_match(status_conditions, otherwise="consistent").alias("status")
    return trips.select("trip_id", "n_events", "n_matched", "n_variants", status)


def trip_states(
    trip: DataFrame, breadcrumb: DataFrame, stopevent: DataFrame
) -> DataFrame:
    """Return each trip with its counts of readings, stop events and rows in the joined view."""
    reading_counts = breadcrumb.groupBy("trip_id").agg(count("*").alias("n_readings"))
    event_counts = (
        event_variants(stopevent)
        .groupBy("trip_id", "vehicle_id")
        .agg(F.sum("n_events").alias("n_stop_events"), count("*").alias("n_view_rows"))
    )
    count_columns = ["n_readings", "n_stop_events", "n_view_rows"]
    return (
        trip.join(reading_counts, "trip_id", "left")
        .join(event_counts, ["trip_id", "vehicle_id"], "left")
        .select(*trip.columns, *count_columns)
        .fillna(0, count_columns)
    )
