"""Fleet utilisation reports based on the span between each trip's first and last reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from tripwake.functions.clock import as_date, seconds_between, interval_to_seconds
from tripwake.operators.quantiles import median, ranked_values
from tripwake.operators.sequences import Sequences, running
from tripwake.operators.tracks import trip_spans
from tripwake.operators.trips import routed_trips
from tripwake.storage.scratch import materialize


def longest_trips(breadcrumb: DataFrame, trip: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` trips by duration per route and direction, with the group's median."""
    route_keys = ["route_id", "direction"]
    duration = seconds_between("started_at", "ended_at").alias("duration_seconds")
    spans = trip_spans(breadcrumb).join(routed_trips(trip), "trip_id")
    spans = materialize(
        spans.select(*route_keys, "trip_id", "started_at", duration), "spans"
    )
    median_durations = (
        ranked_values(spans, route_keys, "duration_seconds")
        .groupBy(route_keys)
        .agg(median("duration_seconds").alias("median_seconds"))
    )
    rank_window = Window.partitionBy(route_keys).orderBy(
        desc("duration_seconds"), "trip_id"
    )
    return (
        spans.withColumn("trip_rank", row_number().over(rank_window))
        .where(col("trip_rank") <= top_n)
        .join(median_durations, route_keys)
        .select(
            *route_keys,
            col("trip_rank").cast("bigint"),
            "trip_id",
            "started_at",
            "duration_seconds",
            "median_seconds",
        )
    )


def daily_usage(breadcrumb: DataFrame, trip: DataFrame) -> DataFrame:
    """Compute busy and idle time per vehicle and trip start date.

    Overlapping time is counted once. `n_overlapping` counts trips that started before an earlier
    trip ended.
    """
    vehicle_day_keys = ["vehicle_id", "usage_date"]
    vehicles = trip.where("vehicle_id IS NOT NULL").select("trip_id", "vehicle_id")
    spans = (
        trip_spans(breadcrumb)
        .join(vehicles, "trip_id")
        .withColumn("usage_date", as_date("started_at"))
    )
    busy_time = expr(
        "sum(greatest(ended_at, busy_until) - greatest(started_at, busy_until))"
    )
    return (
        Sequences.of(
            materialize(spans, "spans"), vehicle_day_keys, ["started_at", "trip_id"]
        )
        .scan(busy_until=running("max", "ended_at", own=False))
        .rows.groupBy(vehicle_day_keys)
        .agg(
            count("*").alias("n_trips"),
            F.min("started_at").alias("first_start"),
            F.max("ended_at").alias("last_end"),
            interval_to_seconds(busy_time).alias("busy_seconds"),
            interval_to_seconds(
                F.max("ended_at") - F.min("started_at") - busy_time
            ).alias("idle_seconds"),
            expr("count_if(started_at < busy_until)").alias("n_overlapping"),
        )
    )


def trips_in_service(breadcrumb: DataFrame) -> DataFrame:
    """Count active trips as of each timestamp at which a trip starts or ends."""
    changes = (
        trip_spans(breadcrumb)
        .where("started_at < ended_at")
        .selectExpr(
            "stack(2, started_at, 1, 0, ended_at, 0, 1) AS (tstamp, started, ended)"
        )
        .groupBy("tstamp")
        .agg(F.sum("started").alias("n_started"), F.sum("ended").alias("n_ended"))
    )
    timeline = Sequences.of(materialize(changes, "changes"), [], ["tstamp"])
    return timeline.scan(n_active=running("sum", expr("n_started - n_ended"))).rows
