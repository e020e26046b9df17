"""Live tables that are updated incrementally from readings, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when, window

from tripwake.functions.clock import (
    add_seconds,
    as_date,
    period_number,
    seconds_between,
)
from tripwake.functions.geo import CELL_COLUMNS, SERVICE_AREA
from tripwake.operators.sequences import Sequences, running
from tripwake.operators.tracks import is_slow, speeds_by_cell
from tripwake.operators.trajectory import timed_readings
from tripwake.schemas import ARRIVAL_ORDER_COLUMNS, TABLE_SCHEMAS
from tripwake.sources.messages import decode_readings
from tripwake.storage.scratch import cached
from tripwake.storage.table import PartitionSpec, Step, Table
from tripwake.streaming.subscription import Subscription


def track_latest_positions(subscription: Subscription, path: str) -> Table:
    """Maintain each vehicle's latest position in the service area from a topic of messages.

    Readings are ordered by event time, with ties broken by earliest arrival. The streaming
    state holds one row per vehicle.
    """
    positions_table = Table(
        subscription.spark,
        path,
        "vehicle_id bigint, message_id bigint, tstamp timestamp_ntz, "
        "latitude double, longitude double, trip_id bigint",
        key=["vehicle_id"],
        division=PartitionSpec.by_range("vehicle_id", bits=16),
    )
    latest_first = struct(
        (-period_number("tstamp", 1)).alias("age"),
        *ARRIVAL_ORDER_COLUMNS,
        "tstamp",
        col("gps_latitude").alias("latitude"),
        col("gps_longitude").alias("longitude"),
        col("event_no_trip").alias("trip_id"),
    )
    latest_df = (
        decode_readings(subscription.stream(spread_by="message_id"))
        .where("vehicle_id IS NOT NULL AND tstamp IS NOT NULL")
        .where(SERVICE_AREA.holds("gps_latitude", "gps_longitude"))
        .groupBy("vehicle_id")
        .agg(F.min(latest_first).alias("latest"))
        .select("vehicle_id", "latest.*")
    )
    return subscription.write_to(positions_table, latest_df)


def track_cell_speeds(
    subscription: Subscription,
    path: str,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
    cells_per_degree: int = 100,
) -> Table:
    """Maintain speed statistics per grid cell and sliding window from a topic of breadcrumb rows.

    Late rows are always included, so windows never close. Aggregates are therefore stored only in
    the table, not in streaming state. Each batch rewrites only the affected date partitions.
    """
    key_cols = ["window_start", *CELL_COLUMNS]
    speeds_table = Table(
        subscription.spark,
        path,
        "window_start timestamp_ntz, cell_y bigint, cell_x bigint, "
        "n_readings bigint, n_slow bigint, mean_speed double, min_speed double",
        key=key_cols,
        division=PartitionSpec.by_date("window_date", "window_start"),
    )

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(key_cols).agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_slow").alias("n_slow"),
            expr("sum(mean_speed * n_readings) / sum(n_readings)").alias("mean_speed"),
            F.min("min_speed").alias("min_speed"),
        )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        with cached(merge_aggregates(batch_df)) as incoming_df:
            existing_df = speeds_table.read_near(incoming_df).join(
                incoming_df, key_cols, "left_semi"
            )
            speeds_table.upsert(
                merge_aggregates(existing_df.unionByName(incoming_df)), step
            )

    readings_df = speeds_by_cell(
        subscription.stream(TABLE_SCHEMAS["breadcrumb"]), cells_per_degree
    )
    windowed_df = readings_df.select(
        window("tstamp", window_duration, slide_duration)["start"].alias(
            "window_start"
        ),
        *CELL_COLUMNS,
        lit(1).alias("n_readings"),
        is_slow().cast("int").alias("n_slow"),
        col("speed").alias("mean_speed"),
        col("speed").alias("min_speed"),
    )
    subscription.for_each_batch(windowed_df, process_batch)
    return speeds_table


def _merge_periods(periods_df: DataFrame, group_col: str) -> DataFrame:
    return (
        periods_df.groupBy("vehicle_id", group_col)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_no_position").alias("n_no_position"),
        )
        .drop(group_col)
    )


def _sessionize(periods_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each vehicle's periods that overlap or are at most `gap_seconds` apart."""
    is_new_session = seconds_between("reach", "started_at") > gap_seconds
    sequences = (
        Sequences.of(periods_df, ["vehicle_id"], ["started_at", "stored"])
        .scan(reach=running("max", "ended_at", own=False))
        .scan(session_no=running("sum", when(is_new_session, 1).otherwise(0)))
    )
    return _merge_periods(sequences.rows, "session_no")


def track_sessions(
    subscription: Subscription, path: str, gap_seconds: int = 600
) -> Table:
    """Maintain each vehicle's continuous reporting sessions from a topic of staged readings.

    A late reading can fill the gap between sessions, which are then merged. Readings in the same
    `gap_seconds` time bucket always share a session, so they are pre-aggregated before sorting.
    This leaves only a few rows per hour, even for a skewed vehicle id shared by many buses.
    """
    sessions_table = Table(
        subscription.spark,
        path,
        "vehicle_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "n_readings bigint, n_no_position bigint",
        division=PartitionSpec.by_date("end_date", "ended_at"),
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        with cached(_merge_periods(batch_df, "period")) as incoming_df:
            earliest_df = incoming_df.groupBy("vehicle_id").agg(
                F.min("started_at").alias("earliest")
            )
            min_date = as_date(add_seconds(F.min("earliest"), lit(-gap_seconds)))
            min_date = earliest_df.agg(min_date.cast("string")).first()[0]
            partitions = [
                day for day in sessions_table.contents() if min_date and day >= min_date
            ]
            existing_df = (
                sessions_table.read(partitions)
                .join(earliest_df, "vehicle_id")
                .where(seconds_between("ended_at", "earliest") <= gap_seconds)
                .withColumn("stored", lit(True))
                .drop("earliest")
            )
            merged_df = _sessionize(
                existing_df.unionByName(incoming_df, allowMissingColumns=True),
                gap_seconds,
            )
            sessions_table.upsert(
                merged_df, step, keys=existing_df.select("vehicle_id", "ended_at")
            )

    staged_df = subscription.stream(TABLE_SCHEMAS["staged_readings"]).where(
        "vehicle_id IS NOT NULL"
    )
    periods_df = timed_readings(staged_df).select(
        "vehicle_id",
        period_number("tstamp", gap_seconds).alias("period"),
        col("tstamp").alias("started_at"),
        col("tstamp").alias("ended_at"),
        lit(1).alias("n_readings"),
        expr("int(latitude IS NULL AND longitude IS NULL)").alias("n_no_position"),
    )
    subscription.for_each_batch(periods_df, process_batch)
    return sessions_table
