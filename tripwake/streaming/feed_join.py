"""Join the two live topics to find the readings that a bus sent while it was at a stop.

Spark's built-in stream-stream join silently drops messages behind the watermark, and keeps a
hot key in a single state partition. This module stores the join state in a table partitioned by
hour instead, and runs a regular salted join between each micro-batch and the surrounding hours.
"""

from __future__ import annotations

import logging
import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from tripwake.functions.clock import period_number, seconds_between
from tripwake.functions.numbers import integer_text
from tripwake.operators.joins import lookup_join
from tripwake.session import run_in_parallel
from tripwake.sources.messages import decode_readings, decode_stop_events
from tripwake.storage.files import VersionedDocument
from tripwake.storage.scratch import materialize
from tripwake.storage.table import PartitionSpec, Step, Table
from tripwake.streaming.subscription import Subscription

log = logging.getLogger(__name__)

ALLOWED_LATENESS_SECONDS = 6 * 3600
_SPAN_SECONDS = 3600
# The range join bins times of day into slots that wrap around after more than a service day. A
# reading is compared only with stop events in its slot, and no event explodes past _NUM_SLOTS rows.
_SLOT_SECONDS = 64
_NUM_SLOTS = 2048
_JOIN_STATE_SCHEMA = (
    "feed string, batch_no bigint, message_id bigint, received_at timestamp_ntz, hour bigint, "
    "trip_id bigint, vehicle_number bigint, arrive_time bigint, leave_time bigint, act_time int, "
    "latitude double, longitude double"
)


def _slot(time_col: str) -> Column:
    return floor(col(time_col) / _SLOT_SECONDS)


def _union_joinable_messages(
    stop_messages_df: DataFrame, reading_messages_df: DataFrame
) -> DataFrame:
    """Decode and union both topics, dropping messages without usable join keys or times."""
    integer_cols = ("trip_id", "vehicle_number", "arrive_time", "leave_time")
    stops_df = decode_stop_events(stop_messages_df).select(
        lit("stop_event").alias("feed"),
        *("message_id", "received_at"),
        *(integer_text(name).alias(name) for name in integer_cols),
    )
    readings_df = decode_readings(reading_messages_df).selectExpr(
        *(
            "'breadcrumb' AS feed",
            "message_id",
            "received_at",
            "event_no_trip AS trip_id",
        ),
        *("vehicle_id AS vehicle_number", "act_time"),
        *("gps_latitude AS latitude", "gps_longitude AS longitude"),
    )
    return (
        stops_df.unionByName(readings_df, allowMissingColumns=True)
        .dropna(subset=["trip_id", "vehicle_number"])
        .where("arrive_time <= leave_time OR act_time IS NOT NULL")
        .withColumn("hour", period_number("received_at", _SPAN_SECONDS))
    )


def _join_new_messages(
    messages_df: DataFrame, batch_no: int, within_seconds: int
) -> DataFrame:
    """Join readings to stop events, keeping pairs with at least one message from this batch."""
    join_keys = ["trip_id", "vehicle_number", "slot"]
    first_slot = _slot("arrive_time")
    slots = sequence(
        first_slot, least(_slot("leave_time"), first_slot + _NUM_SLOTS - 1)
    )
    stop_struct = struct(
        "message_id", "received_at", "batch_no", "arrive_time", "leave_time"
    )
    stops_df = (
        messages_df.where("feed = 'stop_event'")
        .withColumn("slot", explode(slots))
        .withColumn("slot", pmod("slot", _NUM_SLOTS))
        .select(*join_keys, stop_struct.alias("stop"))
    )
    readings_df = messages_df.where("feed = 'breadcrumb'").withColumn(
        "slot", pmod(_slot("act_time"), _NUM_SLOTS)
    )
    return (
        lookup_join(readings_df, stops_df, join_keys, salt_by="message_id", how="inner")
        .where("act_time BETWEEN stop.arrive_time AND stop.leave_time")
        .where(
            F.abs(seconds_between("received_at", "stop.received_at")) <= within_seconds
        )
        .where(greatest("batch_no", "stop.batch_no") == batch_no)
        .selectExpr(
            "stop.message_id AS stop_message_id",
            "message_id AS reading_message_id",
            "*",
        )
    )


def late_messages_table(stop_subscription: Subscription) -> Table:
    """Return the table of messages that arrived after potential matches were evicted from state."""
    schema = "feed string, message_id bigint, received_at timestamp_ntz"
    return Table(stop_subscription.spark, f"{stop_subscription.state}/late", schema)


def join_stops_with_readings(
    stop_subscription: Subscription,
    reading_topic: str | DataFrame,
    path: str,
    within_seconds: int = 3600,
    slack_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> Table:
    """Join stop events to the same trip and bus's readings during the stop, and append the pairs.

    Both messages must be received at most `within_seconds` apart. A message is evicted from state
    once both topics are more than `within_seconds` plus `slack_seconds` ahead of it. A backlog is
    fully processed before any eviction, so its file order does not matter. Late messages are
    joined with the remaining state, counted in the log and recorded in `late_messages_table`.
    """
    spark = stop_subscription.spark
    state_dir = stop_subscription.state
    output_table = Table(
        spark,
        path,
        "stop_message_id bigint, reading_message_id bigint, trip_id bigint, "
        "act_time int, latitude double, longitude double",
    )
    state_table = Table(
        spark,
        f"{state_dir}/recent",
        _JOIN_STATE_SCHEMA,
        division=PartitionSpec.by_column("hour", "bigint"),
    )
    watermark_store = VersionedDocument(spark, f"{state_dir}/clock")
    within_hours = math.ceil(within_seconds / _SPAN_SECONDS)

    def evict_expired_state() -> None:
        max_hours = watermark_store.latest()[1].get("newest", {})
        if len(max_hours) == 2:
            cutoff_hour = (
                min(max_hours.values())
                - within_hours
                - math.ceil(slack_seconds / _SPAN_SECONDS)
            )
            watermark_store.update({"first_kept": cutoff_hour})
            state_table.forget(lambda hour: int(hour) < cutoff_hour)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        incoming_df = materialize(
            batch_df.withColumn("batch_no", lit(step.number)), "arrived"
        )
        hourly_counts = incoming_df.groupBy("feed", "hour").count().collect()
        partitions = {
            str(hour + offset)
            for _, hour, _ in hourly_counts
            for offset in range(-within_hours, within_hours + 1)
        }
        state_df = state_table.read(partitions).where(col("batch_no") < step.number)
        joined_df = _join_new_messages(
            state_df.unionByName(incoming_df), step.number, within_seconds
        )
        run_in_parallel(
            spark,
            lambda: output_table.append(joined_df, step),
            lambda: state_table.append(incoming_df, step),
        )

        watermarks = watermark_store.latest()[1]
        late_cutoff = watermarks.get("first_kept", -math.inf) + within_hours
        max_hours = watermarks.get("newest", {})
        if n_late := sum(
            count for _, hour, count in hourly_counts if hour < late_cutoff
        ):
            log.warning("%d messages came too late to meet all their partners", n_late)
            late_messages_table(stop_subscription).append(
                incoming_df.where(col("hour") < late_cutoff), step
            )
        for feed, hour, _ in hourly_counts:
            max_hours[feed] = max(hour, max_hours.get(feed, hour))
        watermark_store.update({"newest": max_hours})
        if stop_subscription.pace.every:
            evict_expired_state()

    subscriptions = stop_subscription, replace(stop_subscription, topic=reading_topic)
    stop_subscription.for_each_batch(
        _union_joinable_messages(
            *(sub.stream(spread_by="message_id") for sub in subscriptions)
        ),
        process_batch,
    )
    evict_expired_state()
    return output_table
