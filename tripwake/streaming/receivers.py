"""Consumers that treat payloads as opaque: journaling, draining, metrics and deduplication."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from tripwake.functions.clock import period_number, period_start, seconds_between
from tripwake.operators.sequences import Sequences, last_known, running
from tripwake.schemas import ARRIVAL_ORDER_COLUMNS, MESSAGE_SCHEMA
from tripwake.storage.outputs import write_journal
from tripwake.storage.scratch import cached
from tripwake.storage.table import PartitionSpec, Step, Table
from tripwake.streaming.subscription import Subscription, counted


def journal(subscription: Subscription, path: str) -> int:
    """Append every payload to the daily journal and return this run's message count."""
    return subscription.for_each_batch(
        counted(subscription.stream()),
        lambda batch, step: write_journal(batch, path, step),
    )


def append_raw_messages(subscription: Subscription, path: str) -> Table:
    """Append every message to a table unchanged."""
    return subscription.write_to(
        Table(subscription.spark, path, MESSAGE_SCHEMA), subscription.stream()
    )


def summarize_messages_by_vehicle(messages: DataFrame) -> DataFrame:
    """Return the message count and the first and last arrival times per polled vehicle."""
    return messages.groupBy("polled_vehicle_id").agg(
        count("*").alias("n_messages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def drain(subscription: Subscription, report_path: str) -> DataFrame:
    """Advance the subscription past its pending messages without reading their payloads.

    Writes only per-vehicle summaries of each batch to `report_path` and returns their totals.
    """
    summary_table = Table(
        subscription.spark,
        report_path,
        "polled_vehicle_id bigint, n_messages bigint, "
        "first_received timestamp_ntz, last_received timestamp_ntz",
    )
    subscription.for_each_batch(
        subscription.stream().select("polled_vehicle_id", "received_at"),
        lambda batch, step: summary_table.append(
            summarize_messages_by_vehicle(batch), step
        ),
    )
    return (
        summary_table.read()
        .groupBy("polled_vehicle_id")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
    )


def track_ingest_metrics(
    subscription: Subscription, topics: dict[str, str], path: str
) -> Table:
    """Upsert per-minute message and byte counts for each named topic into a table.

    The streaming state holds only one row per feed and minute, so late messages need not be dropped.
    """
    metrics_table = Table(
        subscription.spark,
        path,
        "feed string, minute_start timestamp_ntz, n_messages bigint, n_bytes bigint",
        key=["feed", "minute_start"],
        division=PartitionSpec.by_date("received_date", "minute_start"),
    )
    feed_streams = (
        replace(subscription, topic=topic).stream().withColumn("feed", lit(feed))
        for feed, topic in topics.items()
    )
    minute_metrics = (
        reduce(DataFrame.unionByName, feed_streams)
        .groupBy("feed", period_start("received_at", 60).alias("minute_start"))
        .agg(
            count("*").alias("n_messages"),
            F.sum(octet_length("payload")).alias("n_bytes"),
        )
    )
    return subscription.write_to(metrics_table, minute_metrics)


def with_running_total(metrics: DataFrame) -> DataFrame:
    """Add each feed's cumulative message count through the end of each minute."""
    feed_sequences = Sequences.of(metrics, ["feed"], ["minute_start"])
    return feed_sequences.scan(running_total=running("sum", "n_messages")).rows


def deduplicate_messages(
    subscription: Subscription, path: str, ttl_seconds: int = 3600
) -> Table:
    """Drop messages whose vehicle sent the same payload within the previous `ttl_seconds`.

    Every occurrence refreshes the TTL, including dropped duplicates, which rules out Spark's
    `dropDuplicatesWithinWatermark`. Payloads are tracked by SHA-256 digest. Only a payload's
    first occurrence in each tumbling window of `ttl_seconds` can be emitted, so duplicates are
    pre-aggregated per window.
    """
    spark = subscription.spark
    output_table = Table(
        spark,
        path,
        "message_id bigint, received_at timestamp_ntz, polled_vehicle_id bigint",
    )
    state_table = Table(
        spark,
        f"{subscription.state}/recent",
        "polled_vehicle_id bigint, digest binary, received_at timestamp_ntz",
    )

    digest = coalesce("digest", unhex(sha2("payload", 256)))
    period = period_number("received_at", ttl_seconds)

    def process_batch(batch: DataFrame, step: Step) -> None:
        occurrences = state_table.read().unionByName(batch, allowMissingColumns=True)
        payload_sequences = Sequences.of_distinct(
            occurrences.withColumns({"digest": digest, "period": period}),
            ["polled_vehicle_id", "digest"],
            ["period"],
            first=F.min(struct(*ARRIVAL_ORDER_COLUMNS)),
            last_seen=F.max("received_at"),
        )
        with cached(
            payload_sequences.scan(seen_before=last_known("last_seen", own=False)).rows
        ) as periods:
            is_expired = (
                seconds_between("seen_before", "first.received_at") > ttl_seconds
            )
            new_messages = periods.where(col("seen_before").isNull() | is_expired)
            output_table.append(
                new_messages.select("polled_vehicle_id", "first.*").dropna(), step
            )
            max_received_at = periods.agg(F.max("last_seen")).scalar()
            unexpired = periods.where(
                seconds_between("last_seen", max_received_at) <= ttl_seconds
            )
            state_table.replace(
                unexpired.withColumnRenamed("last_seen", "received_at"), step
            )

    subscription.for_each_batch(subscription.stream(), process_batch)
    return output_table
