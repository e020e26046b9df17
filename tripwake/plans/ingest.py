"""Ingest landed poll responses into snapshots and topics, and decode messages into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwake.analytics.feed_quality import snapshot_totals
from tripwake.jobs import landing
from tripwake.schemas import READING_COLUMNS, STOP_MESSAGE_FIELDS
from tripwake.sources import messages, snapshots
from tripwake.sources.tables import read_for_parsing, read_table
from tripwake.storage.outputs import read_journal
from tripwake.storage.scratch import new_scratch_path
from tripwake.streaming import publishers, receivers
from tripwake.streaming.subscription import Pace, subscribe_to_table

_DECODED_STOP_COLUMNS = """
    trip_id vehicle_id vehicle_number route_number train trip_number location_id direction
    stop_time arrive_time leave_time dwell door lift ons offs maximum_speed data_source
    schedule_status train_mileage pattern_distance location_distance x_coordinate y_coordinate
    service_key estimated_load""".split()


def snapshot_gather_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write fleet vehicles' poll responses to daily snapshots and return the snapshot entries."""
    out_dir = out_dir or new_scratch_path(spark, "snapshots")
    landing.gather_snapshots(
        read_for_parsing(spark, data_dir, "breadcrumb_responses"),
        read_table(spark, data_dir, "fleet"),
        f"{out_dir}/snapshots",
        f"{out_dir}/failed_polls",
    )
    snapshot_files = snapshots.read_snapshot_files(spark, f"{out_dir}/snapshots")
    return snapshots.explode_snapshot_entries(snapshot_files).selectExpr(
        "snapshot_date",
        "bigint(vehicle_key) AS vehicle_id",
        "n_records IS NOT NULL AS is_array",
        "n_records",
    )


def snapshot_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fleet vehicles' readings in each day's saved snapshots."""
    vehicle_snapshots = read_for_parsing(spark, data_dir, "vehicle_snapshots")
    return snapshot_totals(vehicle_snapshots, read_table(spark, data_dir, "fleet"))


def snapshot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten saved snapshots into one typed row per reading, to replay past days."""
    vehicle_snapshots = read_for_parsing(spark, data_dir, "vehicle_snapshots")
    return snapshots.explode_snapshots(vehicle_snapshots).selectExpr(
        "snapshot_id",
        "vehicle_key",
        "record_no",
        "well_formed",
        "event_no_trip AS trip_id",
        "tstamp",
        "meters",
        "gps_latitude AS latitude",
        "gps_longitude AS longitude",
    )


def breadcrumb_publish_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Publish one message per landed reading and return the topic's payloads with statistics."""
    out_dir = out_dir or new_scratch_path(spark, "publisher")
    publishers.publish_readings(
        subscribe_to_table(spark, data_dir, "breadcrumb_responses", out_dir, pace),
        read_table(spark, data_dir, "fleet"),
        f"{out_dir}/topic",
        f"{out_dir}/failed_polls",
    )
    published = messages.with_payload_stats(
        publishers.read_topic(spark, f"{out_dir}/topic")
    )
    return published.withColumnRenamed("polled_vehicle_id", "vehicle_id").select(
        "fetch_id",
        "record_no",
        "vehicle_id",
        "payload",
        "n_keys",
        "n_nulls",
        "act_time",
    )


def stop_page_dump_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scrape every trip table on fleet vehicles' pages into dated JSON records."""
    out_dir = out_dir or new_scratch_path(spark, "stop-records")
    landing.dump_stop_pages(
        read_for_parsing(spark, data_dir, "stop_pages"),
        read_table(spark, data_dir, "fleet"),
        f"{out_dir}/records",
        f"{out_dir}/failed_polls",
    )
    return landing.read_stop_records(spark, f"{out_dir}/records").drop(
        "poll_date", "fetched_at"
    )


def stop_page_publish_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Publish each page's first table and return the messages as a subscriber decodes them."""
    out_dir = out_dir or new_scratch_path(spark, "publisher")
    publishers.publish_stop_events(
        subscribe_to_table(spark, data_dir, "stop_pages", out_dir, pace),
        read_table(spark, data_dir, "fleet"),
        f"{out_dir}/topic",
        f"{out_dir}/failed_polls",
        first_table_only=True,
    )
    events = messages.decode_stop_events(
        publishers.read_topic(spark, f"{out_dir}/topic")
    )
    return events.selectExpr("fetch_id", "record_no AS row_no", *STOP_MESSAGE_FIELDS)


def message_journal_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append every raw reading message to a dated journal and return the journal's contents."""
    out_dir = out_dir or new_scratch_path(spark, "journal")
    subscription = subscribe_to_table(
        spark, data_dir, "breadcrumb_messages", out_dir, pace
    )
    receivers.journal(subscription, f"{out_dir}/journal")
    return read_journal(spark, f"{out_dir}/journal")


def breadcrumb_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode reading messages into typed columns and list any missing keys."""
    readings = messages.decode_readings(
        read_for_parsing(spark, data_dir, "breadcrumb_messages")
    )
    return readings.selectExpr(
        "message_id",
        "well_formed",
        *READING_COLUMNS,
        "tstamp",
        "array_join(absent_keys, ',') AS absent_keys",
    )


def stop_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stop-event messages into typed columns and list any fields that fail to cast."""
    events = messages.decode_stop_events(
        read_for_parsing(spark, data_dir, "stop_messages")
    )
    return messages.cast_stop_fields(events).selectExpr(
        "message_id",
        "well_formed",
        *_DECODED_STOP_COLUMNS,
        "array_join(bad_fields, ',') AS bad_fields",
    )
