"""Data quality: message validation, feed and sensor health, and warehouse constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwake.analytics import feed_quality, integrity, sensor_quality
from tripwake.jobs.validation import (
    validate_reading_messages,
    validate_stop_messages,
    write_validation_results,
)
from tripwake.session import run_in_parallel
from tripwake.sources.tables import read_for_parsing, read_table, read_tables
from tripwake.storage.scratch import new_scratch_path

_FEED_TABLES = {"breadcrumb": "breadcrumb_messages", "stop_event": "stop_messages"}


def _store_verdicts(
    spark: SparkSession, verdicts: DataFrame, out_dir: str | None
) -> DataFrame:
    path = f"{out_dir or new_scratch_path(spark, 'verdicts')}/messages"
    return write_validation_results(verdicts, path).select(
        "message_id", "flush_no", "reason"
    )


def breadcrumb_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate reading messages and write accepted and rejected records separately."""
    messages = read_for_parsing(spark, data_dir, "breadcrumb_messages")
    return _store_verdicts(spark, validate_reading_messages(messages), out_dir)


def stop_event_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate stop-event messages and write accepted and rejected records separately."""
    messages = read_for_parsing(spark, data_dir, "stop_messages")
    return _store_verdicts(spark, validate_stop_messages(messages), out_dir)


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's accepted and rejected messages per day and reason."""
    readings, stop_events = (
        read_for_parsing(spark, data_dir, name) for name in _FEED_TABLES.values()
    )
    validation_results = run_in_parallel(
        spark,
        lambda: validate_reading_messages(readings, keep_payload=False),
        lambda: validate_stop_messages(stop_events, keep_payload=False),
    )
    return feed_quality.reject_counts(dict(zip(_FEED_TABLES, validation_results)))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and JSON types per feed and day."""
    feeds = {
        feed: read_for_parsing(spark, data_dir, name)
        for feed, name in _FEED_TABLES.items()
    }
    return feed_quality.schema_drift(feeds)


def fleet_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per vehicle and day, including non-reporting and unlisted vehicles."""
    return feed_quality.daily_coverage(
        *read_tables(spark, data_dir, "fleet", *_FEED_TABLES.values())
    )


def orphan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings and stop events whose trip is missing from the trip table."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("breadcrumb", "stopevent")
    }
    return integrity.orphan_trips(tables, read_table(spark, data_dir, "trip"))


def enum_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid service keys and directions in the warehouse."""
    tables = {name: read_table(spark, data_dir, name) for name in ("trip", "stopevent")}
    return integrity.domain_violations(tables)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each trip has zero, one or multiple rows in the joined view."""
    return integrity.reconcile(*read_tables(spark, data_dir, "trip", "stopevent"))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and lateness of out-of-order readings per vehicle."""
    return sensor_quality.late_arrivals(read_table(spark, data_dir, "staged_readings"))


def odometer_gps_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find odometer deltas that are negative or inconsistent with the GPS distance."""
    return sensor_quality.odometer_faults(
        read_table(spark, data_dir, "staged_readings")
    )


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps of over a minute in which a trip had no valid position."""
    return sensor_quality.signal_gaps(read_table(spark, data_dir, "breadcrumb"))


def gps_quality_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's GPS quality per service day."""
    return sensor_quality.gps_quality(read_table(spark, data_dir, "staged_readings"))
