"""Live tables maintained by streaming queries over the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwake.sources.tables import table_path
from tripwake.storage.scratch import new_scratch_path
from tripwake.streaming import feed_join, live_tables, receivers, trip_state
from tripwake.streaming.subscription import Pace, Subscription, subscribe_to_table


def _prepare_stream(
    spark: SparkSession, data_dir: str, table: str, out_dir: str | None, pace: Pace
) -> tuple[Subscription, str]:
    out_dir = out_dir or new_scratch_path(spark, "live")
    return subscribe_to_table(spark, data_dir, table, out_dir, pace), f"{out_dir}/table"


def stream_ingest_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count the messages and bytes received per minute on both topics."""
    readings, path = _prepare_stream(
        spark, data_dir, "breadcrumb_messages", out_dir, pace
    )
    topics = {
        "breadcrumb": readings.topic,
        "stop_event": table_path(data_dir, "stop_messages"),
    }
    return receivers.with_running_total(
        receivers.track_ingest_metrics(readings, topics, path).read()
    )


def stream_redelivery_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate reading messages by payload within a one-hour window."""
    messages, path = _prepare_stream(
        spark, data_dir, "breadcrumb_messages", out_dir, pace
    )
    return receivers.deduplicate_messages(messages, path).read()


def stream_latest_position(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track each vehicle's latest known position."""
    messages, path = _prepare_stream(
        spark, data_dir, "breadcrumb_messages", out_dir, pace
    )
    return live_tables.track_latest_positions(messages, path).read()


def stream_live_speeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Emit each reading's speed and imputed position on arrival, separating out late readings."""
    readings, path = _prepare_stream(spark, data_dir, "staged_readings", out_dir, pace)
    return trip_state.emit_live_speeds(readings, path).read()


def stream_cell_speed_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Aggregate speeds per grid cell over 15-minute sliding windows for a congestion map."""
    readings, path = _prepare_stream(spark, data_dir, "breadcrumb", out_dir, pace)
    return live_tables.track_cell_speeds(readings, path).read()


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Sessionize each vehicle's readings into periods of continuous reporting."""
    readings, path = _prepare_stream(spark, data_dir, "staged_readings", out_dir, pace)
    return live_tables.track_sessions(readings, path).read()


def stream_stop_reading_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    slack_seconds: int = feed_join.ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Join each stop event to the readings its bus sent while at the stop."""
    stop_events, path = _prepare_stream(spark, data_dir, "stop_messages", out_dir, pace)
    readings_topic = table_path(data_dir, "breadcrumb_messages")
    return feed_join.join_stops_with_readings(
        stop_events, readings_topic, path, slack_seconds=slack_seconds
    ).read()


def stream_delay_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Raise and clear alerts for trips over five minutes late at three consecutive stops."""
    visits, path = _prepare_stream(spark, data_dir, "stop_visits", out_dir, pace)
    return trip_state.emit_delay_alerts(visits, path).read()
