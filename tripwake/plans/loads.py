"""Subscriber jobs that load a warehouse seeded from the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwake.analytics.integrity import trip_states
from tripwake.jobs import repairs
from tripwake.jobs.export import Exporter, RecordingTarget
from tripwake.jobs.stop_dump import load_stop_dump
from tripwake.jobs.validation import validate_reading_messages, validate_stop_messages
from tripwake.operators import stop_rules
from tripwake.operators.reading_rules import OK, SINGLE_DAY, UNCHECKED
from tripwake.plans.ingest import stop_page_dump_job
from tripwake.sources.tables import read_for_parsing, read_table, table_path
from tripwake.storage.scratch import new_scratch_path
from tripwake.storage.warehouse import Warehouse
from tripwake.streaming import publishers
from tripwake.streaming.daily import load_feeds
from tripwake.streaming.reading_loader import ReadingLoader
from tripwake.streaming.stop_loaders import StopEventLoader, TripEnricher
from tripwake.streaming.subscription import Pace, subscribe_to_table
from tripwake.streaming.visit_loader import VisitLoader, get_service_dates


def _open_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[str, Warehouse]:
    out_dir = out_dir or new_scratch_path(spark, "load")
    return out_dir, Warehouse.starting_from(spark, f"{out_dir}/warehouse", data_dir)


def breadcrumb_load_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Validate, transform, load and archive the reading stream; return the inserted readings."""
    out_dir, warehouse = _open_warehouse(spark, data_dir, out_dir)
    subscription = subscribe_to_table(
        spark, data_dir, "breadcrumb_messages", out_dir, pace
    )
    ReadingLoader(subscription, warehouse, f"{out_dir}/archive").run()
    return warehouse.breadcrumb.read_added()


def breadcrumb_load_single_day_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Load only the stream's first service day, including readings without a position."""
    out_dir, warehouse = _open_warehouse(spark, data_dir, out_dir)
    subscription = subscribe_to_table(
        spark, data_dir, "breadcrumb_messages", out_dir, pace
    )
    ReadingLoader(subscription, warehouse, rules=SINGLE_DAY).run()
    return warehouse.breadcrumb.read_added()


def breadcrumb_load_unchecked_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Load all parseable readings, fill missing coordinates with 0.0 and keep the staged CSV."""
    out_dir, warehouse = _open_warehouse(spark, data_dir, out_dir)
    subscription = subscribe_to_table(
        spark, data_dir, "breadcrumb_messages", out_dir, pace
    )
    ReadingLoader(
        subscription,
        warehouse,
        f"{out_dir}/archive",
        UNCHECKED,
        codec="none",
        unknown_position=0.0,
    ).run()
    return warehouse.breadcrumb.read_added()


def stop_event_load_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Validate, load, journal and archive the stop-event stream; return the inserted events."""
    out_dir, warehouse = _open_warehouse(spark, data_dir, out_dir)
    subscription = subscribe_to_table(spark, data_dir, "stop_messages", out_dir, pace)
    StopEventLoader(
        subscription, warehouse, f"{out_dir}/archive", f"{out_dir}/journal"
    ).run()
    return warehouse.stopevent.read_added()


def trip_enrich_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Enrich trips with route, service key and direction from stop events; return all trips."""
    out_dir, warehouse = _open_warehouse(spark, data_dir, out_dir)
    subscription = subscribe_to_table(spark, data_dir, "stop_messages", out_dir, pace)
    TripEnricher(subscription, warehouse, f"{out_dir}/archive").run()
    return warehouse.trip.read()


def quarantine_replay_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the readings, then replay those that failed date validation; return all readings."""
    out_dir, warehouse = _open_warehouse(spark, data_dir, out_dir)
    breadcrumb_load_job(spark, data_dir, out_dir)
    repairs.replay_misdated(warehouse, f"{out_dir}/archive")
    return warehouse.breadcrumb.read()


def archive_rebuild_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load readings, use the archive to rebuild trips split by flushes, and return all readings."""
    out_dir, warehouse = _open_warehouse(spark, data_dir, out_dir)
    breadcrumb_load_job(spark, data_dir, out_dir)
    repairs.rebuild_from_archive(warehouse, f"{out_dir}/archive")
    return warehouse.breadcrumb.read()


def stop_dump_load_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scrape all trip tables into dated records and load them; return the inserted events."""
    out_dir, warehouse = _open_warehouse(spark, data_dir, out_dir)
    stop_page_dump_job(spark, data_dir, out_dir)
    return load_stop_dump(f"{out_dir}/records", warehouse)


def stop_visit_load_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Load and return full stop events as visits, with service dates from their trips' readings."""
    out_dir, warehouse = _open_warehouse(spark, data_dir, out_dir)
    messages = read_for_parsing(spark, data_dir, "breadcrumb_messages")
    readings = validate_reading_messages(messages, keep_payload=False)
    service_dates = get_service_dates(readings.where(readings.reason == OK))
    subscription = subscribe_to_table(spark, data_dir, "stop_messages", out_dir, pace)
    loader = VisitLoader(subscription, warehouse, service_dates)
    loader.run()
    return loader.loaded_visits().drop("visit_id")


def stop_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip enrichment events, with vehicles and routes backfilled from later events."""
    validated = validate_stop_messages(
        read_for_parsing(spark, data_dir, "stop_messages"), keep_payload=False
    )
    accepted = validated.where(validated.reason == OK)
    events = stop_rules.to_stop_events(accepted, stop_rules.FOR_ENRICHING)
    backfilled = stop_rules.backfill_from_later_events(events)
    return backfilled.select("message_id", "flush_no", *stop_rules.STOPEVENT_COLUMNS)


def _run_daily_load(
    spark: SparkSession, topics: list[str], out_dir: str, warehouse: Warehouse
) -> DataFrame:
    load_feeds(spark, *topics, warehouse, f"{out_dir}/archive", f"{out_dir}/state")
    return trip_states(*(table.read() for table in warehouse.tables().values()))


def feeds_to_warehouse_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all three subscribers against one warehouse and report the state of every trip."""
    topics = [
        table_path(data_dir, name) for name in ("breadcrumb_messages", "stop_messages")
    ]
    return _run_daily_load(spark, topics, *_open_warehouse(spark, data_dir, out_dir))


def warehouse_export_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export once before the daily load and twice after it; return the rows exported per run."""
    out_dir, warehouse = _open_warehouse(spark, data_dir, out_dir)
    target = RecordingTarget(spark, f"{out_dir}/sent")
    exporter = Exporter(warehouse, target, f"{out_dir}/export_state")
    if not exporter.n_finished():
        exporter.run()
    feeds_to_warehouse_job(spark, data_dir, out_dir)
    while exporter.n_finished() < 3:
        exporter.run()
    return target.sent.read()


def polls_to_warehouse_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both services' raw poll responses, load the topics and report every trip's state."""
    out_dir, warehouse = _open_warehouse(spark, data_dir, out_dir)
    fleet = read_table(spark, data_dir, "fleet")
    sources = {
        "breadcrumb_responses": publishers.publish_readings,
        "stop_pages": publishers.publish_stop_events,
    }
    for name, publish in sources.items():
        subscription = subscribe_to_table(spark, data_dir, name, f"{out_dir}/{name}")
        publish(
            subscription,
            fleet,
            f"{out_dir}/{name}/topic",
            f"{out_dir}/{name}/failed_polls",
        )
    return _run_daily_load(
        spark, [f"{out_dir}/{name}/topic" for name in sources], out_dir, warehouse
    )
