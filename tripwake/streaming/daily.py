"""Daily job that loads the GPS reading and stop event feeds into the warehouse."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripwake.storage.warehouse import Warehouse
from tripwake.streaming.reading_loader import ReadingLoader
from tripwake.streaming.stop_loaders import StopEventLoader, TripEnricher
from tripwake.streaming.subscription import Pace, Subscription


def load_feeds(
    spark: SparkSession,
    reading_topic: str,
    stop_topic: str,
    warehouse: Warehouse,
    archive_dir: str,
    state_dir: str,
    files_per_batch: int | None = None,
) -> dict[str, dict[str, int]]:
    """Process both backlogs, refresh the view, and return each subscriber's totals.

    Readings load first because they create the trips that stop events enrich. Each subscriber
    has its own checkpoint under `state_dir`, so calling this again resumes an interrupted run.
    """

    def subscribe(topic: str, name: str) -> Subscription:
        return Subscription(
            spark, topic, f"{state_dir}/{name}", Pace(files_per_batch=files_per_batch)
        )

    subscribers = {
        "readings": ReadingLoader(
            subscribe(reading_topic, "readings"), warehouse, f"{archive_dir}/readings"
        ),
        "stop_events": StopEventLoader(
            subscribe(stop_topic, "stop_events"),
            warehouse,
            f"{archive_dir}/stop_events",
            f"{archive_dir}/stop_journal",
        ),
        "trip_updates": TripEnricher(
            subscribe(stop_topic, "trip_updates"),
            warehouse,
            f"{archive_dir}/trip_updates",
        ),
    }
    totals = {name: subscriber.run() for name, subscriber in subscribers.items()}
    warehouse.refresh_view()
    return totals
