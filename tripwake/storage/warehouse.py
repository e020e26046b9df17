"""Warehouse tables for trips, GPS readings and stop events, and the `trip_stop_events` view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripwake.operators.trips import (
    build_trip_inserts,
    trip_stop_events,
    build_trip_updates,
)
from tripwake.schemas import TABLE_SCHEMAS
from tripwake.sources.tables import table_path
from tripwake.storage.files import ManagedDirectory
from tripwake.storage.table import PartitionSpec, Step, Table

VIEW_NAME = "trip_stop_events"
VISIT_KEY = ["trip_id", "location_id", "stop_time"]


def partition_by_trip_range(column: str = "trip_id") -> PartitionSpec:
    """Partition by trip id range. Ids increase over time, so each load affects few partitions."""
    return PartitionSpec.by_range(column, bits=18)


def register_view(trip_df: DataFrame, stopevent_df: DataFrame) -> DataFrame:
    """Register each trip's distinct stop-event attributes as the temp view `trip_stop_events`."""
    trip_stop_events(trip_df, stopevent_df).createOrReplaceTempView(VIEW_NAME)
    return trip_df.sparkSession.table(VIEW_NAME)


class Warehouse:
    """The `trip`, `breadcrumb`, `stopevent` and `stop_visits` tables and quarantine directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

        def open_table(
            name: str, spec: PartitionSpec, key: Sequence[str] = ("trip_id",)
        ) -> Table:
            return Table(spark, f"{path}/{name}", TABLE_SCHEMAS[name], key, spec)

        self.trip = open_table("trip", partition_by_trip_range())
        self.breadcrumb = open_table(
            "breadcrumb", PartitionSpec.by_date("reading_date", "tstamp")
        )
        self.stopevent = open_table("stopevent", partition_by_trip_range())
        self.stop_visits = open_table(
            "stop_visits", partition_by_trip_range(), VISIT_KEY
        )

    @classmethod
    def starting_from(cls, spark: SparkSession, path: str, data_dir: str) -> Warehouse:
        """Open a warehouse, initializing missing tables from `data_dir` without copying data."""
        if not ManagedDirectory(spark, data_dir).names():
            raise FileNotFoundError(f"{data_dir} holds no tables")
        warehouse = cls(spark, path)
        for name, table in {
            **warehouse.tables(),
            "stop_visits": warehouse.stop_visits,
        }.items():
            if (
                not table.exists()
                and ManagedDirectory(spark, table_path(data_dir, name)).names()
            ):
                table.adopt(table_path(data_dir, name))
        return warehouse

    def tables(self) -> dict[str, Table]:
        """Return the tables included in a relational copy, in foreign key dependency order."""
        return {
            "trip": self.trip,
            "breadcrumb": self.breadcrumb,
            "stopevent": self.stopevent,
        }

    def insert_trips(
        self, readings_df: DataFrame, order_cols: Sequence[str], step: Step
    ) -> None:
        """Insert the trips in `readings_df` that are not yet in the `trip` table."""
        existing_df = self.trip.read_near(
            readings_df.selectExpr("event_no_trip AS trip_id")
        )
        self.trip.append(
            build_trip_inserts(readings_df, existing_df, order_cols),
            Step(step.job, step.number),
        )

    def enrich_trips(self, events_df: DataFrame, step: Step) -> None:
        """Update trips with the route, service key and direction from matching stop events."""
        self.trip.upsert(
            build_trip_updates(events_df, self.trip.read_near(events_df)), step
        )

    def quarantine(self, name: str) -> str:
        """Return the quarantine path for records rejected by the named job or table."""
        return f"{self.path}/quarantine/{name}"

    def refresh_view(self) -> DataFrame:
        return register_view(self.trip.read(), self.stopevent.read())
