"""Incrementally export the warehouse to a relational target.

The state directory holds a mirror of the target's data. Each export diffs the warehouse against
the mirror for the partitions that changed since the last export, and sends the differences.
"""

from __future__ import annotations

from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripwake.jobs.maintenance import (
    validate_stop_events,
    validate_readings,
    validate_trips,
)
from tripwake.schemas import TABLE_SCHEMAS
from tripwake.session import run_in_parallel
from tripwake.storage.files import VersionedDocument
from tripwake.storage.table import Step, Table
from tripwake.storage.warehouse import Warehouse
from tripwake.storage.worklist import Worklist

_CHANGE_SCHEMA = (
    f"table_name string, action string, {TABLE_SCHEMAS['trip']}, "
    "tstamp timestamp_ntz, latitude double, longitude double, speed double"
)
_COLUMN_RENAMES = {"vehicle_number": "vehicle_id", "route_number": "route_id"}


class Target(Protocol):
    def send(self, table_name: str, df: DataFrame, step: Step) -> None:
        """Apply a table's rows according to their `action`, atomically and once per step."""


def _as_changes(table_name: str, df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(_COLUMN_RENAMES).withColumn(
        "table_name", lit(table_name)
    )


class RecordingTarget:
    """A target that only appends rows to a change log for another tool to apply."""

    def __init__(self, spark: SparkSession, path: str):
        self.sent = Table(spark, path, f"run_no int, {_CHANGE_SCHEMA}")

    def send(self, table_name: str, df: DataFrame, step: Step) -> None:
        changes = _as_changes(table_name, df).withColumn("run_no", lit(step.number))
        self.sent.append(changes.to(self.sent.schema), step)


class Exporter:
    """Runs incremental exports from one warehouse to one target."""

    def __init__(self, warehouse: Warehouse, target: Target, state: str):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.target = target
        self._mirror = Warehouse(self.spark, f"{state}/mirror")
        self._changes = Worklist(
            self.spark,
            f"{state}/changes",
            _CHANGE_SCHEMA,
            remembered="table_name string",
        )
        self._compared = VersionedDocument(self.spark, f"{state}/compared")
        self._held = {}
        for name, table in warehouse.tables().items():
            path = f"{state}/held/{name}"
            schema = f"{TABLE_SCHEMAS[name]}, reason string"
            self._held[name] = Table(self.spark, path, schema, division=table.division)

    def run(self) -> dict[str, int]:
        """Export new rows and updated trips, trips first, and return the row count per table.

        Rows that would violate the trip primary key, a domain constraint or the foreign key to a
        trip are deferred until they are valid. Nothing is deleted. Rerunning an interrupted export
        sends only the remaining changes.
        """
        manifests = {
            name: table.contents() for name, table in self.warehouse.tables().items()
        }
        exported_df = self._changes.run(
            lambda: self._find_changes(manifests), self._send
        )
        self._compared.update(manifests)
        return dict(sorted(exported_df.groupBy("table_name").count().collect()))

    def n_finished(self) -> int:
        return self._changes.n_finished()

    def held_back(self) -> DataFrame:
        """Return the deferred rows with their `table_name` and `reason`."""
        return _union_by_name(
            _as_changes(name, table.read()) for name, table in self._held.items()
        )

    def _changed_partitions(
        self, name: str, current: dict[str, list[str]]
    ) -> set[str] | None:
        """Return the partitions changed since the last export, or None (all) on the first run."""
        previous = self._compared.latest()[1].get(name)
        if previous is None:
            return None
        return {
            key
            for key in current.keys() | previous.keys()
            if current.get(key) != previous.get(key)
        }

    def _find_changes(self, manifests: dict[str, dict]) -> DataFrame:
        source = self.warehouse
        changed_partitions = {
            name: self._changed_partitions(name, manifest)
            for name, manifest in manifests.items()
        }
        trips = validate_trips(source.trip.read(changed_partitions["trip"]))
        if changed_partitions["trip"]:
            valid_trips = trips.where("reason IS NULL")
            unblocked_readings = (
                self._held["breadcrumb"]
                .read()
                .join(valid_trips, "trip_id", "left_semi")
            )
            changed_partitions["breadcrumb"] |= source.breadcrumb.partitions_of(
                unblocked_readings
            )
        readings = source.breadcrumb.read(changed_partitions["breadcrumb"])
        parent_trips = validate_trips(source.trip.read_near(readings)).where(
            "reason IS NULL"
        )
        validated_dfs = {
            "trip": trips,
            "breadcrumb": validate_readings(readings, parent_trips),
            "stopevent": validate_stop_events(
                source.stopevent.read(changed_partitions["stopevent"])
            ),
        }

        def diff_table(name: str) -> DataFrame:
            if changed_partitions[name] != set():
                deferred_df = validated_dfs[name].where("reason IS NOT NULL")
                self._held[name].replace(
                    deferred_df, partitions=changed_partitions[name]
                )
            mirror = self._mirror.tables()[name]
            exported_df = mirror.read(changed_partitions[name])
            pending_df = (
                validated_dfs[name].where("reason IS NULL").select(exported_df.columns)
            )
            if mirror.exists():
                pending_df = pending_df.exceptAll(exported_df)
            if name == "trip":
                updates = exported_df.selectExpr("trip_id", "'update' AS action")
                pending_df = pending_df.join(updates, "trip_id", "left")
            return _as_changes(name, pending_df)

        diff_tasks = (lambda name=name: diff_table(name) for name in validated_dfs)
        return _union_by_name(run_in_parallel(self.spark, *diff_tasks)).fillna(
            {"action": "insert"}
        )

    def _send(self, changes: DataFrame, step: Step) -> None:
        for name, mirror in self._mirror.tables().items():
            table_columns = (
                col(_COLUMN_RENAMES.get(column, column)).alias(column)
                for column in mirror.schema.names
            )
            table_changes = changes.where(col("table_name") == name).select(
                "action", *table_columns
            )
            self.target.send(
                name, table_changes, Step(f"{step.job}-{name}", step.number)
            )
            (mirror.upsert if name == "trip" else mirror.append)(table_changes, step)


def _union_by_name(dfs) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
