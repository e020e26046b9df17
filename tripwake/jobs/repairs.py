"""Repair trips using the reading loader's archive and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripwake.operators import reading_rules
from tripwake.operators.reading_rules import ANY_DATE, OK
from tripwake.operators.trajectory import rebuild_across_flushes
from tripwake.schemas import ARRIVAL_ORDER_COLUMNS, MESSAGE_SCHEMA
from tripwake.storage.outputs import read_output
from tripwake.storage.scratch import materialize
from tripwake.storage.staging import archive_readings, read_archived_readings
from tripwake.storage.table import PartitionSpec, Step
from tripwake.storage.warehouse import Warehouse
from tripwake.storage.worklist import Worklist


def rebuild_from_archive(
    warehouse: Warehouse, archive_path: str, trips: DataFrame | None = None
) -> None:
    """Recompute complete trips from the archive, optionally only the `trip_id`s in `trips`.

    A subscriber fills positions and computes speeds within a single flush. This job uses all of a
    trip's accepted readings and upserts the results by trip id and timestamp.
    """
    archived_df = read_archived_readings(
        warehouse.spark, archive_path, with_arrival=True
    )
    if trips is not None:
        trip_ids = trips.select(col("trip_id").alias("event_no_trip")).distinct()
        archived_df = archived_df.join(trip_ids, "event_no_trip", "left_semi")
    archived_df = materialize(
        archived_df.withColumnRenamed("step", "draft"), "archived"
    )
    rebuilt_df = materialize(
        rebuild_across_flushes(archived_df, keep=["draft"]), "rebuilt"
    )
    warehouse.breadcrumb.upsert(rebuilt_df, keys=rebuilt_df.select("trip_id", "tstamp"))


def _get_replay_worklist(warehouse: Warehouse) -> Worklist:
    partition_spec = PartitionSpec.by_date("received_date", "received_at")
    schema = f"{MESSAGE_SCHEMA}, reason string"
    return Worklist(warehouse.spark, f"{warehouse.path}/replay", schema, partition_spec)


def get_quarantined_readings(warehouse: Warehouse) -> DataFrame:
    """Return one row per rejected reading message, with its `reason`.

    `replayed` is 'ok' if the message has since been recovered, the rule it failed on replay, or
    null if it has not been replayed.
    """
    path = warehouse.quarantine("readings")
    rejected_df = read_output(
        warehouse.spark, path, "parquet", f"{MESSAGE_SCHEMA}, reason string"
    )
    replay_results = (
        _get_replay_worklist(warehouse)
        .items.read()
        .selectExpr(*ARRIVAL_ORDER_COLUMNS, "reason AS replayed")
    )
    return rejected_df.join(replay_results, list(ARRIVAL_ORDER_COLUMNS), "left")


def replay_misdated(warehouse: Warehouse, archive_path: str) -> dict[str, int]:
    """Load quarantined readings that failed only the date check; return this run's outcome counts.

    A message that arrives a day late is rejected; if it is first in its flush, all the others are
    rejected instead. Each is replayed once. Those that pass the remaining rules are archived, and
    their trips are rebuilt from the archive so that speeds use the correct adjacent readings.
    """
    replay_worklist = _get_replay_worklist(warehouse)

    def screen_messages(messages: DataFrame) -> DataFrame:
        return reading_rules.screen(
            messages.select(*ARRIVAL_ORDER_COLUMNS, "polled_vehicle_id", "payload")
        )

    def revalidate_pending() -> DataFrame:
        misdated_df = get_quarantined_readings(warehouse).where("reason = 'other_date'")
        pending_df = misdated_df.where("replayed IS NULL")
        return reading_rules.assign_verdicts(screen_messages(pending_df), ANY_DATE)

    def recover_readings(messages: DataFrame, step: Step) -> None:
        readings = materialize(
            screen_messages(messages.where(col("reason") == OK)), "recovered"
        )
        archive_readings(readings, archive_path, step, with_arrival=True)
        warehouse.insert_trips(readings, ARRIVAL_ORDER_COLUMNS, step)
        rebuild_from_archive(
            warehouse, archive_path, readings.selectExpr("event_no_trip AS trip_id")
        )

    return dict(
        sorted(
            replay_worklist.run(revalidate_pending, recover_readings)
            .groupBy("reason")
            .count()
            .collect()
        )
    )
