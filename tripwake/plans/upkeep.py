"""Warehouse maintenance: setup, repair and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwake.jobs import maintenance
from tripwake.operators import trajectory
from tripwake.sources.tables import read_table, read_tables
from tripwake.storage.scratch import new_scratch_path
from tripwake.storage.staging import archive_readings, read_archived_readings
from tripwake.storage.warehouse import Warehouse, register_view


def _warehouse_path(spark: SparkSession, out_dir: str | None) -> str:
    return f"{out_dir or new_scratch_path(spark, 'upkeep')}/warehouse"


def warehouse_setup_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recreate the warehouse from the input tables; return loaded and rejected row counts."""
    tables = read_tables(spark, data_dir, "trip", "breadcrumb", "stopevent")
    return maintenance.initialize_warehouse(
        Warehouse(spark, _warehouse_path(spark, out_dir)), *tables
    )


def register_trip_stop_events_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of each trip's distinct route, service key and direction."""
    return register_view(*read_tables(spark, data_dir, "trip", "stopevent"))


def insert_missing_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new trips from staged readings into the trip table, leaving existing rows as is."""
    warehouse = Warehouse.starting_from(
        spark, _warehouse_path(spark, out_dir), data_dir
    )
    return maintenance.register_trips(
        warehouse, read_table(spark, data_dir, "staged_readings")
    )


def whole_trip_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute each staged trip in full and replace its rows in the breadcrumb table."""
    warehouse = Warehouse.starting_from(
        spark, _warehouse_path(spark, out_dir), data_dir
    )
    return maintenance.rebuild_trips(
        warehouse, read_table(spark, data_dir, "staged_readings")
    )


def compact_breadcrumbs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact breadcrumbs by date, dropping duplicates and placeholders; return counts per date."""
    warehouse = Warehouse.starting_from(
        spark, _warehouse_path(spark, out_dir), data_dir
    )
    return maintenance.compact_breadcrumbs(warehouse)


def staging_archive_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive staged readings as gzip CSV by service day and read them back as typed rows."""
    archive_path = f"{out_dir or new_scratch_path(spark, 'staging')}/archive"
    archive_readings(read_table(spark, data_dir, "staged_readings"), archive_path)
    return read_archived_readings(spark, archive_path)


def speed_backfill_across_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speeds backfilled across trip boundaries, along with the underlying deltas."""
    return trajectory.backfill_speeds_across_trips(
        read_table(spark, data_dir, "staged_readings")
    )


def position_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing and invalid positions from each trip's neighbouring valid GPS fixes."""
    return trajectory.interpolate_positions(
        read_table(spark, data_dir, "staged_readings")
    )
