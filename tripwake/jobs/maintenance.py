"""Initialize and repair the warehouse. Each change to a table is atomic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    greatest,
    length,
    lit,
    nullif,
)

from tripwake.functions.clock import as_date
from tripwake.functions.codes import DOMAINS, in_domain
from tripwake.functions.columns import first_match
from tripwake.operators.joins import lookup_join
from tripwake.operators.trajectory import rebuild_whole_trips
from tripwake.operators.trips import build_trip_inserts, find_orphans
from tripwake.schemas import TABLE_SCHEMAS
from tripwake.session import run_in_parallel
from tripwake.storage.scratch import materialize
from tripwake.storage.table import Table
from tripwake.storage.warehouse import Warehouse

# Maximum length, in characters, of a code in the stopevent table.
MAX_CODE_LENGTH = 10


def _load_or_quarantine(
    warehouse: Warehouse, name: str, validated_df: DataFrame
) -> DataFrame:
    """Load rows with a null `reason`, quarantine the rest, and count stored rows per outcome."""
    table = warehouse.tables()[name]
    quarantine = Table(
        table.spark, warehouse.quarantine(name), f"{TABLE_SCHEMAS[name]}, reason string"
    )
    run_in_parallel(
        table.spark,
        lambda: table.append(validated_df.where("reason IS NULL")),
        lambda: quarantine.replace(validated_df.where("reason IS NOT NULL")),
    )
    return (
        table.read()
        .selectExpr("'loaded' AS outcome")
        .union(quarantine.read().select("reason"))
        .groupBy(lit(name).alias("table_name"), "outcome")
        .agg(count("*").alias("n_rows"))
    )


def validate_trips(trip: DataFrame) -> DataFrame:
    """Add a `reason` for primary key or domain constraint violations; null for valid trips."""
    duplicate_keys = trip.groupBy("trip_id").count().where("count > 1")
    violations = {
        "bad_key": expr("trip_id IS NULL OR count > 1"),
        **{f"bad_{name}": ~in_domain(name) for name in DOMAINS},
    }
    return trip.join(duplicate_keys, "trip_id", "left").withColumn(
        "reason", first_match(violations)
    )


def validate_readings(breadcrumb: DataFrame, trip: DataFrame) -> DataFrame:
    """Add a `reason` to readings that reference a trip missing from `trip`.

    Orphan trip ids are computed first, so the readings are shuffled only if many trips are missing.
    """
    orphan_ids = materialize(
        find_orphans(breadcrumb.select("trip_id").distinct(), trip), "unknown"
    )
    reasons = orphan_ids.withColumn("reason", lit("unknown_trip"))
    return lookup_join(breadcrumb, reasons, ["trip_id"], salt_by="tstamp")


def validate_stop_events(stopevent: DataFrame) -> DataFrame:
    """Add a `reason` to stop events with a code longer than `MAX_CODE_LENGTH`."""
    violations = {"too_long": greatest(*map(length, DOMAINS)) > MAX_CODE_LENGTH}
    return stopevent.withColumn("reason", first_match(violations))


def initialize_warehouse(
    warehouse: Warehouse, trip: DataFrame, breadcrumb: DataFrame, stopevent: DataFrame
) -> DataFrame:
    """Recreate the three tables and load the rows that satisfy their constraints.

    A trip needs a unique, non-null id and allowed codes, a reading's trip must have been loaded,
    and a stop event's codes must not be too long. Other nulls are allowed. Rejected rows are
    quarantined with their reason. Returns the number of rows per table and outcome.
    """
    for table in warehouse.tables().values():
        table.clear()
    trip_counts = _load_or_quarantine(warehouse, "trip", validate_trips(trip))
    validated_readings = validate_readings(breadcrumb, warehouse.trip.read())
    reading_counts, event_counts = run_in_parallel(
        trip.sparkSession,
        lambda: _load_or_quarantine(warehouse, "breadcrumb", validated_readings),
        lambda: _load_or_quarantine(
            warehouse, "stopevent", validate_stop_events(stopevent)
        ),
    )
    return trip_counts.union(reading_counts).union(event_counts)


def register_trips(warehouse: Warehouse, staged_readings: DataFrame) -> DataFrame:
    """Insert new trips from the staged readings and return the table with an `inserted` flag."""
    existing_trips = warehouse.trip.read()
    new_trips = materialize(
        build_trip_inserts(staged_readings, existing_trips, ["seq"]), "trips"
    )
    warehouse.trip.append(new_trips)
    return existing_trips.selectExpr("*", "false AS inserted").union(
        new_trips.selectExpr("*", "true")
    )


def rebuild_trips(warehouse: Warehouse, staged_readings: DataFrame) -> DataFrame:
    """Replace the staged trips' readings with readings recomputed over each complete trip.

    This repairs the speeds and positions that a subscriber could not compute at flush boundaries.
    Only those trips' date partitions are rewritten. Returns the table with a `rebuilt` flag.
    """
    rebuilt_df = materialize(rebuild_whole_trips(staged_readings), "rebuilt")
    trip_ids = materialize(rebuilt_df.select("trip_id").distinct(), "trips")
    warehouse.breadcrumb.upsert(rebuilt_df, keys=trip_ids)
    flags = trip_ids.withColumn("rebuilt", lit(True))
    flagged_df = lookup_join(
        warehouse.breadcrumb.read(), flags, ["trip_id"], salt_by="tstamp"
    )
    return flagged_df.select(*rebuilt_df.columns, "rebuilt").fillna({"rebuilt": False})


def _clean_and_repartition(breadcrumb: DataFrame) -> DataFrame:
    cleaned_coordinates = {
        axis: nullif(axis, lit(0.0)) for axis in ("latitude", "longitude")
    }
    sort_keys = [as_date("tstamp"), "trip_id", "tstamp"]
    cleaned_df = breadcrumb.withColumns(cleaned_coordinates).distinct()
    return cleaned_df.repartitionByRange(*sort_keys).sortWithinPartitions(sort_keys)


def compact_breadcrumbs(warehouse: Warehouse) -> DataFrame:
    """Rewrite the readings deduplicated and sorted by date and trip, with 0.0 coordinates nulled.

    Returns the row counts before and after, the placeholder count and the trip count per date.
    """
    table = warehouse.breadcrumb
    original_df = table.read()
    table.rewrite(_clean_and_repartition)

    stats_before = original_df.groupBy(as_date("tstamp").alias("reading_date")).agg(
        count("*").alias("rows_before"),
        expr("count_if(latitude = 0 OR longitude = 0) AS n_placeholders"),
    )
    stats_after = (
        table.read()
        .groupBy(as_date("tstamp").alias("date"))
        .agg(count("*").alias("rows_after"), count_distinct("trip_id").alias("n_trips"))
    )
    return stats_before.join(stats_after, expr("reading_date <=> date")).drop("date")
