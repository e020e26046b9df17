"""Daily data quality metrics for the two message feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
)

from tripwake.functions import strict_json
from tripwake.functions.clock import as_date
from tripwake.functions.columns import with_pushdown_barrier
from tripwake.session import allow_duplicate_json_keys
from tripwake.sources.snapshots import explode_snapshot_entries
from tripwake.storage.scratch import materialize

_FEED_DAY_KEYS = ["feed", "received_date"]


def _union_feeds(feeds: dict[str, DataFrame], *columns: str) -> DataFrame:
    day = as_date("received_at").alias("received_date")
    tagged = (
        df.select(lit(name).alias("feed"), day, *columns) for name, df in feeds.items()
    )
    return reduce(DataFrame.union, tagged)


def reject_counts(verdicts: dict[str, DataFrame]) -> DataFrame:
    """Count messages and vehicles per feed, day and reason.

    `share` is the fraction of the feed's messages for that day. `worst_vehicle_id` is the vehicle
    with the most messages in the group, with ties broken by lowest id.
    """
    per_vehicle = (
        _union_feeds(verdicts, "reason", "polled_vehicle_id")
        .groupBy(*_FEED_DAY_KEYS, "reason", "polled_vehicle_id")
        .count()
    )
    return (
        per_vehicle.groupBy(*_FEED_DAY_KEYS, "reason")
        .agg(
            F.sum("count").alias("n_messages"),
            count("*").alias("n_vehicles"),
            F.min(struct(-col("count"), "polled_vehicle_id")).alias("worst"),
        )
        .selectExpr(
            *_FEED_DAY_KEYS,
            "reason",
            "n_messages",
            "n_vehicles",
            "n_messages / sum(n_messages) OVER (PARTITION BY feed, received_date) AS share",
            "worst.polled_vehicle_id AS worst_vehicle_id",
        )
    )


def schema_drift(feeds: dict[str, DataFrame]) -> DataFrame:
    """Count payloads per feed, day, top-level key and JSON type.

    `share` is relative to the feed's payloads for that day that are JSON objects.
    """
    payloads = _union_feeds(feeds, "payload")
    allow_duplicate_json_keys(payloads.sparkSession)
    members = strict_json.members("payload")
    counts = materialize(
        payloads.select(
            *_FEED_DAY_KEYS, with_pushdown_barrier(members).alias("members")
        )
        .where("members IS NOT NULL")
        .select(
            *_FEED_DAY_KEYS,
            posexplode_outer("members").alias("place", "key_name", "value"),
        )
        .withColumn("kind", schema_of_variant("value"))
        .groupBy(
            *_FEED_DAY_KEYS,
            "key_name",
            strict_json.type_name(col("kind")).alias("json_type"),
        )
        .agg(
            count("*").alias("n_messages"),
            count_if(expr("nvl(place, 0) = 0")).alias("n_first"),
        ),
        "keys",
    )
    totals = counts.groupBy(_FEED_DAY_KEYS).agg(F.sum("n_first").alias("n_objects"))
    return (
        counts.where("key_name IS NOT NULL")
        .join(totals, _FEED_DAY_KEYS)
        .selectExpr(
            *_FEED_DAY_KEYS,
            "key_name",
            "json_type",
            "n_messages",
            "n_messages / n_objects AS share",
        )
    )


def daily_coverage(
    fleet: DataFrame, readings: DataFrame, stop_events: DataFrame
) -> DataFrame:
    """Count daily messages per vehicle on both feeds, zero-filling for vehicles in `fleet`."""
    feeds = {"n_readings": readings, "n_stop_events": stop_events}
    reported = materialize(
        _union_feeds(feeds, "polled_vehicle_id")
        .groupBy("received_date", col("polled_vehicle_id").alias("vehicle_id"))
        .agg(*(count_if(col("feed") == name).alias(name) for name in feeds)),
        "coverage",
    )
    received_dates = reported.agg(collect_set("received_date")).scalar()
    expected = fleet.select("vehicle_id", received_dates.alias("days")).select(
        "vehicle_id", explode("days").alias("received_date"), lit(True).alias("listed")
    )
    return (
        reported.unionByName(expected, allowMissingColumns=True)
        .groupBy("received_date", "vehicle_id")
        .agg(
            (count("listed") > 0).alias("listed"),
            *(F.sum(name).alias(name) for name in feeds),
        )
        .fillna(0, list(feeds))
    )


def snapshot_totals(snapshots: DataFrame, fleet: DataFrame) -> DataFrame:
    """Count snapshot files, unreadable files, fleet vehicles and their readings per day.

    An entry is counted if its key exactly matches a fleet vehicle id and its value is an array.
    """
    fleet_keys = fleet.selectExpr("string(vehicle_id) AS vehicle_key", "vehicle_id")
    entries = explode_snapshot_entries(snapshots).join(
        fleet_keys, "vehicle_key", "left"
    )
    valid_entry_filter = (
        "FILTER (WHERE vehicle_id IS NOT NULL AND n_records IS NOT NULL)"
    )
    return entries.groupBy("snapshot_date").agg(
        expr("count_if(nvl(entry_no, 0) = 0) AS n_files"),
        expr("count_if(NOT readable) AS n_unreadable"),
        expr(f"count(DISTINCT vehicle_id) {valid_entry_filter} AS n_vehicles"),
        expr(f"nvl(sum(n_records) {valid_entry_filter}, 0) AS n_readings"),
    )
