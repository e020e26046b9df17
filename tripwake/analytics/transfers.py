"""Transfer connections: match each arrival to the next departure on a different route and trip.

Arrivals and departures are sorted into one timeline per stop and day, which avoids a self-join.
Often the next departure qualifies. If not, the connection is a departure that follows a run of
departures on the arrival's own route or trip. These boundary departures are partitioned by the
preceding route or trip (the `lane` column). Within a partition, only the other attribute can
disqualify a departure, so the first match is either the next departure or the first one after it
where that attribute changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripwake.operators.sequences import Sequences, last_known, next_known
from tripwake.operators.visits import visits
from tripwake.storage.scratch import materialize

_STOP_KEYS = ["service_date", "location_id"]
_SORT_KEYS = ["time", "departs", "visit_id"]


def _build_timeline(stop_visits: DataFrame, min_wait: int) -> DataFrame:
    """Build arrival and departure events with the previous (`before`) and `next` departure.

    Arrivals are shifted by `min_wait`, so `next` is the first departure a rider could catch.
    """
    visits_df = visits(
        stop_visits, "service_date", "route_number", "arrive_time", "leave_time"
    )
    events = (
        materialize(visits_df.where("route_number IS NOT NULL"), "visits")
        .selectExpr(
            *_STOP_KEYS,
            "visit_id",
            "route_number",
            "trip_id",
            f"stack(2, arrive_time + {min_wait}, false, leave_time, true) AS (time, departs)",
        )
        .where("time IS NOT NULL")
    )
    departure = expr("if(departs, struct(time, visit_id, route_number, trip_id), NULL)")
    ordered = Sequences.of(events, _STOP_KEYS, _SORT_KEYS)
    return ordered.scan(
        before=last_known(departure, own=False), next=next_known(departure)
    ).rows


def _find_connection_candidates(events: DataFrame) -> DataFrame:
    """Return up to two candidates per arrival in `next`, from its route and trip partitions."""
    partition_key_sql = "if(departs, before.{0}, {0})".format
    keyed_events = events.selectExpr(
        *_STOP_KEYS,
        *_SORT_KEYS,
        "route_number",
        "next",
        f"""stack(2,
            'route', {partition_key_sql("route_number")}, route_number, trip_id,
            'trip', {partition_key_sql("trip_id")}, trip_id, route_number
        ) AS (kind, lane, own, other)""",
    ).where("NOT departs OR own != lane")
    departure = expr("if(departs, struct(other, next), NULL)")
    return (
        Sequences.of(keyed_events, [*_STOP_KEYS, "kind", "lane"], _SORT_KEYS)
        .scan(ahead=next_known(departure, own=False))
        .scan(
            change=next_known(
                expr("if(departs AND ahead.other != other, ahead.next, NULL)")
            )
        )
        .rows.where("NOT departs")
        .withColumn("next", expr("if(ahead.other != other, ahead.next, change)"))
    )


def transfer_waits(
    stop_visits: DataFrame, min_wait: int = 60, max_wait: int = 1800
) -> DataFrame:
    """Return each arrival's first connection departing `min_wait` to `max_wait` seconds later."""
    arrival_keys = ["visit_id", "location_id", "route_number", "time"]
    wait = expr(f"next.time - time + {min_wait}")
    events = _build_timeline(stop_visits, min_wait).where(
        col("departs") | (wait <= max_wait)
    )
    events = materialize(events, "timeline")
    is_connection = expr(
        "next.route_number != route_number AND next.trip_id != trip_id"
    )
    later_connections = (
        _find_connection_candidates(events.where(~is_connection))
        .groupBy(arrival_keys)
        .agg(F.min("next").alias("next"))
    )
    return (
        events.where(is_connection)
        .select(*arrival_keys, "next")
        .union(later_connections)
        .where(wait <= max_wait)
        .select(
            "visit_id",
            "location_id",
            col("route_number").alias("from_route"),
            col("next.visit_id").alias("to_visit_id"),
            col("next.route_number").alias("to_route"),
            wait.alias("wait_seconds"),
        )
    )
