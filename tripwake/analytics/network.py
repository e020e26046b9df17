"""Reports on the observed stop network: stop patterns and reachability from the busiest stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, unix_date

from tripwake.operators.paths import earliest_arrivals, shortest_paths
from tripwake.operators.quantiles import median, ranked_values
from tripwake.operators.sequences import Sequences, overall, position, previous
from tripwake.operators.visits import trip_visits
from tripwake.storage.scratch import materialize


def stop_patterns(stop_visits: DataFrame) -> DataFrame:
    """Rank the observed stop sequences for each route and direction by descending frequency.

    `n_missing` counts the stops of the most common pattern that a variant does not serve.
    """
    route_keys = ["route_number", "direction"]
    patterns = (
        trip_visits(stop_visits, *route_keys)
        .as_arrays(["location_id"], of_first=route_keys)
        .withColumnRenamed("location_id", "stops")
        .where("route_number IS NOT NULL AND direction IN (0, 1)")
        .groupBy(*route_keys, "stops")
        .agg(count("*").alias("n_trips"), F.min("trip_id").alias("first_trip"))
        .withColumn("rarity", -col("n_trips"))
    )
    patterns = materialize(patterns, "patterns")
    top_patterns = patterns.groupBy(route_keys).agg(
        expr("min_by(stops, struct(rarity, first_trip)) AS usual")
    )
    return (
        Sequences.of(patterns, route_keys, ["rarity", "first_trip"])
        .scan(pattern_rank=position(), line_trips=overall("sum", "n_trips"))
        .rows.join(materialize(top_patterns, "usual"), route_keys)
        .selectExpr(
            *route_keys,
            "pattern_rank",
            "stops",
            "n_trips",
            "n_trips / line_trips AS share",
            "bigint(size(array_except(usual, stops))) AS n_missing",
        )
    )


def _visits_with_previous(stop_visits: DataFrame, *columns: str) -> DataFrame:
    ordered = trip_visits(stop_visits, "route_number", *columns)
    with_previous = ordered.scan(before=previous("location_id", *columns)).rows
    return materialize(
        with_previous.select("location_id", "route_number", *columns, "before"),
        "visits",
    )


def _find_busiest_stop(all_visits: DataFrame) -> DataFrame:
    counts = all_visits.groupBy(col("location_id").alias("node")).count()
    return counts.orderBy(desc("count"), "node").limit(1).select("node")


def travel_time_from_hub(stop_visits: DataFrame) -> DataFrame:
    """Compute the shortest travel time from the busiest stop to each stop; null if unreachable.

    Edges between consecutive stops are weighted by median observed time, with no transfer penalty.
    """
    all_visits = _visits_with_previous(stop_visits, "arrive_time")
    travel_times = all_visits.selectExpr(
        "before.location_id AS source",
        "location_id AS target",
        "arrive_time - before.arrive_time AS seconds",
        "route_number",
    ).where("source != target AND seconds > 0")
    edges = (
        ranked_values(
            travel_times, ["source", "target"], "seconds", line=F.min("route_number")
        )
        .groupBy("source", "target")
        .agg(median("seconds").alias("cost"), F.min("line").alias("line"))
    )
    reachable_stops = shortest_paths(edges, _find_busiest_stop(all_visits)).selectExpr(
        "node AS location_id", "cost AS travel_seconds", "hops AS n_links"
    )
    return (
        all_visits.select("location_id")
        .distinct()
        .join(reachable_stops, "location_id", "left")
    )


def earliest_arrival_from_hub(
    stop_visits: DataFrame, start_time: int = 7 * 3600
) -> DataFrame:
    """Compute the earliest arrival per stop and day, starting at the busiest stop at `start_time`.

    Only observed connections are used; waiting and transfers are allowed.
    """
    all_visits = _visits_with_previous(
        stop_visits, "service_date", "arrive_time", "leave_time"
    )
    graph_id = unix_date("service_date").alias("graph")
    connections = (
        all_visits.where(
            "service_date = before.service_date AND arrive_time > before.leave_time"
        )
        .where(col("before.leave_time") >= start_time)
        .groupBy(
            graph_id,
            col("before.location_id").alias("source"),
            col("location_id").alias("target"),
            col("before.leave_time").alias("leaves"),
        )
        .agg(F.min("arrive_time").alias("arrives"), F.min("route_number").alias("line"))
    )
    origins = (
        all_visits.select(graph_id)
        .distinct()
        .withColumns(
            {"node": _find_busiest_stop(all_visits).scalar(), "time": lit(start_time)}
        )
    )
    return earliest_arrivals(connections, origins).selectExpr(
        "date_from_unix_date(graph) AS service_date",
        "node AS location_id",
        "bigint(time) AS earliest_time",
    )
