"""Schedule adherence metrics. Delays are seconds after the scheduled time, negative if early."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide, when

from tripwake.operators.quantiles import (
    mean,
    median,
    nearest_rank,
    percentile,
    ranked_values,
)
from tripwake.operators.sequences import Sequences, previous
from tripwake.operators.visits import (
    consecutive_visits,
    time_band,
    first_and_last_visits,
    visits,
)
from tripwake.storage.scratch import materialize


def on_time_performance(
    stop_visits: DataFrame, early: int = -60, late: int = 300
) -> DataFrame:
    """Count early, on-time and late departures at route-day, route and network grain."""
    delay = expr("leave_time - stop_time")
    on_time_count = count_if(delay.between(early, late))
    totals = (
        visits(stop_visits, "route_number", "service_date", "leave_time")
        .dropna(subset=["route_number", "leave_time"])
        .rollup("route_number", "service_date")
        .agg(
            count("*").alias("n_visits"),
            count_if(delay < early).alias("n_early"),
            on_time_count.alias("n_on_time"),
            count_if(delay > late).alias("n_late"),
            (on_time_count / count("*")).alias("on_time_share"),
            avg(delay).alias("mean_delay"),
        )
    )
    grain = "nvl2(route_number, nvl2(service_date, 'route_day', 'route'), 'network') AS grain"
    return totals.selectExpr(grain, "*")


def stop_delay_profile(stop_visits: DataFrame) -> DataFrame:
    """Compute arrival delay statistics per route, direction, stop and three-hour band."""
    group_keys = ["route_number", "direction", "location_id", "band"]
    arrivals = (
        visits(stop_visits, "route_number", "direction", "arrive_time", "leave_time")
        .where("route_number IS NOT NULL AND direction IN (0, 1)")
        .where("arrive_time <= nvl(leave_time, arrive_time)")
        .withColumns(
            {"band": time_band("stop_time"), "delay": expr("arrive_time - stop_time")}
        )
    )
    return (
        ranked_values(arrivals, group_keys, "delay")
        .groupBy(group_keys)
        .agg(
            F.sum("n").alias("n_visits"),
            mean("delay").alias("mean_delay"),
            nearest_rank("delay", 50).alias("p50_delay"),
            nearest_rank("delay", 90).alias("p90_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def segment_run_times(stop_visits: DataFrame) -> DataFrame:
    """Compare actual and scheduled arrival-to-arrival run times per route and stop pair."""
    segment_keys = ["route_number", "from_location_id", "to_location_id"]
    runs = (
        consecutive_visits(stop_visits, "route_number", "arrive_time")
        .where(
            "route_number = before.route_number AND arrive_time >= before.arrive_time"
        )
        .selectExpr(
            "route_number",
            "before.location_id AS from_location_id",
            "location_id AS to_location_id",
            "arrive_time - before.arrive_time AS actual",
            "stop_time - before.stop_time AS scheduled",
        )
    )
    return (
        ranked_values(runs, segment_keys, "actual", scheduled=F.sum("scheduled"))
        .groupBy(segment_keys)
        .agg(
            F.sum("n").alias("n_runs"),
            median("actual").alias("p50_seconds"),
            percentile("actual", 0.9).alias("p90_seconds"),
            expr("sum(scheduled) / sum(n)").alias("mean_scheduled_seconds"),
            expr("sum(actual * n - scheduled)").alias("delay_added_seconds"),
        )
    )


def _mean_wait(headway: Column) -> Column:
    """Return the mean wait for randomly arriving riders, weighting each headway by its length."""
    return try_divide(F.sum(F.pow(headway, 2)), 2 * F.sum(headway))


def headway_regularity(stop_visits: DataFrame, bunched_seconds: int = 120) -> DataFrame:
    """Compute headway, bunching and wait time metrics per day, route, direction and stop."""
    stop_keys = ["service_date", "route_number", "direction", "location_id"]
    departures = (
        visits(stop_visits, "service_date", "route_number", "direction", "leave_time")
        .where(
            "route_number IS NOT NULL AND leave_time IS NOT NULL AND direction IN (0, 1)"
        )
        .selectExpr(
            *stop_keys,
            "visit_id",
            "stack(2, true, leave_time, false, stop_time) AS (actual, leaves)",
        )
    )
    headway = expr("leaves - before.leaves")
    actual = when(col("actual"), headway)
    scheduled = when(~col("actual"), headway)
    return (
        Sequences.of(
            materialize(departures, "departures"),
            [*stop_keys, "actual"],
            ["leaves", "visit_id"],
        )
        .scan(before=previous("leaves"))
        .rows.where("before IS NOT NULL")
        .groupBy(stop_keys)
        .agg(
            count(actual).alias("n_headways"),
            count_if(actual < bunched_seconds).alias("n_bunched"),
            avg(actual).alias("mean_headway"),
            F.max(actual).alias("max_headway"),
            _mean_wait(actual).alias("actual_wait"),
            _mean_wait(scheduled).alias("scheduled_wait"),
        )
    )


def delay_carryover(stop_visits: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Compare each trip's start delay with the end delay of the previous trip in the same duty."""
    trips = (
        first_and_last_visits(
            stop_visits, "service_date", "train", "arrive_time", "leave_time"
        )
        .where("first.train IS NOT NULL")
        .selectExpr(
            "trip_id",
            "first.service_date",
            "first.train",
            "first.stop_time AS planned_start",
            "first.leave_time AS actual_start",
            "last.stop_time AS planned_end",
            "last.arrive_time AS actual_end",
        )
    )
    both_late = (
        f"(inbound_delay > {late_seconds} AND outbound_delay > {late_seconds}) IS TRUE"
    )
    return (
        Sequences.of(
            materialize(trips, "duties"),
            ["service_date", "train"],
            ["planned_start", "trip_id"],
        )
        .scan(before=previous("trip_id", "planned_end", "actual_end"))
        .rows.where("before IS NOT NULL")
        .selectExpr(
            "trip_id",
            "before.trip_id AS previous_trip_id",
            "service_date",
            "train",
            "before.actual_end - before.planned_end AS inbound_delay",
            "actual_start - planned_start AS outbound_delay",
            "planned_start - before.planned_end AS planned_layover",
            "actual_start - before.actual_end AS actual_layover",
        )
        .withColumn("carried_over", expr(both_late))
    )


def recommended_run_times(
    stop_visits: DataFrame, reliability: float = 0.95
) -> DataFrame:
    """Recommend scheduled run times per route, terminal pair and three-hour band.

    `run_seconds` is the median observed run time. `cycle_seconds` adds the recovery time needed
    for a fraction `reliability` of trips to start their next trip on time.
    """
    group_keys = ["route_number", "first_location_id", "last_location_id", "band"]
    run_times = (
        first_and_last_visits(stop_visits, "route_number", "arrive_time", "leave_time")
        .withColumns(
            {
                "band": time_band("first.stop_time"),
                "took": expr("last.arrive_time - first.leave_time"),
                "planned": expr("last.stop_time - first.stop_time"),
            }
        )
        .where("n_visits >= 2 AND took > 0 AND first.route_number IS NOT NULL")
        .selectExpr(
            "first.route_number",
            "first.location_id AS first_location_id",
            "last.location_id AS last_location_id",
            "band",
            "took > planned AS overran",
            "stack(2, true, took, false, planned) AS (actual, seconds)",
        )
    )
    actual = expr("if(actual, seconds, NULL)")
    scheduled = expr("if(actual, NULL, seconds)")
    return (
        ranked_values(
            run_times, [*group_keys, "actual"], "seconds", n_overran=count_if("overran")
        )
        .groupBy(group_keys)
        .agg(
            F.max("n_in_group").alias("n_trips"),
            median(scheduled).alias("scheduled_seconds"),
            median(actual).alias("run_seconds"),
            percentile(actual, reliability).alias("cycle_seconds"),
            expr("sum(n_overran) / sum(n)").alias("overrun_share"),
        )
    )
