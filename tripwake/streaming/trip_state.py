"""Stateful streams where each row's output depends on earlier rows of the same trip.

`applyInPandasWithState` would have to sort a trip's entire micro-batch in one task's memory.
Instead, each trip's state is stored as one table row, prepended to the trip's new rows and
propagated with window scans. A heavily skewed trip ID is processed in slices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, struct, try_divide, when

from tripwake.functions.clock import seconds_between
from tripwake.functions.columns import first_match, is_true
from tripwake.functions.numbers import finite_or_null, zero_if_null
from tripwake.operators.sequences import Sequences, last_known, running
from tripwake.operators.trajectory import trip_readings
from tripwake.schemas import TABLE_SCHEMAS
from tripwake.storage.scratch import cached
from tripwake.storage.table import Step, Table
from tripwake.storage.warehouse import partition_by_trip_range
from tripwake.streaming.subscription import Subscription

Transform = Callable[[DataFrame], DataFrame]


def _run_with_trip_state(
    subscription: Subscription,
    stream: DataFrame,
    output_table: Table,
    state_schema: str,
    update_state: Transform,
    select_output: Transform,
    select_state: Transform,
) -> None:
    """Apply `update_state` to the union of state and new rows, then write the output and state.

    Missing columns are null in state rows, so they sort first in arrival order. The output is
    written before the state, so a replayed batch either starts from the same state or is skipped.
    """
    path = f"{subscription.state}/trips"
    state_table = Table(
        subscription.spark, path, state_schema, ["trip_id"], partition_by_trip_range()
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        trip_ids = batch.select("trip_id").distinct()
        prior_state = state_table.read_near(batch).join(
            trip_ids, "trip_id", "left_semi"
        )
        with cached(
            update_state(prior_state.unionByName(batch, allowMissingColumns=True))
        ) as rows:
            output_table.append(select_output(rows), step)
            state_table.upsert(select_state(rows), step)

    subscription.for_each_batch(stream, process_batch)


def _update_speed_state(rows: DataFrame) -> DataFrame:
    is_in_order = ~col("late")
    odometer = when(is_in_order, col("odometer"))
    return (
        Sequences.of(rows, ["trip_id"], ["seq"])
        .scan(latest=running("max", "tstamp", own=False))
        .with_columns(late=is_true(col("tstamp") <= col("latest")))
        .scan(
            latitude=last_known(when(is_in_order, col("latitude"))),
            longitude=last_known(when(is_in_order, col("longitude"))),
            before=last_known(odometer, own=False),
        )
        .rows
    )


def _select_speed_output(rows: DataFrame) -> DataFrame:
    meters = expr("odometer.meters - before.meters")
    speed = try_divide(meters, seconds_between("before.tstamp", "odometer.tstamp"))
    columns = {
        "latitude": col("latitude"),
        "longitude": col("longitude"),
        "speed": speed,
    }
    masked_columns = {
        name: when(~col("late"), column) for name, column in columns.items()
    }
    return rows.where("seq IS NOT NULL").withColumns(masked_columns)


def _select_speed_state(rows: DataFrame) -> DataFrame:
    odometer = coalesce("odometer", "before").alias("odometer")
    latest_reading = F.max(struct("tstamp", "latitude", "longitude", odometer)).alias(
        "last"
    )
    return (
        rows.where("NOT late")
        .groupBy("trip_id")
        .agg(latest_reading)
        .select("trip_id", "last.*")
    )


def emit_live_speeds(subscription: Subscription, path: str) -> Table:
    """Append each staged reading's speed and forward-filled position as it arrives.

    A reading is `late` if its trip already has one with an equal or later timestamp. Late
    readings get a null speed and position and do not update the state. Speed is computed from
    the trip's last valid odometer reading.
    """
    speeds = Table(
        subscription.spark,
        path,
        "seq bigint, trip_id bigint, tstamp timestamp_ntz, late boolean, "
        "latitude double, longitude double, speed double",
    )
    readings = trip_readings(
        subscription.stream(TABLE_SCHEMAS["staged_readings"])
    ).select(
        "seq",
        "trip_id",
        "tstamp",
        finite_or_null("latitude").alias("latitude"),
        finite_or_null("longitude").alias("longitude"),
        when(finite_or_null("meters") >= 0, struct("meters", "tstamp")).alias(
            "odometer"
        ),
    )
    state_schema = (
        "trip_id bigint, tstamp timestamp_ntz, latitude double, longitude double, "
        "odometer struct<meters: double, tstamp: timestamp_ntz>"
    )
    _run_with_trip_state(
        subscription,
        readings,
        speeds,
        state_schema,
        _update_speed_state,
        _select_speed_output,
        _select_speed_state,
    )
    return speeds


def emit_delay_alerts(
    subscription: Subscription,
    path: str,
    late_seconds: int = 300,
    consecutive_stops: int = 3,
) -> Table:
    """Append an alert when a trip is late at several consecutive stops, and again when it recovers.

    The topic contains stop visits. A visit is skipped unless it is scheduled later than all
    previously received visits of its trip, which also drops redelivered records.
    """
    alerts = Table(
        subscription.spark,
        path,
        "visit_id bigint, trip_id bigint, location_id bigint, delay_seconds bigint, alert string",
    )

    def update_state(rows: DataFrame) -> DataFrame:
        """Add `run`, the count of consecutive late stops ending at or just before each stop."""
        total_if_on_time = when(col("n_late") == 0, col("total"))
        return (
            Sequences.of(rows, ["trip_id"], ["visit_id"])
            .scan(latest=running("max", "stop_time", own=False))
            .where("latest IS NULL OR stop_time > latest")
            .scan(total=running("sum", "n_late"))
            .scan(total_before_run=last_known(total_if_on_time, own=False))
            .rows.withColumn("run", col("total") - zero_if_null("total_before_run"))
        )

    def select_output(rows: DataFrame) -> DataFrame:
        is_late = col("n_late") > 0
        run_length = col("run")
        transitions = {
            "raised": is_late & (run_length == consecutive_stops),
            "cleared": ~is_late & (run_length >= consecutive_stops),
        }
        return rows.withColumn("alert", first_match(transitions)).dropna(
            subset=["visit_id", "alert"]
        )

    def select_state(rows: DataFrame) -> DataFrame:
        return rows.groupBy("trip_id").agg(
            F.max("stop_time").alias("stop_time"),
            max_by(expr("if(n_late > 0, run, 0)"), "stop_time").alias("n_late"),
        )

    visits = (
        subscription.stream(TABLE_SCHEMAS["stop_visits"])
        .dropna(subset=["trip_id", "stop_time", "arrive_time"])
        .withColumn("delay_seconds", expr("bigint(arrive_time) - stop_time"))
        .withColumn("n_late", (col("delay_seconds") > late_seconds).cast("bigint"))
        .select(
            "visit_id", "trip_id", "location_id", "stop_time", "delay_seconds", "n_late"
        )
    )
    state_schema = "trip_id bigint, stop_time int, n_late bigint"
    _run_with_trip_state(
        subscription,
        visits,
        alerts,
        state_schema,
        update_state,
        select_output,
        select_state,
    )
    return alerts
