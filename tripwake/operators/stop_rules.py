"""Ordered validation rules for stop events. The first failed rule is the rejection reason.

    malformed             the payload is not a well-formed stop event
    missing_direction, missing_trip_number, missing_service_key, missing_route_number
    bad_direction         not exactly 0 or 1
    bad_service_key       not exactly M, S, U or W
    other_service_key     differs from the code of the flush's first message to pass the rules above
    arrive_after_leave    both times are integers and the arrival is after the departure
    lone_coordinate       only one of the two coordinates is present

`screen` applies the per-message rules, and `judge` completes validation for each flush.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, struct, when

from tripwake.functions.clock import period_number
from tripwake.functions.codes import DIRECTION_NAMES, SERVICE_NAMES, map_code_to_name
from tripwake.functions.columns import ColumnOrName, first_match
from tripwake.functions.numbers import integer_text
from tripwake.operators.joins import lookup_join
from tripwake.operators.reading_rules import OK
from tripwake.operators.sequences import Sequences, next_known
from tripwake.schemas import ARRIVAL_ORDER_COLUMNS
from tripwake.sources.messages import decode_stop_events
from tripwake.storage.scratch import materialize

STOPEVENT_COLUMNS = (
    "vehicle_number",
    "route_number",
    "direction",
    "service_key",
    "trip_id",
)


@dataclass(frozen=True)
class StopRules:
    """Settings for validating stop events and mapping their codes to names.

    `flush_seconds`: the flush interval; messages received in one interval are loaded together.
    `route_required`: if false, events without a route are accepted.
    `kept_codes`: service codes that are stored as is rather than mapped to names.
    """

    flush_seconds: int
    route_required: bool
    kept_codes: tuple[str, ...] = ()


FOR_LOADING = StopRules(flush_seconds=10, route_required=False, kept_codes=("M",))
FOR_ENRICHING = StopRules(flush_seconds=500, route_required=True)


def screen(
    messages: DataFrame, rules: StopRules = FOR_ENRICHING, more: Sequence[Column] = ()
) -> DataFrame:
    """Decode and validate messages, adding `flush_no` and `more` columns from their text fields."""
    flush_no = period_number("received_at", rules.flush_seconds).alias("flush_no")
    return validate_events(
        decode_stop_events(messages), rules, [*messages.columns, flush_no, *more]
    )


def validate_events(
    events: DataFrame, rules: StopRules, keep_columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Validate decoded events, returning `keep_columns`, stopevent columns, `reason` and `flaw`.

    `reason` is the first failed rule before the service-key comparison, `flaw` the first after it.
    """
    required_columns = ["direction", "trip_number", "service_key"]
    if rules.route_required:
        required_columns.append("route_number")
    pre_checks = {
        "malformed": expr("NOT well_formed"),
        **{f"missing_{name}": col(name).isNull() for name in required_columns},
        "bad_direction": ~col("direction").isin(*DIRECTION_NAMES),
        "bad_service_key": ~col("service_key").isin(*SERVICE_NAMES),
    }
    post_checks = {
        "arrive_after_leave": integer_text("arrive_time") > integer_text("leave_time"),
        "lone_coordinate": expr("(x_coordinate IS NULL) != (y_coordinate IS NULL)"),
    }
    return events.select(
        *keep_columns,
        *(
            integer_text(name).alias(name)
            for name in ("vehicle_number", "route_number", "trip_id")
        ),
        "direction",
        "service_key",
        first_match(pre_checks).alias("reason"),
        first_match(post_checks).alias("flaw"),
    )


def judge(screened: DataFrame, service_code: str | None = None) -> DataFrame:
    """Assign the final `reason` to the stored messages of complete flushes, 'ok' if accepted.

    `service_code` overrides the expected code, for days when the first message has the wrong one.
    """
    if service_code:
        with_expected_code = screened.withColumn("first_code", lit(service_code))
    else:
        first_codes = (
            screened.where("reason IS NULL")
            .groupBy("flush_no")
            .agg(
                min_by("service_key", struct(*ARRIVAL_ORDER_COLUMNS)).alias(
                    "first_code"
                )
            )
        )
        with_expected_code = lookup_join(
            screened, materialize(first_codes, "codes"), ["flush_no"], "message_id"
        )
    mismatch_reason = when(expr("service_key != first_code"), "other_service_key")
    reason = coalesce("reason", mismatch_reason, "flaw", lit(OK))
    return with_expected_code.withColumn("reason", reason).drop("first_code", "flaw")


def to_stop_events(accepted: DataFrame, rules: StopRules) -> DataFrame:
    """Convert accepted messages to stopevent rows with mapped codes, flush and arrival columns."""
    service_names = {
        code: name
        for code, name in SERVICE_NAMES.items()
        if code not in rules.kept_codes
    }
    mapped_columns = {
        "direction": map_code_to_name("direction", DIRECTION_NAMES),
        "service_key": map_code_to_name("service_key", service_names),
    }
    return accepted.withColumns(mapped_columns).select(
        *STOPEVENT_COLUMNS, "flush_no", *ARRIVAL_ORDER_COLUMNS
    )


def backfill_from_later_events(events: DataFrame) -> DataFrame:
    """Backfill missing vehicle and route numbers from later events of the same trip and flush.

    Events without a trip ID are dropped because they cannot be used for enrichment.
    """
    filled = Sequences.of(
        events.where("trip_id IS NOT NULL"),
        ["flush_no", "trip_id"],
        ARRIVAL_ORDER_COLUMNS,
    ).scan(
        vehicle_number=next_known("vehicle_number"),
        route_number=next_known("route_number"),
    )
    return filled.rows
