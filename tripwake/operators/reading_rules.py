"""Ordered validation rules for GPS readings. The first failed rule is the rejection reason.

    malformed        the payload is not a well-formed reading
    missing_trip     the trip ID is missing
    missing_time     the operation date or time of day is missing
    missing_stop     the stop number key is absent; a null value is allowed
    lat_range        the latitude is outside the service area
    lon_range        the longitude is outside the service area
    duplicate        an earlier message with the same reading passed the rules above
    negative_meters  the odometer value is negative
    other_date       the date string differs from the first to reach this rule in the same flush
    missing_meters   the odometer key is absent; a null value is allowed
    no_position      both coordinates are missing

Validation runs in three stages. `screen` applies the initial per-message rules,
`deduplicate_readings` drops duplicates, and `assign_verdicts` applies the remaining rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
)

from tripwake.functions.clock import period_number
from tripwake.functions.columns import first_match, is_true
from tripwake.functions.geo import SERVICE_AREA, BoundingBox
from tripwake.operators.joins import lookup_join, prefilter_by_keys
from tripwake.schemas import ARRIVAL_ORDER_COLUMNS, READING_COLUMNS
from tripwake.sources.messages import decode_readings
from tripwake.storage.scratch import materialize

OK = "ok"

# Messages that match on these columns (null-safe) are duplicates of the same reading.
READING_DEDUP_KEYS = (
    "event_no_trip",
    "act_time",
    "vehicle_id",
    "event_no_stop",
    "meters",
)

_FIRST_COPY_COLUMNS = {
    "received_at": "timestamp_ntz",
    "message_id": "bigint",
    "polled_vehicle_id": "bigint",
    "flush_no": "bigint",
    **READING_COLUMNS,
    "meters_absent": "boolean",
}


@dataclass(frozen=True)
class ReadingRules:
    """Validation settings for GPS readings.

    `flush_seconds`: the flush interval; messages received in the same interval are loaded together.
    `checked`: if false, every well-formed reading with a trip and a time is accepted.
    `one_date_per`: enforce the first operation date per "flush", per "stream", or not at all (None).
    `position_required`: if false, readings missing both coordinates are accepted.
    """

    flush_seconds: int = 1000
    checked: bool = True
    one_date_per: Literal["flush", "stream"] | None = "flush"
    position_required: bool = True
    area: BoundingBox = SERVICE_AREA


STANDARD = ReadingRules()
SINGLE_DAY = ReadingRules(one_date_per="stream", position_required=False)
ANY_DATE = ReadingRules(one_date_per=None)
UNCHECKED = ReadingRules(flush_seconds=300, checked=False)


def no_position() -> Column:
    return expr("gps_latitude IS NULL AND gps_longitude IS NULL")


def screen(messages: DataFrame, rules: ReadingRules = STANDARD) -> DataFrame:
    """Decode messages and add `flush_no` and `reason`, which is null if the initial rules pass."""
    reject_conditions = {
        "malformed": expr("NOT well_formed"),
        "missing_trip": expr("event_no_trip IS NULL"),
        "missing_time": expr("opd_date IS NULL OR act_time IS NULL"),
    }
    if rules.checked:
        reject_conditions["missing_stop"] = array_contains(
            "absent_keys", "EVENT_NO_STOP"
        )
        reject_conditions["lat_range"] = ~rules.area.has_latitude("gps_latitude")
        reject_conditions["lon_range"] = ~rules.area.has_longitude("gps_longitude")
    return decode_readings(messages).select(
        *messages.columns,
        *READING_COLUMNS,
        array_contains("absent_keys", "METERS").alias("meters_absent"),
        period_number("received_at", rules.flush_seconds).alias("flush_no"),
        first_match(reject_conditions).alias("reason"),
    )


def deduplicate_readings(
    screened: DataFrame, seen: DataFrame | None = None
) -> DataFrame:
    """Return the earliest message for each reading that passed `screen` and is not in `seen`.

    Partial aggregation merges duplicates before the shuffle, so even a heavily duplicated reading
    does not overload a single task.
    """
    value_columns = [
        name for name in _FIRST_COPY_COLUMNS if name not in READING_DEDUP_KEYS
    ]
    deduplicated = (
        screened.where("reason IS NULL")
        .groupBy(*READING_DEDUP_KEYS)
        .agg(F.min(struct(*value_columns)).alias("first"))
        .select(*READING_DEDUP_KEYS, "first.*")
    )
    if seen is None:
        return deduplicated
    seen_keys = seen.select(struct(*READING_DEDUP_KEYS).alias("known"))
    return deduplicated.join(
        seen_keys, struct(*READING_DEDUP_KEYS) == col("known"), "left_anti"
    )


def _date_candidates(readings: DataFrame) -> DataFrame:
    return readings.where(~is_true(col("meters") < 0))


def _first_received_date() -> Column:
    return min_by("opd_date", struct(*ARRIVAL_ORDER_COLUMNS)).alias("first_date")


def first_date(readings: DataFrame) -> str | None:
    """Return the date string of the earliest deduplicated reading to reach the date rule, if any."""
    return _date_candidates(readings).agg(_first_received_date()).first()[0]


def assign_verdicts(
    readings: DataFrame, rules: ReadingRules = STANDARD, date: str | None = None
) -> DataFrame:
    """Add the final `reason` to materialized, deduplicated readings.

    If given, `date` overrides the operation date to accept.
    """
    if not date and rules.one_date_per == "stream":
        date = first_date(readings)
    if not date and rules.one_date_per == "flush":
        flush_dates = (
            _date_candidates(readings).groupBy("flush_no").agg(_first_received_date())
        )
        with_first_date = lookup_join(
            readings,
            materialize(flush_dates, "dates"),
            ["flush_no"],
            salt_by="message_id",
        )
    else:
        with_first_date = readings.withColumn("first_date", lit(date))
    reject_conditions = {
        "negative_meters": expr("meters < 0"),
        "other_date": expr("opd_date != first_date"),
        "missing_meters": col("meters_absent"),
    }
    if rules.position_required:
        reject_conditions["no_position"] = no_position()
    return with_first_date.withColumn(
        "reason", first_match(reject_conditions, otherwise=OK)
    ).drop("first_date")


def verdicts(screened: DataFrame, validated: DataFrame) -> DataFrame:
    """Return every screened message with its final `reason`, which is 'ok' if it is accepted."""
    outcomes = validated.select(*ARRIVAL_ORDER_COLUMNS, col("reason").alias("outcome"))
    reason = coalesce("reason", "outcome", lit("duplicate"))
    return (
        screened.join(outcomes, list(ARRIVAL_ORDER_COLUMNS), "left")
        .withColumn("reason", reason)
        .drop("outcome")
    )


def rejections(screened: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the `verdicts` rows whose reason is not 'ok'. The inputs should be materialized.

    Rejected messages are first identified using only the arrival order columns, which keeps
    accepted payloads out of the shuffle.
    """
    is_rejected = col("reason") != OK
    passed_screening = screened.where("reason IS NULL")
    rejected_arrivals = verdicts(
        passed_screening.select(*ARRIVAL_ORDER_COLUMNS, "reason"), validated
    ).where(is_rejected)
    rejected_keys = materialize(
        rejected_arrivals.select(*ARRIVAL_ORDER_COLUMNS), "rejected"
    )
    candidates = verdicts(
        prefilter_by_keys(passed_screening, rejected_keys),
        prefilter_by_keys(validated, rejected_keys),
    )
    return screened.where("reason IS NOT NULL").unionByName(
        candidates.where(is_rejected)
    )
