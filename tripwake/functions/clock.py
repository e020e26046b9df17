"""Arithmetic on timezone-naive local timestamps.

Telemetry timestamps have no time zone. `date_trunc`, `timestampdiff` and `to_timestamp` convert
through the session time zone and shift values on DST transition days, so this module avoids them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    lit,
    timestamp_add,
    unix_micros,
    weekday,
)

from tripwake.functions.columns import ColumnOrName, as_column

# Operation dates use the format ddMMMyyyy:HH:mm:ss, e.g. 08MAR2024:00:00:00.
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_OPERATION_DATE_PATTERN = r"\A\d\d[A-Za-z]{3}(?!0000)\d{4}:\d\d:\d\d:[0-5]\d\z"
_SECONDS_DECIMAL_TYPE = "decimal(18, 6)"


def _epoch() -> Column:
    return expr("timestamp_ntz '1970-01-01 00:00:00'")


def _seconds_since_epoch(time: ColumnOrName) -> Column:
    return (as_column(time) - _epoch()).cast(_SECONDS_DECIMAL_TYPE)


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, including fractional seconds."""
    return interval.cast(_SECONDS_DECIMAL_TYPE).cast("double")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return interval_to_seconds(as_column(end) - as_column(start))


def add_seconds(time: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add whole seconds to a timestamp, treating a date as midnight."""
    return timestamp_add("SECOND", seconds, as_column(time).cast("timestamp_ntz"))


def period_number(time: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `time`, counted from the epoch."""
    return floor(floor(_seconds_since_epoch(time)).cast("bigint") / period_seconds)


def period_start(time: ColumnOrName, period_seconds: int) -> Column:
    """Truncate `time` to the start of its fixed-length period."""
    return add_seconds(_epoch(), period_number(time, period_seconds) * period_seconds)


def to_local_time(instant: ColumnOrName, zone: str) -> Column:
    """Convert an instant to local time in `zone`, regardless of the session time zone."""
    utc_timestamp = timestamp_add("MICROSECOND", unix_micros(instant), _epoch())
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp)


def as_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def is_weekday(time: ColumnOrName) -> Column:
    return weekday(time) < 5


def operation_date(column: str) -> Column:
    """Parse an operation date string into a timestamp, returning null if it is invalid."""
    month = f"find_in_set(upper(substr({column}, 3, 3)), '{_MONTHS}')"
    date_parts = f"substr({column}, 6, 4), '-', {month}, '-', substr({column}, 1, 2)"
    iso_text = f"concat({date_parts}, ' ', substr({column}, 11))"
    return expr(
        f"if({column} RLIKE r'{_OPERATION_DATE_PATTERN}', try_cast({iso_text} AS timestamp_ntz), NULL)"
    )


def reading_timestamp() -> Column:
    """Return a reading's event time: `opd_date` plus `act_time` seconds, possibly past midnight."""
    return add_seconds(operation_date("opd_date"), "act_time")
