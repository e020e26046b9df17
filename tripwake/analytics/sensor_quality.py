"""On-board sensor quality checks: late readings, odometer jumps, signal gaps and poor GPS fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide, when

from tripwake.functions.clock import as_date, operation_date, seconds_between
from tripwake.functions.columns import first_match, with_pushdown_barrier
from tripwake.functions.geo import SERVICE_AREA
from tripwake.functions.numbers import finite_or_null, is_finite
from tripwake.operators.quantiles import median, ranked_values
from tripwake.operators.reading_rules import STANDARD, no_position
from tripwake.operators.sequences import Sequences, previous, running
from tripwake.operators.tracks import POINT_COLUMNS, meters_from, tracks
from tripwake.operators.trajectory import timed_readings, trip_readings

MAX_SATELLITES = 12


def late_arrivals(
    staged: DataFrame, flush_seconds: int = STANDARD.flush_seconds
) -> DataFrame:
    """Summarize late readings per vehicle, measuring lag from the latest event time seen so far."""
    readings = timed_readings(staged.where("vehicle_id IS NOT NULL"))
    lags = (
        Sequences.of(
            readings.select("vehicle_id", "seq", "tstamp"), ["vehicle_id"], ["seq"]
        )
        .scan(newest=running("max", "tstamp"))
        .rows.withColumn("lag", expr("bigint(newest - tstamp)"))
    )
    return lags.groupBy("vehicle_id").agg(
        count("*").alias("n_readings"),
        count_if(col("lag") > 0).alias("n_late"),
        count_if(col("lag") > flush_seconds).alias("n_beyond_flush"),
        F.max("lag").alias("max_lag_seconds"),
        F.sum("lag").alias("total_lag_seconds"),
    )


def odometer_faults(staged: DataFrame, tolerance_meters: float = 200) -> DataFrame:
    """Find consecutive valid fixes in a trip whose odometer and GPS distances disagree.

    Roads curve, so the odometer may show up to twice the straight-line distance, but never less.
    """
    valid_fixes = trip_readings(staged).where(
        SERVICE_AREA.holds() & is_finite("meters")
    )
    fix_columns = ("seq", "meters", "latitude", "longitude")
    odometer = col("odometer_meters")
    gps = col("gps_meters")
    fault_conditions = {
        "odometer_backwards": odometer < 0,
        "gps_jump": gps - odometer > tolerance_meters,
        "odometer_jump": odometer - 2 * gps > tolerance_meters,
    }
    return (
        Sequences.of(
            valid_fixes.select("trip_id", "tstamp", *fix_columns),
            ["trip_id"],
            ["tstamp", "seq"],
        )
        .scan(before=previous(*fix_columns))
        .rows.select(
            "seq",
            col("before.seq").alias("previous_seq"),
            "trip_id",
            "tstamp",
            expr("meters - before.meters").alias("odometer_meters"),
            meters_from("before").alias("gps_meters"),
        )
        .withColumn("fault", first_match(fault_conditions))
        .where("fault IS NOT NULL")
    )


def signal_gaps(breadcrumb: DataFrame, min_seconds: float = 60) -> DataFrame:
    """Return gaps longer than `min_seconds` in each track, with the last known position."""
    return (
        tracks(breadcrumb)
        .scan(before=previous(*POINT_COLUMNS))
        .rows.select(
            "trip_id",
            col("before.tstamp").alias("lost_at"),
            col("tstamp").alias("regained_at"),
            seconds_between("before.tstamp", "tstamp").alias("gap_seconds"),
            "before.latitude",
            "before.longitude",
            meters_from("before").alias("gap_meters"),
        )
        .where(col("gap_seconds") > min_seconds)
    )


def gps_quality(staged: DataFrame) -> DataFrame:
    """Summarize missing and invalid positions, satellites and HDOP per vehicle and service day."""
    group_keys = ["vehicle_id", "service_date"]
    has_valid_satellites = col("gps_satellites").between(0, MAX_SATELLITES)
    count_conditions = {
        "n_readings": lit(True),
        "n_no_position": no_position(),
        "n_half_position": expr("(gps_latitude IS NULL) != (gps_longitude IS NULL)"),
        "n_out_of_area": ~SERVICE_AREA.holds("gps_latitude", "gps_longitude"),
        "n_bad_satellites": ~has_valid_satellites,
    }
    readings = staged.select(
        "*",
        with_pushdown_barrier(as_date(operation_date("opd_date"))).alias(
            "service_date"
        ),
        finite_or_null("gps_hdop").alias("hdop"),
    ).dropna(subset=group_keys)
    by_hdop = ranked_values(
        readings,
        group_keys,
        "hdop",
        **{name: count_if(condition) for name, condition in count_conditions.items()},
        satellites=F.sum(when(has_valid_satellites, col("gps_satellites"))),
        n_plausible=count_if(has_valid_satellites),
    )
    return by_hdop.groupBy(group_keys).agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        try_divide(F.sum("satellites"), F.sum("n_plausible")).alias("mean_satellites"),
        median("hdop").alias("median_hdop"),
    )
