"""Snapshots: JSON files that map each vehicle id to the readings it reported on a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    input_file_name,
    posexplode,
    posexplode_outer,
    transform_values,
    xxhash64,
)

from tripwake.functions import strict_json
from tripwake.schemas import READING_FIELDS
from tripwake.session import allow_duplicate_json_keys
from tripwake.sources.messages import decode_parsed_readings, variant_struct_type
from tripwake.storage.outputs import read_output


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under `path/snapshot_date=<date>/`, however many lines it spans."""
    files = read_output(
        spark, path, "text", "body string, snapshot_date date", wholetext=True
    )
    file_id = xxhash64(input_file_name()).alias("snapshot_id")
    return files.select(file_id, "snapshot_date", "body")


def _parse_snapshot_arrays(snapshots: DataFrame, element_type: str) -> Column:
    allow_duplicate_json_keys(snapshots.sparkSession)
    return strict_json.parse("body", f"map<string, array<{element_type}>>")


def explode_snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """Return `entry_no`, `vehicle_key` and `n_records` (null for non-arrays) for each entry.

    A snapshot without entries yields one row with a null key. `readable` is false if the
    snapshot is not a single complete JSON object.
    """
    arrays = _parse_snapshot_arrays(snapshots, "boolean")
    lengths = transform_values(
        arrays, lambda _, array: array_size(array).cast("bigint")
    )
    return snapshots.select(
        "snapshot_id", "snapshot_date", lengths.alias("lengths")
    ).select(
        "snapshot_id",
        "snapshot_date",
        col("lengths").isNotNull().alias("readable"),
        posexplode_outer("lengths").alias("entry_no", "vehicle_key", "n_records"),
    )


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one decoded reading per array element, with `vehicle_key` and 1-based `record_no`."""
    entries = _parse_snapshot_arrays(snapshots, variant_struct_type(READING_FIELDS))
    elements = (
        snapshots.select(
            "snapshot_id", explode(entries).alias("vehicle_key", "records")
        )
        .select(
            "snapshot_id", "vehicle_key", posexplode("records").alias("place", "record")
        )
        .selectExpr("snapshot_id", "vehicle_key", "place + 1L AS record_no", "record")
    )
    return decode_parsed_readings(elements, "record")
