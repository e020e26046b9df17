"""Adapters between the message schema and topics stored as JSON Lines files or in Kafka."""

from __future__ import annotations

from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from tripwake.functions.clock import to_local_time
from tripwake.functions.numbers import integer_text

# Leaves 43 bits plus a sign bit for the fetch id, enough for epoch milliseconds.
_RECORD_NO_BITS = 20


def message_id(fetch_id: str, record_no: str) -> Column:
    """Pack `fetch_id` and `record_no` into an id that sorts in that order; fail on overflow."""
    shifted = shiftleft(fetch_id, _RECORD_NO_BITS)
    in_range = (shiftright(shifted, _RECORD_NO_BITS) == col(fetch_id)) & (
        col(record_no) < 2**_RECORD_NO_BITS
    )
    error_msg = format_string(
        "record %d of poll %d does not fit an id", record_no, fetch_id
    )
    packed_id = when(in_range, shifted + col(record_no)).otherwise(
        raise_error(error_msg)
    )
    return packed_id.alias("message_id")


def from_json_lines(
    spark: SparkSession, path: str, streaming: bool = True, zone: str = "UTC"
) -> DataFrame:
    """Read one message per line from the files under `path`, such as journal files.

    `received_at` is the file's modification time in time zone `zone`, and `polled_vehicle_id` is
    null. Ids increase with line order even when several tasks read one file: each split numbers
    its lines from its byte offset, and a split never has more lines than bytes.
    """

    def assign_message_ids(batches):
        current_base_id, id_counter = None, None
        for batch in batches:
            message_ids = []
            for base_id, split_lines in groupby(batch["message_id"].to_pylist()):
                if base_id != current_base_id:
                    current_base_id, id_counter = base_id, count(base_id)
                message_ids += (next(id_counter) for _ in split_lines)
            yield batch.set_column(0, "message_id", pa.array(message_ids, pa.int64()))

    reader = spark.readStream if streaming else spark.read
    path_hash = shiftright(xxhash64("_metadata.file_path"), 1)
    lines = reader.text(path, recursiveFileLookup=True).select(
        (path_hash + col("_metadata.file_block_start")).alias("message_id"),
        to_local_time("_metadata.file_modification_time", zone).alias("received_at"),
        lit(None).cast("bigint").alias("polled_vehicle_id"),
        col("value").alias("payload"),
    )
    return lines.mapInArrow(assign_message_ids, lines.schema)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, keyed by vehicle id."""
    return messages.selectExpr("string(polled_vehicle_id) AS key", "payload AS value")


def from_kafka(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Convert Kafka source records to the message schema, with timestamps in time zone `zone`."""
    return records.select(
        (col("offset") * 2**16 + col("partition")).alias("message_id"),
        to_local_time("timestamp", zone).alias("received_at"),
        integer_text(col("key").cast("string")).alias("polled_vehicle_id"),
        coalesce(col("value").cast("string"), lit("")).alias("payload"),
    )
