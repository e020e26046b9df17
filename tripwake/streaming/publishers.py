"""Publishers that convert raw poll responses into one topic message per record.

Polls are read as a stream and written through Spark's file sink, so each is published exactly
once across restarts, and subscribers never see a partial batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tripwake.functions import strict_json
from tripwake.schemas import MESSAGE_SCHEMA, STOP_FIELDS, TABLE_SCHEMAS
from tripwake.session import run_in_parallel
from tripwake.sources import polls
from tripwake.sources.topics import message_id
from tripwake.storage.outputs import read_output
from tripwake.streaming.subscription import Subscription, counted

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read all published messages, including their source `fetch_id` and `record_no`."""
    return read_output(
        spark, topic, "parquet", f"{MESSAGE_SCHEMA}, fetch_id bigint, record_no bigint"
    )


def _to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        message_id("fetch_id", "record_no"),
        col("fetched_at").alias("received_at"),
        col("vehicle_id").alias("polled_vehicle_id"),
        "payload",
        "fetch_id",
        "record_no",
    )


def _publish(
    source: Subscription,
    schema: str,
    fleet: DataFrame,
    outputs: dict[str, tuple[Transform, str]],
) -> dict[str, int]:
    def build_write_task(name: str) -> Callable[[], int]:
        transform, path = outputs[name]
        subscription = replace(source, state=f"{source.state}/{name}")
        output_df = transform(
            polls.filter_by_fleet(subscription.stream(schema, "fetch_id"), fleet)
        )
        writer = counted(output_df).writeStream.format("parquet").option("path", path)
        return lambda: subscription.run(writer)

    counts = dict(
        zip(outputs, run_in_parallel(source.spark, *map(build_write_task, outputs)))
    )
    log.info("this run: %s", counts)
    return counts


def publish_readings(
    responses: Subscription, fleet: DataFrame, topic: str, failures: str
) -> dict[str, int]:
    """Publish each JSON array element in the fleet's responses verbatim, without validation.

    Failed polls are written to `failures`. Returns this run's counts of published messages and
    failed polls.
    """
    outputs = {
        "published": (lambda df: _to_messages(polls.explode_responses(df)), topic),
        "failed_polls": (polls.failed_responses, failures),
    }
    return _publish(responses, TABLE_SCHEMAS["breadcrumb_responses"], fleet, outputs)


def _build_stop_messages(pages: DataFrame, first_table_only: bool) -> DataFrame:
    vehicle_id = col("vehicle_id").cast("string").alias("vehicle_id")
    payload = strict_json.encode(struct(*STOP_FIELDS, vehicle_id, "trip_id"))
    parse_pages = polls.first_trip_table if first_table_only else polls.all_trip_tables
    records = parse_pages(pages).withColumnRenamed("event_no_trip", "trip_id")
    return _to_messages(records.withColumn("payload", payload))


def publish_stop_events(
    pages: Subscription,
    fleet: DataFrame,
    topic: str,
    failures: str,
    first_table_only: bool = False,
) -> dict[str, int]:
    """Publish the stop records from the fleet's pages, adding vehicle and trip IDs.

    Failed polls and pages without a table are written to `failures`. Returns this run's counts
    of published messages and failures.
    """
    outputs = {
        "published": (lambda df: _build_stop_messages(df, first_table_only), topic),
        "failed_polls": (polls.failed_pages, failures),
    }
    return _publish(pages, TABLE_SCHEMAS["stop_pages"], fleet, outputs)
