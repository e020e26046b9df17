"""Store landed polls as JSON partitioned by date. A run overwrites only the dates it writes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    sort_array,
)

from tripwake.functions import strict_json
from tripwake.functions.clock import as_date
from tripwake.functions.columns import first_match
from tripwake.schemas import STOP_FIELDS, to_ddl
from tripwake.session import allow_duplicate_json_keys, run_in_parallel
from tripwake.sources import polls
from tripwake.storage.outputs import read_output, partition_overwrite_writer
from tripwake.storage.scratch import materialize
from tripwake.storage.table import PartitionSpec, Table

log = logging.getLogger(__name__)

# Each JSON file is read by a single task, so limit a snapshot to this many consecutive vehicle ids.
VEHICLES_PER_SNAPSHOT = 32

_STOP_RECORD_FIELDS = {
    "fetch_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "heading_no": "bigint",
    "row_no": "bigint",
    **dict.fromkeys(["event_no_trip", *STOP_FIELDS], "string"),
}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def get_failure_table(spark: SparkSession, path: str) -> Table:
    """Return the table of failed polls and failure reasons from the latest run for each date."""
    schema = (
        "fetch_id bigint, fetched_at timestamp_ntz, vehicle_id bigint, "
        "http_status int, reason string"
    )
    return Table(
        spark, path, schema, division=PartitionSpec.by_date("poll_date", "fetched_at")
    )


def _report_failures(failed_polls: DataFrame, all_polls: DataFrame, path: str) -> None:
    failure_table = get_failure_table(failed_polls.sparkSession, path)
    failure_table.replace(
        failed_polls, partitions=failure_table.partitions_of(all_polls)
    )


def _write_snapshots(responses: DataFrame, path: str) -> None:
    entry = concat(lit('"'), col("vehicle_id").cast("string"), lit('": '), "body")
    entries = array_join(sort_array(collect_list(entry)), ",\n")
    documents = (
        responses.groupBy(
            as_date("fetched_at").alias("snapshot_date"),
            floor(col("vehicle_id") / VEHICLES_PER_SNAPSHOT),
        )
        .agg(concat(lit("{"), entries, lit("}")).alias("body"))
        .select("snapshot_date", "body")
    )
    partition_overwrite_writer(documents, "snapshot_date").option(
        "maxRecordsPerFile", 1
    ).text(path)


def gather_snapshots(
    responses: DataFrame, fleet: DataFrame, path: str, failures_path: str
) -> dict[str, int]:
    """Write each fleet vehicle's latest JSON response per day to that day's snapshots.

    Any valid JSON is accepted, including error objects. Other responses are recorded at
    `failures_path`. Returns the number of vehicles written per date.
    """
    spark = responses.sparkSession
    allow_duplicate_json_keys(spark)
    failure_reason = first_match(
        {
            "no_answer": col("body").isNull(),
            "not_json": strict_json.parse("body").isNull(),
        }
    )
    validated_polls = materialize(
        polls.filter_by_fleet(responses, fleet)
        .withColumn("failure", failure_reason)
        .drop("body"),
        "polls",
    )
    latest_polls = (
        validated_polls.where("failure IS NULL")
        .groupBy(as_date("fetched_at").cast("string").alias("day"), "vehicle_id")
        .agg(expr("max_by(fetch_id, struct(fetched_at, fetch_id)) AS fetch_id"))
    )
    failed_polls = polls.failed_polls(validated_polls, col("failure"))
    daily_counts, *_ = run_in_parallel(
        spark,
        lambda: latest_polls.groupBy("day").count().collect(),
        lambda: _write_snapshots(
            responses.join(latest_polls, "fetch_id", "left_semi"), path
        ),
        lambda: _report_failures(failed_polls, validated_polls, failures_path),
    )
    vehicles_per_date = dict(sorted(daily_counts))
    log.info("vehicles written per date: %s", vehicles_per_date)
    return vehicles_per_date


def dump_stop_pages(
    pages: DataFrame, fleet: DataFrame, path: str, failures_path: str
) -> None:
    """Write the stop records of all trips on the fleet vehicles' pages as JSON Lines.

    Failed polls and pages without a table are recorded at `failures_path`.
    """
    fleet_pages = polls.filter_by_fleet(pages, fleet)
    records = polls.all_trip_tables(fleet_pages).select(
        *_STOP_RECORD_FIELDS, as_date("fetched_at").alias("poll_date")
    )
    run_in_parallel(
        pages.sparkSession,
        lambda: partition_overwrite_writer(records, "poll_date")
        .options(**_JSON_WRITE_OPTIONS)
        .json(path),
        lambda: _report_failures(
            polls.failed_pages(fleet_pages), fleet_pages, failures_path
        ),
    )


def read_stop_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by `dump_stop_pages`, including their `poll_date`."""
    return read_output(
        spark, path, "json", f"{to_ddl(_STOP_RECORD_FIELDS)}, poll_date date"
    )
