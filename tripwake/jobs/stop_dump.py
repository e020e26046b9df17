"""Load the full stop page scrape, including the events for every trip on each page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, unix_date

from tripwake.functions import strict_json
from tripwake.jobs.landing import read_stop_records
from tripwake.operators import stop_rules
from tripwake.operators.reading_rules import OK
from tripwake.operators.stop_rules import FOR_ENRICHING, FOR_LOADING, StopRules
from tripwake.schemas import STOP_FIELDS, TABLE_SCHEMAS
from tripwake.session import run_in_parallel
from tripwake.storage.outputs import partition_overwrite_writer
from tripwake.storage.scratch import materialize
from tripwake.storage.table import PartitionSpec, Step, Table
from tripwake.storage.warehouse import Warehouse
from tripwake.storage.worklist import Worklist

_RECORD_KEYS = ("fetch_id", "heading_no", "row_no")


def _to_decoded_messages(records: DataFrame) -> DataFrame:
    """Convert records to decoded messages, with the record key as id and a flush per poll date."""
    return records.select(
        col("fetched_at").alias("received_at"),
        struct(*_RECORD_KEYS).alias("message_id"),
        unix_date("poll_date").cast("bigint").alias("flush_no"),
        lit(True).alias("well_formed"),
        col("event_no_trip").alias("trip_id"),
        strict_json.encode(struct("event_no_trip", *STOP_FIELDS)).alias("record"),
        *STOP_FIELDS,
        "is_new",
    )


def load_stop_dump(dump_path: str, warehouse: Warehouse) -> DataFrame:
    """Load new pages from `dump_path` using the same logic as the two stop subscribers.

    Accepted records are appended to the stopevent table and update their trips; rejected records
    are quarantined. Each poll date is one flush, so a date with new pages is revalidated in full.
    Returns all records appended so far, with their `fetch_id`, `heading_no` and `row_no`.
    """
    spark = warehouse.spark
    state_path = f"{warehouse.path}/stop_dump"
    partition_spec = PartitionSpec.by_column("poll_date", "date")
    page_worklist = Worklist(
        spark, state_path, "fetch_id bigint, poll_date date", partition_spec
    )
    key_schema = ", ".join(f"{name} bigint" for name in _RECORD_KEYS)
    appended_table = Table(
        spark, f"{state_path}/appended", f"{key_schema}, {TABLE_SCHEMAS['stopevent']}"
    )
    records = read_stop_records(spark, dump_path)

    def find_new_pages() -> DataFrame:
        available_pages = records.select("fetch_id", "poll_date").distinct()
        return available_pages.join(page_worklist.items.read(), "fetch_id", "left_anti")

    def validate_and_quarantine(
        events: DataFrame, rules: StopRules, quarantine_name: str, step: Step
    ) -> DataFrame:
        passthrough_cols = ["received_at", "message_id", "flush_no", "record", "is_new"]
        validated_df = stop_rules.judge(
            materialize(
                stop_rules.validate_events(events, rules, passthrough_cols), "screened"
            )
        )
        rejected_df = validated_df.where(
            col("is_new") & (col("reason") != OK)
        ).selectExpr(
            "message_id.*", "reason", "record", "CAST(received_at AS date) AS poll_date"
        )
        partition_overwrite_writer(rejected_df, "poll_date", step=step).parquet(
            warehouse.quarantine(quarantine_name)
        )
        return validated_df.where(col("reason") == OK)

    def append_stop_events(events: DataFrame, step: Step) -> None:
        accepted_df = validate_and_quarantine(
            events, FOR_LOADING, "dumped_stop_events", step
        ).where("is_new")
        stop_events = stop_rules.to_stop_events(accepted_df, FOR_LOADING)
        warehouse.stopevent.append(stop_events, step)
        appended_table.append(stop_events.select("*", "message_id.*"), step)

    def enrich_trips(events: DataFrame, step: Step) -> None:
        accepted_df = validate_and_quarantine(
            events, FOR_ENRICHING, "dumped_trip_updates", step
        )
        stop_events = stop_rules.to_stop_events(accepted_df, FOR_ENRICHING)
        warehouse.enrich_trips(
            materialize(stop_rules.backfill_from_later_events(stop_events), "filled"),
            step,
        )

    def load_pages(new_pages: DataFrame, step: Step) -> None:
        dates = page_worklist.items.partitions_of(new_pages)
        loaded_pages = page_worklist.items.read(dates).where(
            col("run_no") < step.number
        )
        all_pages = loaded_pages.union(new_pages).selectExpr(
            "fetch_id", f"run_no = {step.number} AS is_new"
        )
        partition_records = records.where(partition_spec.partition().isin(dates))
        events = _to_decoded_messages(partition_records.join(all_pages, "fetch_id"))
        run_in_parallel(
            spark,
            lambda: append_stop_events(events, step),
            lambda: enrich_trips(events, step),
        )

    page_worklist.run(find_new_pages, load_pages)
    return appended_table.read()
