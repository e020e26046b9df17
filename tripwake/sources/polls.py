"""Parse raw responses from the two vendor services: JSON arrays of readings and HTML stop pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode

from tripwake.functions import markup, strict_json
from tripwake.functions.clock import as_date
from tripwake.functions.columns import first_match, is_true, with_pushdown_barrier
from tripwake.operators.joins import lookup_join
from tripwake.schemas import STOP_FIELDS
from tripwake.session import allow_duplicate_json_keys, use_small_arrow_batches

POLL_COLUMNS = ("fetch_id", "fetched_at", "vehicle_id")


def filter_by_fleet(polls: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return the polls whose `vehicle_id` is in `fleet`."""
    vehicle_ids = fleet.select("vehicle_id")
    return lookup_join(
        polls, vehicle_ids, ["vehicle_id"], salt_by="fetch_id", how="left_semi"
    )


def failed_polls(polls: DataFrame, failure_reason: Column) -> DataFrame:
    """Return the polls with a non-null `failure_reason`, without their response bodies."""
    report = polls.select(
        *POLL_COLUMNS,
        "http_status",
        failure_reason.alias("reason"),
        as_date("fetched_at").alias("poll_date"),
    )
    return report.where("reason IS NOT NULL")


def _is_http_success() -> Column:
    return is_true(col("http_status").between(200, 299))


def _array_length(responses: DataFrame) -> Column:
    allow_duplicate_json_keys(responses.sparkSession)
    return strict_json.array_length("body")


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return responses that lack a 2xx status or a complete JSON array, with the failure reason."""
    failure_conditions = {
        "no_answer": col("body").isNull(),
        "http_error": ~_is_http_success(),
        "not_an_array": _array_length(responses).isNull(),
    }
    return failed_polls(responses, first_match(failure_conditions))


def explode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per array element, with 1-based `record_no` and single-line JSON `payload`."""
    elements = strict_json.extract_array_elements("body")
    return (
        responses.where(_is_http_success())
        .select(
            *POLL_COLUMNS,
            "body",
            with_pushdown_barrier(_array_length(responses)).alias("length"),
        )
        .where("length > 0")
        .select(*POLL_COLUMNS, posexplode(elements).alias("place", "payload"))
        .selectExpr(*POLL_COLUMNS, "place + 1L AS record_no", "payload")
    )


def failed_pages(pages: DataFrame) -> DataFrame:
    """Return pages that lack a 200 status or an HTML table, with the failure reason."""
    failure_conditions = {
        "no_answer": col("html").isNull(),
        "http_error": ~col("http_status").eqNullSafe(200),
        "no_table": ~markup.has_table("html"),
    }
    return failed_polls(pages, first_match(failure_conditions))


def _explode_stop_records(
    pages: DataFrame, tables: Column, trip_column: str
) -> DataFrame:
    """Return one stop record per HTML table row, using the last column if a header is duplicated.

    `row_no` is the position within the table and `record_no` the position within the page.
    """
    use_small_arrow_batches(pages.sparkSession)
    field_names = ", ".join(f"'{name}'" for name in STOP_FIELDS)
    cell_indices_sql = f"""transform(array({field_names}),
        name -> size(header) - int(nullif(array_position(reverse(header), name), 0)))"""
    fields = [
        f"get(cells, places[{index}]) AS {name}"
        for index, name in enumerate(STOP_FIELDS)
    ]
    row_offsets_sql = """aggregate(tables, array(0L),
        (counts, table) -> array_append(counts, element_at(counts, -1) + size(table.rows)))"""
    passthrough_cols = [*POLL_COLUMNS, "heading_no", trip_column]
    return (
        pages.where("html IS NOT NULL AND http_status = 200")
        .select(*POLL_COLUMNS, tables.alias("tables"))
        .selectExpr(
            *POLL_COLUMNS,
            f"inline(arrays_zip(tables, {row_offsets_sql})) AS (table, rows_before)",
        )
        .select(*POLL_COLUMNS, "table.*", "rows_before")
        .withColumns({trip_column: col("last_word"), "places": expr(cell_indices_sql)})
        .select(
            *passthrough_cols,
            "places",
            "rows_before",
            posexplode("rows").alias("place", "cells"),
        )
        .selectExpr(
            *passthrough_cols,
            "place + 1L AS row_no",
            "rows_before + place + 1 AS record_no",
            *fields,
        )
    )


def all_trip_tables(pages: DataFrame) -> DataFrame:
    """Extract the stop records of every trip; `event_no_trip` is the last word of its heading."""
    return _explode_stop_records(
        pages, markup.tables_under_headings("html"), "event_no_trip"
    )


def first_trip_table(pages: DataFrame) -> DataFrame:
    """Extract stops from each page's first table; `trip_id` is the first heading's last word."""
    return _explode_stop_records(pages, markup.first_table("html"), "trip_id")
