"""Staging and archive files, stored as gzipped CSV with a header so other tools can load them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tripwake.functions.clock import as_date, operation_date
from tripwake.functions.columns import ColumnOrName
from tripwake.schemas import READING_COLUMNS, to_ddl
from tripwake.storage.files import ManagedDirectory
from tripwake.storage.outputs import read_output, partition_overwrite_writer
from tripwake.storage.scratch import cached
from tripwake.storage.table import Step

# RFC 4180 quoting; leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Cap the rows per file: gzip is not splittable, so each file is read by a single task.
_MAX_RECORDS_PER_FILE = 2_000_000


def read_staging(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read staging files, matching columns to `schema` by position."""
    return read_output(spark, path, "csv", schema, **CSV_DIALECT)


@contextmanager
def staged(rows: DataFrame, staging: str) -> Iterator[DataFrame]:
    """Write `rows` to a new directory in `staging`, yield the staged data and clean up on exit."""
    staging_dir = ManagedDirectory(rows.sparkSession, staging)
    path = f"{staging_dir.path}/{staging_dir.new_name('load')}"
    try:
        rows.write.options(
            **_CSV_WRITE_OPTIONS,
            compression="gzip",
            maxRecordsPerFile=_MAX_RECORDS_PER_FILE,
        ).csv(path)
        with cached(
            read_staging(rows.sparkSession, path, to_ddl(dict(rows.dtypes)))
        ) as staged_df:
            yield staged_df
    finally:
        staging_dir.release_all()


def archive(
    rows: DataFrame,
    columns: Sequence[ColumnOrName],
    archive_date: Column,
    path: str,
    step: Step | None = None,
    codec: str = "gzip",
) -> None:
    """Archive the selected columns as compressed CSV, partitioned by `archive_date`."""
    columns = (*columns, archive_date.alias("archive_date"))
    writer = partition_overwrite_writer(
        rows, "archive_date", step=step, columns=columns
    ).options(**_CSV_WRITE_OPTIONS)
    writer.options(compression=codec, maxRecordsPerFile=_MAX_RECORDS_PER_FILE).csv(path)


def archive_readings(
    readings: DataFrame,
    path: str,
    step: Step | None = None,
    codec: str = "gzip",
    with_arrival: bool = False,
) -> None:
    """Archive readings partitioned by service day; those without one go to the null partition.

    Without a `step`, existing partitions for the same days are overwritten. `with_arrival`
    adds `received_at` and `message_id` so the original message order can be recovered.
    """
    columns = [col(name).alias(name.upper()) for name in _archive_columns(with_arrival)]
    archive(readings, columns, as_date(operation_date("opd_date")), path, step, codec)


def read_archived_readings(
    spark: SparkSession, path: str, with_arrival: bool = False
) -> DataFrame:
    """Read archived readings as typed columns plus `archive_date`; empty strings become null.

    `with_arrival` reads a loader's archive and adds the `step` or draft that wrote each reading.
    """
    columns = _archive_columns(with_arrival) | (
        {"step": "string"} if with_arrival else {}
    )
    schema = f"{to_ddl(columns)}, archive_date date"
    df = read_output(spark, path, "csv", schema, multiLine=True, **CSV_DIALECT)
    return df.select("archive_date", *columns)


def _archive_columns(with_arrival: bool) -> dict[str, str]:
    arrival_cols = {"received_at": "timestamp_ntz", "message_id": "bigint"}
    return READING_COLUMNS | arrival_cols if with_arrival else READING_COLUMNS
