"""Idempotent file outputs: rerunning a write does not create duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, replace
from pyspark.sql.types import StructType

from tripwake.functions.clock import as_date
from tripwake.functions.columns import ColumnOrName
from tripwake.schemas import to_ddl
from tripwake.sources.tables import create_empty_df
from tripwake.storage.files import ManagedDirectory
from tripwake.storage.table import PartitionSpec, Step, Table

_JOURNAL_MAX_LINES_PER_FILE = 50_000


def partition_overwrite_writer(
    df: DataFrame,
    *partition_cols: str,
    step: Step | None = None,
    columns: Sequence[ColumnOrName] = ("*",),
) -> DataFrameWriter:
    """Return a writer configured for dynamic partition overwrite on `partition_cols`.

    If `step` is given, it becomes an extra partition level. Output then accumulates across steps,
    and rerunning a step or draft overwrites its previous attempt.
    """
    if step:
        columns = (*columns, step.draft_name(str(step)).alias("step"))
        partition_cols = (*partition_cols, "step")
    writer = df.select(*columns).write.partitionBy(*partition_cols)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def read_output(
    spark: SparkSession, path: str, kind: str, schema: str, **options
) -> DataFrame:
    """Read an output in file format `kind`; return an empty DataFrame if it was never written."""
    if not ManagedDirectory(spark, path).names():
        return create_empty_df(spark, schema)
    df = spark.read.format(kind).schema(schema).options(**options).load(path)
    return df.select(StructType.fromDDL(schema).names)


def store(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite the table at `path` with `df`, partitioned by `partition_col`, and read it back."""
    dtypes = dict(df.dtypes)
    partition_spec = PartitionSpec.by_column(partition_col, dtypes[partition_col])
    table = Table(df.sparkSession, path, to_ddl(dtypes), division=partition_spec)
    table.replace(df)
    return table.read()


def write_and_read_partitions(
    df: DataFrame, path: str, *partition_cols: str
) -> DataFrame:
    """Overwrite the Parquet partitions present in `df` and return the full dataset at `path`."""
    partition_overwrite_writer(df, *partition_cols).parquet(path)
    return read_output(
        df.sparkSession, path, "parquet", to_ddl(dict(df.dtypes))
    ).select(df.columns)


def write_quarantine(
    rejected_df: DataFrame, path: str, step: Step | None = None
) -> None:
    """Write rejected messages with their payload and reason, partitioned by received date."""
    quarantine_df = rejected_df.select(
        "message_id",
        "received_at",
        "polled_vehicle_id",
        "flush_no",
        "reason",
        "payload",
        as_date("received_at").alias("received_date"),
    )
    partition_overwrite_writer(quarantine_df, "received_date", step=step).parquet(path)


def _replace_newlines(column: str) -> Column:
    return replace(replace(column, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def write_journal(messages: DataFrame, path: str, step: Step) -> None:
    """Write each payload to the journal as one line of text, partitioned by received date."""
    columns = as_date("received_at").alias("journal_date"), _replace_newlines(
        "payload"
    ).alias("line_text")
    writer = partition_overwrite_writer(
        messages, "journal_date", step=step, columns=columns
    )
    writer.option("maxRecordsPerFile", _JOURNAL_MAX_LINES_PER_FILE).text(path)


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """Read the journal as one row per line, with `journal_date` and `line_text`.

    The files are small and are read whole because the line reader drops a leading byte order mark.
    """
    files = read_output(
        spark, path, "text", "value string, journal_date date", wholetext=True
    )
    lines_sql = r"explode(split(left(value, length(value) - 1), '\n')) AS line_text"
    return files.where("value != ''").selectExpr("journal_date", lines_sql)
