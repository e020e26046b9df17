"""Map extracts: text files with a header and one longitude, latitude and speed per line."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    monotonically_increasing_id,
    split,
    struct,
)

from tripwake.functions.columns import with_pushdown_barrier
from tripwake.functions.numbers import decimal_text, integer_text
from tripwake.operators.joins import lookup_join
from tripwake.schemas import to_ddl
from tripwake.storage.scratch import materialize

# The delimiter is a literal backslash followed by "t", not a tab character.
SEPARATOR = "\\t"


def read_extract_files(
    spark: SparkSession, path: str, partition_cols: Mapping[str, str] = {}
) -> DataFrame:
    """Read all files under `path` into rows of `file_id`, `line_no` and `line_text`.

    Files are numbered from 1 in path order, and lines from 1 within each file, even when a large
    file is split across tasks. `partition_cols` maps partition column names to types; their
    values come from directory names such as `route_id=4`.
    """
    reader = spark.read.schema(to_ddl({"value": "string", **partition_cols}))
    lines = reader.text(path, recursiveFileLookup=not partition_cols).select(
        *partition_cols,
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("counter"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines, "lines")
    split_keys = ["file_path", "file_block_start"]
    split_stats = lines.groupBy(split_keys).agg(
        F.min("counter").alias("first"), count("*").alias("n")
    )
    # The unpartitioned window holds one row per file split, no more than Spark lists to plan the scan.
    split_offsets = split_stats.selectExpr(
        *split_keys,
        "bigint(dense_rank() OVER (ORDER BY file_path)) AS file_id",
        "sum(n) OVER (PARTITION BY file_path ORDER BY file_block_start) - n - first AS shift",
    )
    joined = lookup_join(lines, split_offsets, split_keys, salt_by="counter")
    return joined.selectExpr(
        "file_id", "counter + shift + 1 AS line_no", "line_text", *partition_cols
    )


def parse_extract_points(
    lines: DataFrame, separator: str = SEPARATOR, footer: bool = True
) -> DataFrame:
    """Parse extract lines into `longitude`, `latitude` and `speed`, dropping invalid lines.

    Each file's header is skipped, as is its last line if `footer` is true. A line is valid if it
    starts with two decimals and an integer; any extra fields are ignored.
    """
    boundary_exprs = (
        [F.min("line_no"), F.max("line_no")] if footer else [F.min("line_no")]
    )
    skipped_lines = (
        lines.groupBy("file_id")
        .agg(array(*boundary_exprs).alias("ends"))
        .select("file_id", explode("ends").alias("line_no"))
    )
    point = struct(
        decimal_text(get("fields", 0)).alias("longitude"),
        decimal_text(get("fields", 1)).alias("latitude"),
        integer_text(get("fields", 2)).alias("speed"),
    )
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    return (
        lines.withColumn("fields", split("line_text", re.escape(separator), 4))
        .select(*passthrough_cols, with_pushdown_barrier(point).alias("point"))
        .select(*passthrough_cols, "point.*")
        .dropna()
        .join(skipped_lines, ["file_id", "line_no"], "left_anti")
    )
