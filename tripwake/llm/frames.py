"""DataFrame helpers shared by the corpus operators.

Operators pack the caller's columns into a single struct, `row`, to avoid name collisions with
intermediate columns. A result column replaces any input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    count,
    inline,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
)

from tripwake.functions.columns import ColumnOrName, as_column, alias_columns
from tripwake.session import BROADCAST_ROWS
from tripwake.storage.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into a `row` struct and add the working columns."""
    return df.select(struct("*").alias("row"), *alias_columns(working_cols))


def unpack(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the `row` struct into columns and append the result columns."""
    replaced = {name.lower() for name in result_cols}
    input_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def utf8(text: ColumnOrName) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def content_digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 digest of the text, treating null as empty."""
    return unhex(sha2(utf8(text), 256))


def apply_arrow_udf(
    func: Callable[[Iterator], Iterator[dict[str, object]]],
    schema: str,
    *inputs: ColumnOrName,
) -> Column:
    """Apply `func` to Arrow batches, producing the columns of `schema` for use in `select`.

    `func` takes an iterator of arrays (or lists of arrays, for multiple inputs) and yields dicts
    mapping column names to arrays. Output batches may be any size but must preserve row order.
    """
    is_multi_input = len(inputs) > 1

    def process_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (
            batch.flatten() if is_multi_input else batch.field(0) for batch in structs
        )
        for columns in func(batches):
            yield pa.record_batch(columns).to_struct_array()

    input_struct = struct(
        *(as_column(col).alias(f"input{n}") for n, col in enumerate(inputs))
    )
    # Wrap the UDF in a generator so it is evaluated once, however many downstream filters use it.
    return inline(array(arrow_udf(process_batches, f"struct<{schema}>")(input_struct)))


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_materialized(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a narrow table on non-skewed keys, broadcasting it if small to avoid a shuffle."""
    can_broadcast = table.count() <= BROADCAST_ROWS.of(df.sparkSession)
    return df.join(broadcast(table) if can_broadcast else table, list(keys), how)


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop rows with a null id and keep, for each id, the row whose content sorts last.

    The check for duplicates shuffles only the ids.
    """
    valid_df = df.where(F.col(id_col).isNotNull())
    counts = valid_df.groupBy(F.col(id_col).alias("id")).agg(count("*").alias("n"))
    if (counts.agg(F.max("n")).first()[0] or 0) <= 1:
        return valid_df
    sort_key = struct(F.col(content_col), struct("*").cast("string"))
    packed = pack(valid_df, id=F.col(id_col), rank=sort_key)
    return unpack(packed.groupBy("id").agg(max_by("row", "rank").alias("row")))
