"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tripwake.session import BROADCAST_ROWS
from tripwake.storage.scratch import materialize

# Streaming rows cannot be counted in advance, so every key gets this many salt buckets.
_STREAM_SALTS = 64


def _with_salt_counts(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], row_limit: int
) -> list[DataFrame]:
    """Add `_salts`, the number of salt buckets for each key, to both sides of the join."""
    if df.isStreaming:
        return [
            side.withColumn("_salts", lit(_STREAM_SALTS)) for side in (df, lookup_df)
        ]
    skewed_keys = (
        df.groupBy(join_keys)
        .agg(ceil(count("*") / row_limit).alias("_salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(row_limit)
    )
    salt_counts = broadcast(materialize(skewed_keys, "salts"))
    return [
        side.join(salt_counts, join_keys, "left").fillna({"_salts": 1})
        for side in (df, lookup_df)
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table with one row per key, salting skewed keys to spread them across tasks.

    The number of salt buckets for a key scales with its row count. Rows are assigned to buckets by
    hashing `salt_by`, which should be an evenly distributed column.
    """
    join_keys = list(join_keys)
    df, lookup_df = _with_salt_counts(
        df, lookup_df, join_keys, BROADCAST_ROWS.of(df.sparkSession)
    )
    salted_df = df.withColumn("_salts", pmod(xxhash64(salt_by), col("_salts")))
    replicated_df = lookup_df.withColumn(
        "_salts", expr("explode(sequence(0L, _salts - 1))")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salts"], how).drop("_salts")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if the lookup table has few enough rows, otherwise a `salted_join`.

    `lookup_df` should be narrow and materialized, as its size is estimated by counting its rows.
    """
    if lookup_df.count() <= BROADCAST_ROWS.of(df.sparkSession):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_by, how)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows that match a row of `keys_df` (null-safe), plus some false positives.

    `df` is not shuffled, so this is a cheap way to prune wide rows before an exact join. The keys
    are broadcast as a Bloom filter of at most `BROADCAST_ROWS` words, with each key setting three
    bits in one word. The false positive rate grows with the number of keys per word. The key
    columns must have the same types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    n_words = max(BROADCAST_ROWS.of(df.sparkSession), 1)
    word_idx = expr(f"shiftrightunsigned({hash_sql}, 18) % {n_words}")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys_df.groupBy(word_idx.alias("_word")).agg(
        expr(f"bit_or({mask_sql}) AS _bits")
    )
    all_bits_set = expr(f"(({mask_sql}) & ~_bits) = 0")
    return df.join(
        broadcast(bloom_filter), (word_idx == col("_word")) & all_bits_set, "left_semi"
    )
