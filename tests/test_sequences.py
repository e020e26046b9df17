"""Check that splitting skewed keys does not change window scan, quantile or lookup results."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows
from tripwake.operators import sequences as seq
from tripwake.operators.joins import lookup_join
from tripwake.operators.quantiles import (
    mean,
    median,
    nearest_rank,
    percentile,
    ranked_values,
)
from tripwake.operators.sequences import Sequences
from tripwake.session import BROADCAST_ROWS, SLICE_ROWS, TASK_ROWS

SCHEMA = "k int, t int, v bigint"


def make_skewed_rows(count: int) -> list[tuple]:
    """Generate rows skewed towards key 0 and the null key, with long runs of null values."""
    rng = Random(3)
    return [
        (
            rng.choice([0, 0, None, 1 + t % 40]),
            t,
            rng.randrange(-9, 9) if t % 150 < 60 and t % 3 else None,
        )
        for t in range(count)
    ]


def make_all_scans() -> dict[str, seq.ScanSpec]:
    return {
        "before": seq.previous("v"),
        "after": seq.following("v"),
        "last": seq.last_known("v"),
        "earlier": seq.last_known("v", own=False),
        "next": seq.next_known("v"),
        "later": seq.next_known("v", own=False),
        "total": seq.running("sum", "v"),
        "highest": seq.running("max", "v", own=False),
        "lowest": seq.overall("min", "v"),
        "grand_total": seq.overall("sum", "v"),
        "place": seq.position(),
    }


def expected_scan_results(rows: list[tuple]) -> list[tuple]:
    values = [v for _, _, v in rows]

    def aggregate_non_null(agg_func, window_values):
        non_null = [v for v in window_values if v is not None]
        return agg_func(non_null) if non_null else None

    return [
        (
            *row,
            (values[i - 1],) if i else None,
            (values[i + 1],) if i + 1 < len(rows) else None,
            aggregate_non_null(list.pop, values[: i + 1]),
            aggregate_non_null(list.pop, values[:i]),
            aggregate_non_null(lambda non_null: non_null[0], values[i:]),
            aggregate_non_null(lambda non_null: non_null[0], values[i + 1 :]),
            aggregate_non_null(sum, values[: i + 1]),
            aggregate_non_null(max, values[:i]),
            aggregate_non_null(min, values),
            aggregate_non_null(sum, values),
            i + 1,
        )
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("slice_rows", [1, 7, 10**9])
def test_scans_per_key(spark, set_limit, slice_rows):
    set_limit(SLICE_ROWS, slice_rows)
    rows = make_skewed_rows(400)
    sequences = Sequences.of(spark.createDataFrame(rows, SCHEMA), ["k"], ["t"])
    assert sequences.sliced == (slice_rows < 400)
    groups = groupby(sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0])
    expected = [
        row for _, group in groups for row in expected_scan_results(list(group))
    ]
    assert sequences.scan(**make_all_scans()).rows.orderBy("t").collect() == sorted(
        expected, key=lambda row: row[1]
    )


@pytest.mark.parametrize("count", [0, 1, 300])
def test_scans_without_partition_keys(spark, count):
    rows = make_skewed_rows(count)
    sequences = Sequences.of(spark.createDataFrame(rows, SCHEMA), [], ["t"])
    assert sequences.scan(**make_all_scans()).rows.orderBy(
        "t"
    ).collect() == expected_scan_results(rows)


def test_skewed_key_is_split_evenly_across_slices(spark):
    df = spark.range(1_500_000).selectExpr(
        "if(id % 3 = 0, -1, id div 50) AS k", "id AS t"
    )
    sequences = Sequences.of(df, ["k"], ["t"])
    max_slice_rows = (
        sequences.frame.groupBy("k", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 1_500_000 / 16
    numbered_df = sequences.scan(place=seq.position()).rows
    assert numbered_df.where("k = -1 AND place != t div 3 + 1").isEmpty()


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(spark):
    df = spark.range(600_000).selectExpr("if(id % 2 = 0, 0, id % 9) AS k", "0 AS t")
    deduplicated = Sequences.of_distinct(df, ["k"], ["t"], n=F.count("*"))
    assert deduplicated.sliced
    assert tuple(deduplicated.rows.agg(F.count("*"), F.sum("n")).first()) == (
        9,
        600_000,
    )


def test_backward_fill_in_window_partition_that_spills(spark):
    df = spark.range(20_000).selectExpr(
        "0 AS k", "id AS t", "if(id % 5000 = 4999, id, NULL) AS v"
    )
    filled_df = Sequences.of(df, ["k"], ["t"]).scan(v=seq.next_known("v")).rows
    assert filled_df.where("v IS DISTINCT FROM t div 5000 * 5000 + 4999").isEmpty()


@pytest.mark.parametrize("slice_rows", [2, 10**9])
def test_quantiles_are_exact(spark, set_limit, slice_rows):
    set_limit(SLICE_ROWS, slice_rows)
    rows = make_skewed_rows(400)
    ranked_df = ranked_values(spark.createDataFrame(rows, SCHEMA), ["k"], "v")
    result_df = ranked_df.groupBy("k").agg(
        mean("v"), median("v"), percentile("v", 0.85), nearest_rank("v", 90)
    )
    expected = []
    for key in {k for k, _, _ in rows}:
        values = sorted(v for k, _, v in rows if k == key and v is not None)
        if not values:
            expected.append((key, None, None, None, None))
            continue
        p50, p85 = np.quantile(values, [0.5, 0.85]).tolist()
        expected.append(
            (
                key,
                sum(values) / len(values),
                p50,
                p85,
                values[-(-9 * len(values) // 10) - 1],
            )
        )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("broadcast_rows", [3, 1000])
def test_lookup_join_with_and_without_broadcast(spark, set_limit, broadcast_rows):
    set_limit(BROADCAST_ROWS, broadcast_rows)
    rows = make_skewed_rows(100)
    names = {k: f"key {k}" for k in range(20)}
    lookup_df = spark.createDataFrame(list(names.items()), "k int, name string")
    joined_df = lookup_join(
        spark.createDataFrame(rows, SCHEMA), lookup_df, ["k"], salt_by="t"
    )
    assert_same_rows(joined_df, [(*row, names.get(row[0])) for row in rows])


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_deduplication_task_size_stays_bounded_as_table_grows(spark, set_limit, count):
    set_limit(SLICE_ROWS, 256)
    set_limit(TASK_ROWS, 1000)
    df = spark.range(count).selectExpr("id div 4 AS k", "id % 4 AS t")
    numbered_df = (
        Sequences.of_distinct(df, ["k"], ["t"]).scan(place=seq.position()).rows
    )
    partition_counts_df = (
        numbered_df.where("place = t + 1").groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == count and max(partition_sizes) < 1500
