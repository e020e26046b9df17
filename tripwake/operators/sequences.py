"""Window functions that stay exact and parallel under key skew.

A Spark window sorts all rows of a key in one task. `Sequences` first takes a bounded sample. If
no key is skewed, its scans are plain windows that share one shuffle and one sort. Otherwise the
skewed keys are range-partitioned into slices of consecutive rows. Each slice is then scanned
independently, and the results are combined through a small table with one summary per slice.

    trips = Sequences.of(readings, ["trip_id"], ["tstamp", "seq"])
    trips.scan(before=previous("meters"), latitude=last_known("latitude")).rows
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    rand,
    sort_array,
    struct,
    xxhash64,
)

from tripwake.functions.columns import ColumnOrName, as_column, alias_columns
from tripwake.session import SLICE_ROWS, TASK_ROWS
from tripwake.storage.scratch import materialize

_SAMPLES_PER_SLICE = 32
_SLICES_PER_TASK = 4
_MAX_TASKS = 4096
_RUN_ROWS = 4096

_FRAMES = {
    "before": "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "through": "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    "all": "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}
# For each aggregate, the SQL that merges a slice's result with the result over the other slices.
_MERGES = {
    "last": "coalesce({own}, {others})",
    "next": "coalesce({own}, {others})",
    "sum": "coalesce({own} + {others}, {own}, {others})",
    "max": "greatest({own}, {others})",
    "min": "least({own}, {others})",
}


@dataclass(frozen=True)
class ScanSpec:
    """An aggregate (`fold`) over the non-null values in each row's window frame (`span`)."""

    value: Column
    fold: str
    span: str

    def over(self, value: str, window: str) -> str:
        if self.fold == "next":
            # Use lead(): a frame ending at UNBOUNDED FOLLOWING would be recomputed for every row.
            lead_sql = f"lead({value}) IGNORE NULLS OVER ({window})"
            return (
                lead_sql if self.span == "after" else f"coalesce({value}, {lead_sql})"
            )
        nulls_clause = " IGNORE NULLS" if self.fold == "last" else ""
        return (
            f"{self.fold}({value}){nulls_clause} OVER ({window} {_FRAMES[self.span]})"
        )

    def of_slice(self, value: str, order: str) -> str:
        if self.fold in ("last", "next"):
            agg_name = "max_by" if self.fold == "last" else "min_by"
            return f"{agg_name}({value}, if({value} IS NULL, NULL, struct({order})))"
        return f"{self.fold}({value})"

    def over_other_slices(self, value: str, window: str) -> str:
        span = {"through": "before", "onwards": "after"}.get(self.span, self.span)
        return replace(self, span=span).over(value, window)

    def merged(self, own: str, others: str) -> str:
        if self.span == "all":
            return f"coalesce({others}, {own})"
        return _MERGES[self.fold].format(own=own, others=others)


def previous(*columns: str) -> ScanSpec:
    """Return a scan for a struct of the previous row's columns; null for the first row."""
    return ScanSpec(struct(*columns), "last", "before")


def following(*columns: str) -> ScanSpec:
    """Return a scan for a struct of the next row's columns; null for the last row."""
    return ScanSpec(struct(*columns), "next", "after")


def last_known(value: ColumnOrName, *, own: bool = True) -> ScanSpec:
    """Forward-fill with the last non-null value. `own=False` excludes the current row."""
    return ScanSpec(as_column(value), "last", "through" if own else "before")


def next_known(value: ColumnOrName, *, own: bool = True) -> ScanSpec:
    """Backfill with the next non-null value. `own=False` excludes the current row."""
    return ScanSpec(as_column(value), "next", "onwards" if own else "after")


def running(agg_name: str, value: ColumnOrName, *, own: bool = True) -> ScanSpec:
    """Return a cumulative "sum", "min" or "max" scan. `own=False` excludes the current row."""
    return ScanSpec(as_column(value), agg_name, "through" if own else "before")


def overall(agg_name: str, value: ColumnOrName) -> ScanSpec:
    """Return a scan for the "sum", "min" or "max" of the whole sequence."""
    return ScanSpec(as_column(value), agg_name, "all")


def position() -> ScanSpec:
    """Return a scan for the 1-based row number within each sequence."""
    return running("sum", lit(1))


@dataclass(frozen=True)
class _SkewStats:
    """Skew statistics estimated from a sample.

    `n_rows` is the estimated row count. `cuts` holds each skewed key's sorted slice boundaries
    (`_cuts`) and the maximum number of boundaries per key. `flooded` is true if the duplicates
    of a single row fill a slice.
    """

    n_rows: int
    cuts: tuple[DataFrame, int] | None = None
    flooded: bool = False


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by `keys` and sorted by `order`, which must be unique within each key.

    Nulls sort first, and a null key is treated like any other key.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Sequences:
        """Build sequences from `rows`. Sampling adds a read, so materialize expensive inputs.

        Without keys all rows form one sequence, which is sliced regardless of its size.
        """
        unsliced = cls(rows, tuple(keys), tuple(order))
        boundaries = unsliced._spread().cuts
        return unsliced._cut(*boundaries) if boundaries else unsliced

    @classmethod
    def of_distinct(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        **aggregates: Column,
    ) -> Sequences:
        """Build sequences deduplicated on `keys` and `order`, aggregating over the duplicates.

        Without skewed keys, deduplication and all later scans share one shuffle. Heavily
        duplicated rows are aggregated before the shuffle to avoid overloading a single task.
        """
        raw = cls(rows, tuple(keys), tuple(order))
        stats = raw._spread()
        boundaries = stats.cuts
        if not stats.flooded:
            rows = _repartition_by_row_count(
                rows, [*keys, *order] if boundaries else keys, stats.n_rows
            )
        grouped = rows.groupBy(*keys, *order)
        deduplicated = grouped.agg(
            count("*").alias("_copies"), *alias_columns(aggregates)
        ).drop("_copies")
        unsliced = replace(raw, frame=deduplicated)
        return unsliced._cut(*boundaries) if boundaries else unsliced

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_slice") if self.sliced else self.frame

    def with_columns(self, **columns: Column) -> Sequences:
        return replace(self, frame=self.frame.withColumns(columns))

    def where(self, condition: Column | str) -> Sequences:
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **scans: ScanSpec) -> Sequences:
        """Add or replace one column per scan. All scans read the original input columns."""
        inputs = {f"_in_{name}": scan.value for name, scan in scans.items()}
        rows = self.frame.withColumns(inputs)
        window = _window_spec_sql(
            [*self.keys, "_slice"] if self.sliced else self.keys, self.order
        )
        scanned = rows.withColumns(
            {
                name: expr(scan.over(f"_in_{name}", window))
                for name, scan in scans.items()
            }
        )
        if self.sliced:
            scanned = self._add_other_slices(scanned, rows, scans)
        return replace(self, frame=scanned.drop(*inputs))

    def as_arrays(
        self, array_columns: Sequence[str], of_first: Sequence[str] = ()
    ) -> DataFrame:
        """Collect `array_columns` into ordered arrays per key, with `of_first` from its first row.

        Short runs of rows are sorted in parallel, so the task that receives a skewed key only
        has to concatenate plain arrays.
        """
        collected = collect_list(struct("_place", *array_columns, *of_first))
        sorted_rows = sort_array(collected).alias("_all")
        first_exprs = [f"_all[0].{name} AS {name}" for name in of_first]
        runs = (
            self.scan(_place=position())
            .rows.groupBy(*self.keys, expr(f"_place div {_RUN_ROWS} AS _run"))
            .agg(sorted_rows)
            .selectExpr(
                *self.keys,
                "_run AS _place",
                *(f"_all.{name}" for name in array_columns),
                *first_exprs,
            )
        )
        array_exprs = (f"flatten(_all.{name}) AS {name}" for name in array_columns)
        return (
            runs.groupBy(*self.keys)
            .agg(sorted_rows)
            .selectExpr(*self.keys, *array_exprs, *first_exprs)
        )

    def _add_other_slices(
        self, scanned: DataFrame, rows: DataFrame, scans: dict[str, ScanSpec]
    ) -> DataFrame:
        slice_key = [*self.keys, "_slice"]
        order = ", ".join(self.order)
        cross_slice_window = _window_spec_sql(self.keys, ["_slice"])
        slice_aggs = {
            name: expr(scan.of_slice(f"_in_{name}", order))
            for name, scan in scans.items()
        }
        carry_columns = {
            f"_others_{name}": expr(scan.over_other_slices(name, cross_slice_window))
            for name, scan in scans.items()
        }
        # At most one row per boundary plus one per skewed key: 2 * _MAX_TASKS * _SLICES_PER_TASK.
        carry_values = (
            rows.where("_slice IS NOT NULL")
            .groupBy(slice_key)
            .agg(*alias_columns(slice_aggs))
            .select(*slice_key, *alias_columns(carry_columns))
        )
        dtypes = dict(scanned.dtypes)
        merged = {
            name: expr(scan.merged(name, f"CAST(_others_{name} AS {dtypes[name]})"))
            for name, scan in scans.items()
        }
        return (
            _join_bounded_table(scanned, carry_values, slice_key)
            .withColumns(merged)
            .drop(*carry_columns)
        )

    def _spread(self) -> _SkewStats:
        """Sample the rows to estimate the row count and find slice boundaries for skewed keys.

        A key is skewed if it has more than a quarter of a task's share of the rows. However, no
        key is sliced unless at least one also has more rows than `SLICE_ROWS`.
        """
        spark = self.frame.sparkSession
        key_rows = self.frame.select(*self.keys, *self.order)
        n_tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_TASKS)
        n_slices = n_tasks * _SLICES_PER_TASK

        def draw_sample(slice_rows: int) -> tuple[pa.Table, int, int, int]:
            stride = min(_SAMPLES_PER_SLICE, slice_rows)
            sample, n_rows = _sample(
                key_rows, stride / slice_rows, n_tasks, stride * _SLICES_PER_TASK
            )
            return sample, stride, _max_group_size(sample, self.keys) // stride, n_rows

        slice_rows = (
            SLICE_ROWS.of(spark) if self.keys else 1 + key_rows.count() // n_slices
        )
        sample, stride, max_boundaries, n_rows = draw_sample(slice_rows)
        if max_boundaries and self.keys and 2 * sample.num_rows < stride * n_slices:
            # Resample with smaller slices: the table is too small to balance at this slice size.
            sample, stride, max_boundaries, _ = draw_sample(
                1 + slice_rows * sample.num_rows // (stride * n_slices)
            )
        if not max_boundaries:
            return _SkewStats(n_rows)

        row_number = F.row_number().over(
            Window.partitionBy("_key").orderBy(*self.order)
        )
        boundaries = (
            spark.createDataFrame(sample.drop_columns("_hash"), key_rows.schema)
            .withColumn("_key", _key(self.keys))
            .withColumn("_place", row_number)
            .where(col("_place") % stride == 0)
            .groupBy("_key")
            .agg(sort_array(collect_set(struct(*self.order))).alias("_cuts"))
            .select(*(f"_key.{key}" for key in self.keys), "_cuts")
        )
        return _SkewStats(
            n_rows,
            (boundaries, max_boundaries),
            _max_group_size(sample, ["_hash"]) >= stride,
        )

    def _cut(self, boundaries: DataFrame, max_boundaries: int) -> Sequences:
        """Assign rows of skewed keys to slices by binary search; other keys get a null `_slice`."""
        rows = _join_bounded_table(self.frame, boundaries, self.keys).withColumns(
            {
                "_point": struct(*self.order),
                "_slice": expr("if(_cuts IS NULL, NULL, 0)"),
            }
        )
        for power in reversed(range(max_boundaries.bit_length())):
            past_boundary = f"get(_cuts, _slice + {2**power - 1}) < _point"
            rows = rows.withColumn(
                "_slice", expr(f"_slice + if({past_boundary}, {2**power}, 0)")
            )
        return replace(
            self, frame=materialize(rows.drop("_cuts", "_point"), "slices"), sliced=True
        )


def _sample(
    rows: DataFrame, fraction: float, n_buckets: int, max_per_bucket: int
) -> tuple[pa.Table, int]:
    """Return a uniform `fraction` of the rows, each with its `_hash`, and an estimated row count.

    The sample is downsampled in parallel to at most `n_buckets * max_per_bucket` rows.
    """
    bucket_window = Window.partitionBy(pmod(F.hash("_draw"), n_buckets)).orderBy(
        "_draw"
    )
    sample = (
        rows.where(rand(seed=1) < fraction)
        .withColumn("_draw", rand(seed=-1_000_003))
        .withColumn("_rank", F.row_number().over(bucket_window))
        .where(col("_rank") <= max_per_bucket)
        .select(*rows.columns, xxhash64(*rows.columns).alias("_hash"), "_draw")
        .toArrow()
    )
    # Downsampling keeps the lowest draws, so twice their mean estimates the fraction retained.
    draws = sample["_draw"].to_numpy()
    retained_fraction = 2 * draws.mean() if draws.size >= max_per_bucket else 1
    return sample.drop_columns("_draw"), round(
        draws.size / (retained_fraction * fraction)
    )


def _max_group_size(sample: pa.Table, columns: Sequence[str]) -> int:
    sizes = sample.group_by(columns).aggregate([([], "count_all")])["count_all"]
    return max(sizes.to_pylist(), default=0)


def _repartition_by_row_count(
    rows: DataFrame, columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `columns`, targeting at most about `TASK_ROWS` rows per partition.

    Spark sizes partitions by compressed bytes. Narrow rows are so small that one task would
    otherwise hold millions of groups in memory.
    """
    spark = rows.sparkSession
    n_partitions = 1 + n_rows // TASK_ROWS.of(spark)
    if n_partitions == 1:
        return rows.repartition(*columns)
    return rows.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *columns
    )


def _window_spec_sql(partition_by: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def _key(keys: Sequence[str]) -> Column:
    """Combine the key columns into a single null-safe key."""
    return struct(*keys) if keys else lit(0)


def _join_bounded_table(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that is small enough to broadcast, with at most one row per key."""
    if not keys:
        return rows.withColumns(
            {name: lookup.select(name).scalar() for name in lookup.columns}
        )
    keyed_lookup = lookup.withColumn("_key", _key(keys)).drop(*keys)
    return rows.join(broadcast(keyed_lookup), _key(keys) == col("_key"), "left").drop(
        "_key"
    )
