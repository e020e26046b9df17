"""Fixed-size sketches and sampling for when exact aggregation is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)

from tripwake.functions.clock import as_date
from tripwake.functions.geo import CELL_COLUMNS, SERVICE_AREA, grid_cell
from tripwake.functions.numbers import is_finite
from tripwake.operators.tracks import (
    CELLS_PER_DEGREE,
    POINT_COLUMNS,
    has_valid_speed,
    is_halted,
    located_rows,
)

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_SKETCH_SHARDS = 64


def speed_quantiles(
    breadcrumb: DataFrame,
    trip: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate speed percentiles per route and across all routes (null `route_id`)."""
    probabilities = [percentile / 100 for percentile in percentiles]
    routes = trip.where("route_id IS NOT NULL").select("trip_id", "route_id")
    return (
        breadcrumb.where(has_valid_speed())
        .join(routes, "trip_id")
        .rollup("route_id")
        .agg(
            count("*").alias("n_readings"),
            percentile_approx("speed", probabilities, math.ceil(1 / rank_error)).alias(
                "speed"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("route_id", "n_readings", inline(arrays_zip("pct", "speed")))
        .select("route_id", "pct", "n_readings", "speed")
    )


def daily_trip_sketches(
    breadcrumb: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Count readings and build a HyperLogLog sketch of trip IDs per grid cell and day."""
    return (
        located_rows(breadcrumb)
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(*CELL_COLUMNS, as_date("tstamp").alias("reading_date"))
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_agg("trip_id", _HLL_PRECISION).alias("trips"),
        )
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    """Estimate cardinality; the self-union forces a register-only, order-independent estimate."""
    return hll_sketch_estimate(hll_union(sketch_column, sketch_column))


def distinct_trips(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips per cell, by day and across all days (null `reading_date`)."""
    all_days = daily_sketches.groupBy(*CELL_COLUMNS).agg(
        F.sum("n_readings").alias("n_readings"), hll_union_agg("trips").alias("trips")
    )
    return daily_sketches.unionByName(all_days, allowMissingColumns=True).select(
        *CELL_COLUMNS,
        "reading_date",
        "n_readings",
        _estimate_distinct_count("trips").alias("approx_trips"),
    )


def frequent_halt_cells(
    breadcrumb: DataFrame,
    min_share: float = 0.005,
    error: float = 0.0005,
    cells_per_degree: int = 2000,
) -> DataFrame:
    """Find the fine-grained grid cells containing at least `min_share` of all halted readings.

    Frequent-items sketches estimate each cell's share to within `error`, so cells up to
    `2 * error` below `min_share` may also be reported. Cells are hash-partitioned into a fixed
    number of shards, whose sketches are merged by different tasks.
    """
    cutoff = min_share - error
    # Sketch error is at most 3.5 / size. Items must be scalars, so cells are encoded as strings.
    top_k = math.ceil(1 / (cutoff - error))
    max_items_tracked = math.ceil(3.5 / error)
    shards = (
        breadcrumb.where(SERVICE_AREA.holds() & is_halted())
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(pmod(F.hash(*CELL_COLUMNS), _SKETCH_SHARDS))
        .agg(
            count("*").alias("n"),
            expr(
                f"approx_top_k(concat(cell_y, ' ', cell_x), {top_k}, {max_items_tracked}) AS top"
            ),
        )
    )
    return (
        shards.agg(
            F.sum("n").alias("n_halted"), flatten(collect_list("top")).alias("top")
        )
        .select("n_halted", inline("top"))
        .where(col("count") >= cutoff * col("n_halted"))
        .selectExpr(
            "bigint(split_part(item, ' ', 1)) AS cell_y",
            "bigint(split_part(item, ' ', 2)) AS cell_x",
            "count AS approx_count",
            "n_halted",
        )
    )


def point_sample(breadcrumb: DataFrame, per_cell: int = 10, seed: int = 0) -> DataFrame:
    """Sample up to `per_cell` distinct readings per grid cell, each with its sampling `weight`.

    Rows are ranked by hash, so the sample is uniform within a cell and deterministic. Spark
    keeps only each task's `per_cell` lowest hashes per cell before the shuffle.
    """
    columns = ["trip_id", *POINT_COLUMNS, "speed"]
    deduplicated = (
        located_rows(breadcrumb).where(is_finite("speed")).select(columns).distinct()
    )
    readings = deduplicated.withColumns(grid_cell(CELLS_PER_DEGREE))
    sample_window = Window.partitionBy(*CELL_COLUMNS).orderBy(
        xxhash64(lit(seed), *columns), *columns
    )
    return (
        readings.withColumn("draw", row_number().over(sample_window))
        .where(col("draw") <= per_cell)
        .join(readings.groupBy(*CELL_COLUMNS).count(), list(CELL_COLUMNS))
        .selectExpr(
            *columns, *CELL_COLUMNS, f"count / least(count, {per_cell}) AS weight"
        )
    )
