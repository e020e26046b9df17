"""Douglas-Peucker line simplification for tracks of any length.

Nearly all tracks are short and are simplified in batches with NumPy. A long track is packed once
into chunks, each with its convex hull. The hulls identify the chunk containing the farthest point,
so a task loads the points of only a bounded number of chunks and makes every split it can with
them. The unresolved segments are independent and are processed in parallel in the next pass.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from tripwake.operators.douglas_peucker import (
    ChunkRange,
    convex_hull,
    compute_keep_mask,
)
from tripwake.operators.sequences import Sequences, overall, position
from tripwake.session import SLICE_ROWS, register_module_by_value
from tripwake.storage.scratch import materialize

register_module_by_value(__name__)

_MAX_SHORT_TRACK_POINTS = 4096
# Memory ratio of a row to a packed point, and so the number of packed slices a task may hold.
_PACKED_SLICES = 24


def _to_complex(coordinates: pa.Array) -> np.ndarray:
    """Convert interleaved x, y coordinates to one complex number per point."""
    return coordinates.to_numpy().view(complex)


def _collect_chunks(
    points: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    sorted_points = sort_array(collect_list(struct("point_no", *columns))).alias(
        "point"
    )
    coordinates = expr("flatten(transform(point, each -> array(each.x, each.y)))")
    return points.groupBy(keys).agg(sorted_points).withColumn("xy", coordinates)


def _simplify_short(points: DataFrame, keys: list[str], tolerance: float) -> DataFrame:
    def compute_track_masks(tracks: pa.Array) -> pa.Array:
        sizes = tracks.value_lengths().to_numpy() // 2
        keep_mask = compute_keep_mask(_to_complex(tracks.flatten()), sizes, tolerance)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)).astype("int32"), keep_mask
        )

    columns = [name for name in points.columns if name not in (*keys, "point_no")]
    return (
        _collect_chunks(points, keys, columns)
        .withColumn("kept", arrow_udf(compute_track_masks, "array<boolean>")("xy"))
        .select(*keys, inline(arrays_zip("point", "kept")))
        .where("kept")
        .select(*keys, "point.*")
    )


def _convex_hulls(chunks: pa.Array) -> pa.Array:
    hulls = [convex_hull(_to_complex(chunk.values)).view(float) for chunk in chunks]
    return pa.array(hulls, pa.list_(pa.float64()))


def _cut(
    stretches: DataFrame,
    chunks: DataFrame,
    keys: list[str],
    size: int,
    tolerance: float,
) -> DataFrame:
    """Run one splitting pass, returning retained points (`first = last`) and pending segments."""
    chunk_radius = math.ceil(
        _PACKED_SLICES * SLICE_ROWS.of(chunks.sparkSession) / size / 4
    )

    def split_segment(table):
        table = table.sort_by("chunk")
        first, last, base_chunk = (
            table[name][0].as_py() for name in ("first", "last", "chunk")
        )
        loaded_chunks = {
            i: _to_complex(xy.values) for i, xy in enumerate(table["xy"]) if xy.is_valid
        }
        chunk_range = ChunkRange(
            size, [_to_complex(hull.values) for hull in table["hull"]], loaded_chunks
        )
        retained, pending = chunk_range.settle(
            first - base_chunk * size, last - base_chunk * size, tolerance
        )
        result = np.array(
            [(point, point, 0) for point in retained] + pending, np.int64
        ).reshape(-1, 3)
        result = dict(
            zip(
                ("first", "last", "needed"),
                (result + (base_chunk * size, base_chunk * size, base_chunk)).T,
            )
        )
        key_columns = {
            key: pa.repeat(table[key][0], len(retained) + len(pending)) for key in keys
        }
        return pa.table(key_columns | result)

    end_chunks = f"first div {size}", f"last div {size}"
    distances_sql = ", ".join(
        f"abs(chunk - {anchor})" for anchor in (*end_chunks, "needed")
    )
    return (
        stretches.selectExpr(
            "*", f"explode(sequence({end_chunks[0]}, {end_chunks[1]})) AS chunk"
        )
        .join(chunks, [*keys, "chunk"])
        .withColumn(
            "xy", expr(f"if(least({distances_sql}) <= {chunk_radius}, xy, NULL)")
        )
        .groupBy(*keys, "first")
        .applyInArrow(split_segment, stretches.schema.toNullable())
    )


def _simplify_long(
    points: DataFrame, keys: list[str], size: int, tolerance: float
) -> DataFrame:
    chunked_points = points.withColumn("chunk", expr(f"(point_no - 1) div {size}"))
    chunks = _collect_chunks(chunked_points, [*keys, "chunk"], ["x", "y"]).drop("point")
    hull = arrow_udf(_convex_hulls, "array<double>")("xy")
    chunks = materialize(chunks.withColumn("hull", hull), "chunks")

    tracks = points.where("point_no = 1")
    retained = [tracks.selectExpr(*keys, "explode(array(1, n_points)) AS point_no")]
    pending = tracks.selectExpr(
        *keys, "0L AS first", "n_points - 1 AS last", "0L AS needed"
    )
    while not pending.isEmpty():
        splits = materialize(_cut(pending, chunks, keys, size, tolerance), "cuts")
        retained.append(splits.where("first = last").selectExpr(*keys, "first + 1"))
        pending = splits.where("first < last")
    return points.join(
        reduce(DataFrame.union, retained), [*keys, "point_no"], "left_semi"
    )


def simplify(lines: Sequences, tolerance: float, longest: int) -> DataFrame:
    """Simplify each line to within `tolerance`, adding the original 1-based index as `point_no`.

    Lines must have planar coordinates `x` and `y`, non-null keys, and at most `longest` points.
    """
    keys = list(lines.keys)
    chunk_size = min(
        max(_MAX_SHORT_TRACK_POINTS, math.isqrt(longest)),
        SLICE_ROWS.of(lines.frame.sparkSession),
    )
    if longest <= chunk_size:
        return _simplify_short(lines.scan(point_no=position()).rows, keys, tolerance)
    numbered = lines.scan(point_no=position(), n_points=overall("sum", lit(1))).rows
    is_long = col("n_points") > chunk_size
    long_tracks = _simplify_long(
        materialize(numbered.where(is_long), "tracks"), keys, chunk_size, tolerance
    )
    short_tracks = _simplify_short(numbered.where(~is_long), keys, tolerance)
    return short_tracks.unionByName(long_tracks).drop("n_points")
