"""Export map data as text extracts and GeoJSON FeatureCollections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, floor, lit, sort_array, struct

from tripwake.functions import strict_json
from tripwake.functions.geojson import line_feature, point_feature
from tripwake.operators.sequences import Sequences, running
from tripwake.session import FEATURES_PER_FILE
from tripwake.sources.extracts import SEPARATOR
from tripwake.storage.outputs import partition_overwrite_writer
from tripwake.storage.scratch import materialize


def write_extracts(
    points: DataFrame, path: str, *partition_cols: str, separator: str = SEPARATOR
) -> None:
    """Write longitude, latitude and speed as partitioned CSV with a header and no footer."""
    output_df = points.select(*partition_cols, "longitude", "latitude", "speed").hint(
        "rebalance", *partition_cols
    )
    partition_overwrite_writer(output_df, *partition_cols).csv(
        path, header=True, sep=separator.replace("\\", "\\\\")
    )


def _write_collections(
    features: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    chunk_key: Column,
    order: str,
) -> None:
    """Write one FeatureCollection file per partition and `chunk_key`, which limits file size."""
    sorted_features = sort_array(collect_list(struct(order, "feature")))["feature"]
    collections = (
        features.groupBy(*partition_cols, chunk_key.alias("bundle"))
        .agg(lit("FeatureCollection").alias("type"), sorted_features.alias("features"))
        .drop("bundle")
    )
    writer = partition_overwrite_writer(collections, *partition_cols).option(
        "maxRecordsPerFile", 1
    )
    writer.json(path, ignoreNullFields=False)


def export_points(
    points: DataFrame, path: str, partition_cols: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Write points from extracts as GeoJSON, partitioned by `partition_cols`.

    Large extracts are split into collections small enough for a browser to open. Returns
    the points with a `feature` JSON column.
    """
    features = materialize(points, "points").withColumn(
        "feature", point_feature("longitude", "latitude", "speed")
    )
    chunk_id = floor(col("line_no") / FEATURES_PER_FILE.of(points.sparkSession))
    _write_collections(
        features, path, partition_cols, struct("file_id", chunk_id), order="line_no"
    )
    return features.withColumn("feature", strict_json.encode("feature"))


def export_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write trip lines as GeoJSON, partitioned by `route_id`.

    Each route is split into collections by cumulative point count. Returns the lines with a
    `feature` JSON column.
    """
    feature = line_feature("longitudes", "latitudes", "trip_id", "route_id")
    features = materialize(lines, "lines").withColumn("feature", feature)
    routes = Sequences.of(features, ["route_id"], ["trip_id"])
    cumulative_df = routes.scan(points_so_far=running("sum", "n_points")).rows
    chunk_id = floor(col("points_so_far") / FEATURES_PER_FILE.of(lines.sparkSession))
    _write_collections(cumulative_df, path, ["route_id"], chunk_id, order="trip_id")
    return features.withColumn("feature", strict_json.encode("feature"))
