"""GeoJSON features (RFC 7946) as structs, ready for `to_json`. Longitude comes first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, struct, zip_with

from tripwake.functions.columns import ColumnOrName


def _build_feature(
    geometry_type: str, coordinates: Column, properties: tuple[str, ...]
) -> Column:
    geometry = struct(
        lit(geometry_type).alias("type"), coordinates.alias("coordinates")
    )
    return struct(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        struct(*properties).alias("properties"),
    )


def point_feature(
    longitude: ColumnOrName, latitude: ColumnOrName, *properties: str
) -> Column:
    """Build a Point feature with the named columns as its properties."""
    return _build_feature("Point", array(longitude, latitude), properties)


def line_feature(
    longitudes: ColumnOrName, latitudes: ColumnOrName, *properties: str
) -> Column:
    """Build a LineString feature from longitude and latitude arrays."""
    positions = zip_with(longitudes, latitudes, lambda lon, lat: array(lon, lat))
    return _build_feature("LineString", positions, properties)
