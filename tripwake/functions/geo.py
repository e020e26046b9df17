"""Geospatial helpers: the service area, distances, grid cells, map tiles and local projection."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    asinh,
    col,
    cos,
    floor,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    tan,
    try_divide,
)

from tripwake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_METERS = 6_371_000
METERS_PER_FOOT = 0.3048

# Stop records use coordinates in feet, in a planar projection around the city centre.
CENTRE_LATITUDE, CENTRE_LONGITUDE = 45.5, -122.7
CENTRE_X_FEET, CENTRE_Y_FEET = 7_640_000, 680_000
FEET_PER_DEGREE_EAST = 255_700
FEET_PER_DEGREE_NORTH = 364_800

CELL_COLUMNS = ("cell_y", "cell_x")


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds. Checks on a null coordinate return null."""

    south: float
    north: float
    west: float
    east: float

    def has_latitude(self, latitude: ColumnOrName) -> Column:
        return as_column(latitude).between(self.south, self.north)

    def has_longitude(self, longitude: ColumnOrName) -> Column:
        return as_column(longitude).between(self.west, self.east)

    def holds(
        self, latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
    ) -> Column:
        return self.has_latitude(latitude) & self.has_longitude(longitude)


SERVICE_AREA = BoundingBox(south=45.2, north=45.7, west=-124.0, east=-122.0)


def great_circle_meters(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName = "latitude",
    to_longitude: ColumnOrName = "longitude",
) -> Column:
    """Return the haversine distance in meters between two positions given in degrees."""
    sin_half_dlat = sin(radians(as_column(to_latitude) - as_column(from_latitude)) / 2)
    sin_half_dlon = sin(
        radians(as_column(to_longitude) - as_column(from_longitude)) / 2
    )
    cos_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    return asin(
        sqrt(
            sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
        )
    ) * (2 * EARTH_RADIUS_METERS)


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the grid indices `cell_y` and `cell_x` for `latitude` and `longitude`."""
    return {
        "cell_y": floor(col("latitude") * cells_per_degree),
        "cell_x": floor(col("longitude") * cells_per_degree),
    }


def web_tile(zoom: int) -> dict[str, Column]:
    """Return the Web Mercator tile indices `tile_x` and `tile_y` for `longitude` and `latitude`."""
    northing = asinh(tan(radians("latitude"))) / math.pi
    return {
        "tile_x": floor((col("longitude") + 180) / 360 * 2**zoom),
        "tile_y": floor((1 - northing) / 2 * 2**zoom),
    }


def project_to_feet() -> dict[str, Column]:
    """Project `longitude` and `latitude` to `x` and `y`, in feet east and north of the centre."""
    return {
        "x": (col("longitude") - CENTRE_LONGITUDE) * FEET_PER_DEGREE_EAST,
        "y": (col("latitude") - CENTRE_LATITUDE) * FEET_PER_DEGREE_NORTH,
    }


def unproject_to_degrees(point: str) -> dict[str, Column]:
    """Convert an (x, y) struct to `latitude` and `longitude`; the inverse of `project_to_feet`."""
    return {
        "latitude": col(f"{point}.y") / FEET_PER_DEGREE_NORTH + CENTRE_LATITUDE,
        "longitude": col(f"{point}.x") / FEET_PER_DEGREE_EAST + CENTRE_LONGITUDE,
    }


def fraction_along_segment(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Project `x` and `y` onto the segment between two (x, y) structs, as a fraction in [0, 1]."""
    start, end = as_column(start), as_column(end)
    dx, dy = end.x - start.x, end.y - start.y
    dot_product = (col("x") - start.x) * dx + (col("y") - start.y) * dy
    return least(
        lit(1.0), greatest(lit(0.0), try_divide(dot_product, dx * dx + dy * dy))
    )


def distance_to_segment(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the Euclidean distance from `x` and `y` to the segment between two (x, y) structs."""
    start, end = as_column(start), as_column(end)
    fraction = fraction_along_segment(start, end)
    return hypot(
        *(
            col(axis) - start[axis] - fraction * (end[axis] - start[axis])
            for axis in "xy"
        )
    )
