"""Geospatial expressions. Coordinates are longitude ``x`` and latitude ``y`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creektally.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def is_usable(point: ColumnOrName = "SHAPE") -> Column:
    """Return whether a point's coordinates are in range and not (0, 0) (no GPS fix). Never null."""
    x = as_column(point)["x"]
    y = as_column(point)["y"]
    is_valid = (F.abs(x) <= 180) & (F.abs(y) <= 90) & ((x != 0) | (y != 0))
    return F.coalesce(is_valid, F.lit(False))


def distance_m(
    x1: ColumnOrName, y1: ColumnOrName, x2: ColumnOrName, y2: ColumnOrName
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlon = F.sin(F.radians(as_column(x2) - as_column(x1)) / 2)
    sin_half_dlat = F.sin(F.radians(as_column(y2) - as_column(y1)) / 2)
    half_chord = F.sqrt(
        sin_half_dlat**2
        + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))


def to_earth_centred(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert to spherical ECEF coordinates in metres, avoiding pole and antimeridian edge cases."""
    longitude, latitude = F.radians(x), F.radians(y)
    axis_distance = EARTH_RADIUS_M * F.cos(latitude)
    return (
        axis_distance * F.cos(longitude),
        axis_distance * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    )


def grid_cell(cells_per_degree: int, point: ColumnOrName = "SHAPE") -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` indices of the grid cell containing a valid point."""
    return [
        F.floor(as_column(point)[axis] * cells_per_degree).alias(f"cell_{axis}")
        for axis in "xy"
    ]
