"""Distance and spatial grid expressions for a spherical Earth model.

Spatial searches use a 3D grid in Earth-centred coordinates rather than a latitude/longitude grid.
Its cubes are uniform in size, and the poles and the antimeridian need no special handling.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
    xxhash64,
)

EARTH_RADIUS_M = 6_371_000.0

AXES = ("x", "y", "z")


def is_located() -> Column:
    """Check whether the `lat` and `lon` columns are within their valid ranges."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance in metres between the points in the named columns."""
    return haversine_m(col(lat_a), col(lon_a), col(lat_b), col(lon_b))


def haversine_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    hav_lat = sin(radians(lat_b - lat_a) / 2) ** 2
    hav_lon = sin(radians(lon_b - lon_a) / 2) ** 2
    haversine = hav_lat + cos(radians(lat_a)) * cos(radians(lat_b)) * hav_lon
    distance = 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))
    return when((lat_a + lon_a + lat_b + lon_b).isNotNull(), distance)


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def degree_cell(coordinate_col: str, cells_per_degree: int) -> Column:
    """Return the cell index of a coordinate along its axis of a latitude/longitude grid."""
    return floor(col(coordinate_col) * cells_per_degree).try_cast("int")


def earth_centred_coordinates() -> dict[str, Column]:
    """Convert the `lat` and `lon` columns to Earth-centred `x`, `y` and `z` in metres."""
    lat, lon = radians("lat"), radians("lon")
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def cube_indexes(cell_size_m: float) -> list[Column]:
    """Return the three indexes of the grid cube containing the point (`x`, `y`, `z`)."""
    return [floor(col(axis) / cell_size_m) for axis in AXES]


def cube_key(cell_size_m: float) -> Column:
    """Hash the cube indexes into a compact join key. Collisions only add candidates to check."""
    return xxhash64(*cube_indexes(cell_size_m))


def cube_keys_within_radius(cell_size_m: float, radius_m: float) -> Column:
    """Return the join keys of up to eight cubes covering the search radius around a point.

    `cell_size_m` must be at least twice the radius, which is padded by 0.1%.
    """
    buffer_m = radius_m * 1.001
    index_bounds = [
        [floor((col(axis) + offset) / cell_size_m) for offset in (-buffer_m, buffer_m)]
        for axis in AXES
    ]
    return array_distinct(
        array(*[xxhash64(*corner) for corner in product(*index_bounds)])
    )
