"""Exact radius joins between point sets on the sphere.

Points are placed in a 3-D grid of cubes whose edge equals the search
radius.  The straight-line chord between two points is never longer than
their great-circle distance, so any pair within the radius lies in the same
or adjacent cubes.  One side is expanded to its 27 surrounding cubes and
the sides are equi-joined on the cube key, then filtered on the true
haversine distance: the result holds every pair within the radius, and
each pair once, without ever forming the full cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, cell_of, haversine_km, neighbour_cells


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    left_lat: str = "l_lat",
    left_lon: str = "l_lon",
    right_lat: str = "r_lat",
    right_lon: str = "r_lon",
    inclusive: bool = True,
    earth_radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """All (left, right) row pairs at most (or, if not inclusive, under) ``radius_km`` apart.

    Column names of the two sides must not collide.  Adds ``distance_km``.
    """
    edge = max(float(radius_km), 1e-3)
    lhs = left.withColumn("_cell", F.explode(neighbour_cells(left_lat, left_lon, edge, earth_radius_km)))
    rhs = right.withColumn("_cell", cell_of(right_lat, right_lon, edge, earth_radius_km))
    dist = haversine_km(left_lat, left_lon, right_lat, right_lon, earth_radius_km)
    joined = lhs.join(rhs, "_cell").drop("_cell").withColumn("distance_km", dist)
    bound = F.col("distance_km") <= radius_km if inclusive else F.col("distance_km") < radius_km
    return joined.where(bound)


def distinct_positions(stations: DataFrame) -> DataFrame:
    """Distinct (station, latitude, longitude) rows with both coordinates present."""
    return (
        stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("station", "latitude", "longitude")
        .distinct()
    )
