"""Great-circle distance and 3-D cell keys for radius searches."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6367.0


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, (int, float)):
        return F.lit(float(c))
    return F.col(c)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in decimal degrees.

    2 R asin(sqrt(sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2))).  The
    asin argument is clamped to 1 so rounding never yields NaN for antipodes;
    a NULL input gives NULL.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    root = F.sqrt(a)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_km) * F.asin(clamped)


def unit_xyz(lat, lon, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Cartesian coordinates (km) of a point on the sphere."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(radius_km)
    return r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi)


def cell_of(lat, lon, cell_km: float, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """3-D grid cell (struct of three BIGINTs) of edge ``cell_km`` holding a point.

    The straight-line chord between two points never exceeds their
    great-circle distance, so two points at most ``cell_km`` apart lie in the
    same or adjacent cells.  This turns a radius search into an equi-join on
    cell keys without missing any pair.
    """
    x, y, z = unit_xyz(lat, lon, radius_km)
    size = F.lit(float(cell_km))
    return F.struct(
        F.floor(x / size).alias("cx"), F.floor(y / size).alias("cy"), F.floor(z / size).alias("cz")
    )


def neighbour_cells(lat, lon, cell_km: float, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Array of the 27 cells around a point's cell (its own included)."""
    x, y, z = unit_xyz(lat, lon, radius_km)
    size = F.lit(float(cell_km))
    cx, cy, cz = F.floor(x / size), F.floor(y / size), F.floor(z / size)
    cells = [
        F.struct((cx + dx).alias("cx"), (cy + dy).alias("cy"), (cz + dz).alias("cz"))
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
        for dz in (-1, 0, 1)
    ]
    return F.array(*cells)


def max_chord_km(radius_km: float = EARTH_RADIUS_KM) -> float:
    """Longest possible chord, the sphere's diameter."""
    return 2.0 * radius_km


def arc_to_chord_km(arc_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Chord length of a great-circle arc."""
    return 2.0 * radius_km * math.sin(min(arc_km / (2.0 * radius_km), math.pi / 2))
