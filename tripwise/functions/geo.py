"""Great-circle geometry on (latitude, longitude) pairs in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, (int, float)):
        return F.lit(float(c))
    return F.col(c)


def haversine(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance in miles; arguments are column names, Columns or numbers."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def manhattan(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES) -> Column:
    """North-south leg plus east-west leg, the latter taken at the pickup latitude."""
    north_south = haversine(lat1, lon1, lat2, lon1, radius)
    east_west = haversine(lat1, lon1, lat1, lon2, radius)
    return north_south + east_west


def bearing(lat1, lon1, lat2, lon2) -> Column:
    """Initial compass heading in degrees in [0, 360): 0 is north, 90 east."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    y = F.sin(dlam) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlam)
    return F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))
