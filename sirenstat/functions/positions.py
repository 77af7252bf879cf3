"""Positions on the globe and the distance between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def usable_position(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """True for a position on the globe; (0, 0) stands for an unknown one."""
    lon, lat = F.col(longitude), F.col(latitude)
    inside = lon.between(-180, 180) & lat.between(-90, 90) & ~((lon == 0) & (lat == 0))
    return F.coalesce(inside, F.lit(False))


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance of two positions in degrees along the surface of a sphere."""
    half = lambda x, y: F.sin(F.radians(y - x) / 2)
    chord = half(lat_a, lat_b) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def earth_axes(longitude: str = "longitude", latitude: str = "latitude") -> list[Column]:
    """The position as kilometres along three axes from the earth's centre. No
    axis differs by more than the distance of two positions."""
    lon, lat = F.radians(F.col(longitude)), F.radians(F.col(latitude))
    return [EARTH_RADIUS_KM * part for part in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
