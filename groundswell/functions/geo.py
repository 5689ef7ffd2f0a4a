"""Geospatial expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def position(lat_col: str, lon_col: str) -> Column:
    """Build a struct of `lat` and `lon`; null if out of range or the placeholder (0, 0)."""
    lat, lon = F.col(lat_col), F.col(lon_col)
    is_valid = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    return F.when(is_valid, F.struct(lat.alias("lat"), lon.alias("lon")))


def to_cartesian(point: Column) -> list[Column]:
    """Convert a point to Earth-centred x, y, z in km, avoiding date line and polar edge cases."""
    lat = F.radians(point["lat"])
    lon = F.radians(point["lon"])
    unit_vector = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [component * EARTH_RADIUS_KM for component in unit_vector]


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance in km between two points, using the haversine formula."""
    lat_a = F.radians(a["lat"])
    lat_b = F.radians(b["lat"])
    lat_term = F.sin((lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(b["lon"] - a["lon"]) / 2) ** 2
    haversine = lat_term + F.cos(lat_a) * F.cos(lat_b) * lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
