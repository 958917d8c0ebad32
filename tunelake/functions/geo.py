"""Geospatial distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    clamped = when(hav_angle > 1, 1.0).when(hav_angle < 0, 0.0).otherwise(hav_angle)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
