"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    central_haversine = haversine(lat_b - lat_a) + cos_lat_product * haversine(
        lon_b - lon_a
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(central_haversine, F.lit(1.0))))


def to_cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, continuous at the poles and antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }


def chord_length_km(distance: float) -> float:
    """Convert a great-circle ``distance`` to its straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(distance / (2 * EARTH_RADIUS_KM))
