"""Geospatial expressions for a spherical Earth. Latitude and longitude are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_located(lat: Column | str, lon: Column | str) -> Column:
    """Check whether both coordinates are finite numbers. Never returns null."""
    return F.coalesce((F.abs(lat) < math.inf) & (F.abs(lon) < math.inf), F.lit(False))


def distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the haversine (great-circle) distance. Returns exactly 0 for equal coordinates."""
    lat_term = F.sin(F.radians(other_lat - lat) / 2) ** 2
    lon_term = F.sin(F.radians(other_lon - lon) / 2) ** 2
    haversine = (
        lat_term + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * lon_term
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """Convert latitude and longitude to geocentric Cartesian ``x``, ``y`` and ``z`` coordinates.

    Euclidean distance between these points preserves the ordering of great-circle distance and
    never exceeds it. A grid over them has no discontinuity at the poles or the antimeridian.
    """
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }
