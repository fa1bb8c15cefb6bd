"""Geospatial expressions over latitude and longitude in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from downrange.functions.numbers import is_finite

# Earth radius used for every distance that the library reports.
EARTH_RADIUS_KM = 6373.0


def is_valid_point(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are in range; null and NaN are invalid."""
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))


def haversine_distance(
    lat1: Column,
    lon1: Column,
    lat2: Column,
    lon2: Column,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Return the great-circle distance in km: 0 for equal points, null for missing coordinates."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    half_chord = F.sqrt(
        haversine(lat2 - lat1) + cos_lat_product * haversine(lon2 - lon1)
    )
    # Clamp to 1: for antipodal points, floating-point error can exceed it and make asin NaN.
    angle = 2 * F.asin(F.least(half_chord, F.lit(1.0)))
    return F.when(is_finite(lat1 + lon1 + lat2 + lon2), radius_km * angle)


def to_cartesian_km(lat: Column, lon: Column) -> list[Column]:
    """Return Earth-centred x, y and z, which need no special cases at the antimeridian or poles."""
    phi, lam = F.radians(lat), F.radians(lon)
    xy_radius = EARTH_RADIUS_KM * F.cos(phi)
    return [
        xy_radius * F.cos(lam),
        xy_radius * F.sin(lam),
        EARTH_RADIUS_KM * F.sin(phi),
    ]


def chord_length_km(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    angle = min(distance_km / EARTH_RADIUS_KM, math.pi)
    return 2 * EARTH_RADIUS_KM * math.sin(angle / 2)


def format_distance_label(distance_km: Column) -> Column:
    """Format a distance as a map label: width 10 with two decimals, followed by ' KM'."""
    label = F.format_string("%10.2f KM", F.bround(distance_km, 2))
    return F.when(distance_km.isNotNull(), label)
