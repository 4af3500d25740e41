"""Positions and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldlane.functions.numeric import Value, column, is_finite

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_latitude(degrees: Value) -> Column:
    """Return true for values in [-90, 90]; false for NaN, null for null."""
    return column(degrees).between(-90, 90)


def is_longitude(degrees: Value) -> Column:
    """Return true for values in [-180, 180]; false for NaN, null for null."""
    return column(degrees).between(-180, 180)


def is_position(lat: Value = "gps_lat", lon: Value = "gps_lon") -> Column:
    """Return true if both latitude and longitude are in range."""
    return is_latitude(lat) & is_longitude(lon)


def haversine_km(lat1: Value, lon1: Value, lat2: Value, lon2: Value) -> Column:
    """Return the great-circle distance, or null unless all four coordinates are finite."""
    lat1, lon1, lat2, lon2 = map(column, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # Floating-point error can push the haversine outside [0, 1], where the result is undefined.
    half_chord = F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), haversine)))
    return F.when(
        is_finite(lat1 + lon1 + lat2 + lon2), 2 * EARTH_RADIUS_KM * F.asin(half_chord)
    )


def to_cartesian(lat: Value, lon: Value) -> Column:
    """Convert a position to a struct of `x`, `y` and `z`, in km from the Earth's centre.

    Cartesian coordinates need no special handling at the antimeridian or the poles.
    """
    lat = F.radians(column(lat))
    lon = F.radians(column(lon))
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"),
    )


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(great_circle_km / (2 * EARTH_RADIUS_KM))


def euclidean_km(point1: Column | str, point2: Column | str) -> Column:
    """Return the Euclidean distance between two structs with fields `x`, `y` and `z`."""
    point1, point2 = column(point1), column(point2)
    return F.sqrt(sum(F.pow(point1[axis] - point2[axis], 2) for axis in AXES))
