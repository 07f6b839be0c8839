"""Helpers for zip code prefixes and great-circle distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
ZIP_PREFIX_LENGTH = 5


def pad_zip_prefix(prefix: Column) -> Column:
    """Left-pad the prefix to restore leading zeros dropped by spreadsheets. Longer values are not truncated."""
    return F.when(
        F.length(prefix) < ZIP_PREFIX_LENGTH, F.lpad(prefix, ZIP_PREFIX_LENGTH, "0")
    ).otherwise(prefix)


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    sin_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_dlng = F.sin(F.radians(F.col(lng_b) - F.col(lng_a)) / 2)
    half_chord = F.sqrt(
        sin_dlat * sin_dlat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_dlng * sin_dlng
    )
    return chord_to_km(2 * half_chord)


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert a point to unit-sphere ``x``, ``y`` and ``z``, avoiding edge cases at the poles and the date line."""
    cos_lat = F.cos(F.radians(lat))
    return {
        "x": cos_lat * F.cos(F.radians(lng)),
        "y": cos_lat * F.sin(F.radians(lng)),
        "z": F.sin(F.radians(lat)),
    }


def chord_to_km(chord: Column) -> Column:
    """Convert the Euclidean distance between two unit vectors to a great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(chord > 2, 1.0).otherwise(chord / 2))


def km_to_chord(km: float) -> float:
    """Invert :func:`chord_to_km`, capping the distance at half the Earth's circumference."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
