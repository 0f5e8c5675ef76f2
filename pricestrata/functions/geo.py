"""Geospatial helpers using 3D Cartesian coordinates to avoid edge cases at the poles and the antimeridian."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin

from pricestrata.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred x, y and z columns in kilometres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_KM,
        "y": cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_KM,
        "z": sin(lat_rad) * EARTH_RADIUS_KM,
    }


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, in kilometres."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def chord_to_arc(chord_km: ColumnOrName) -> Column:
    """Convert a chord length to a great-circle distance, in kilometres."""
    return asin(as_column(chord_km) / (2 * EARTH_RADIUS_KM)) * (2 * EARTH_RADIUS_KM)
