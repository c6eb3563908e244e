"""Geospatial expressions for positions formatted as ``latitude,longitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import DECIMAL_PATTERN, matches_fully

EARTH_RADIUS_KM = 6371


def parse_latitude(position: str) -> Column:
    """Parse the latitude from a ``latitude,longitude`` string."""
    return F.expr(f"try_cast(substring_index({position}, ',', 1) AS DOUBLE)")


def parse_longitude(position: str) -> Column:
    """Parse the longitude from a ``latitude,longitude`` string."""
    return F.expr(f"try_cast(substring_index({position}, ',', -1) AS DOUBLE)")


def is_valid_position(position: str) -> Column:
    """Check for well-formed, in-range coordinates. ``0,0`` is invalid: receivers report it when they have no fix."""
    latitude = parse_latitude(position)
    longitude = parse_longitude(position)
    return (
        matches_fully(position, f"{DECIMAL_PATTERN},{DECIMAL_PATTERN}")
        & (F.abs(latitude) <= 90)
        & (F.abs(longitude) <= 180)
        & ((latitude != 0) | (longitude != 0))
    )


def distance_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""
    haversine = F.expr(
        f"pow(sin(radians({to_lat} - {from_lat}) / 2), 2)"
        f" + cos(radians({from_lat})) * cos(radians({to_lat}))"
        f" * pow(sin(radians({to_lon} - {from_lon}) / 2), 2)"
    )
    # For antipodal points, floating-point error can push the haversine slightly above 1.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
