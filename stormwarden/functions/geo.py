"""Geometry on a spherical Earth. Angles are in degrees."""

from stormwarden.functions.sql import literal

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the haversine distance between two positions, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    distance = f"2 * {literal(EARTH_RADIUS_KM)} * asin(sqrt(least(1D, greatest(0D, {haversine}))))"
    return f"CASE WHEN {lat_a} + {lon_a} + {lat_b} + {lon_b} IS NOT NULL THEN {distance} END"


def cartesian_km(lat: str, lon: str) -> dict[str, str]:
    """Return Earth-centred ``x``, ``y`` and ``z``, which need no special handling at the poles or the date line."""
    radius = literal(EARTH_RADIUS_KM)
    return {
        "x": f"{radius} * cos(radians({lat})) * cos(radians({lon}))",
        "y": f"{radius} * cos(radians({lat})) * sin(radians({lon}))",
        "z": f"{radius} * sin(radians({lat}))",
    }
