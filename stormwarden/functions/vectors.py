"""Arithmetic on ``array<double>`` columns."""

from collections.abc import Iterable, Sequence

from stormwarden.functions.sql import array, literal

Point = Sequence[float]


def zero_filled(column: str) -> str:
    """Cast a feature column to double and fill nulls with 0 for model input."""
    return f"coalesce(double({column}), 0D)"


def feature_vector(columns: Iterable[str]) -> str:
    """Assemble the zero-filled columns into a single array."""
    return array(map(zero_filled, columns))


def euclidean_distance(a: str, b: str) -> str:
    """Return the Euclidean distance between two vectors."""
    return f"sqrt(aggregate(zip_with({a}, {b}, (p, q) -> (p - q) * (p - q)), 0D, (total, term) -> total + term))"


def nearest_centre(vector: str, centres: Iterable[tuple[int, Point]]) -> str:
    """Return ``struct(distance, cluster)`` for the nearest centre, breaking ties by lowest cluster id."""
    cluster_ids, points = zip(*centres)
    candidate = f"struct({euclidean_distance(vector, 'centre')} AS distance, bigint(number) AS cluster)"
    return f"array_min(zip_with({literal(cluster_ids)}, {literal(points)}, (number, centre) -> {candidate}))"


def interpolate(start: str, end: str, fraction: str) -> str:
    """Linearly interpolate from ``start`` to ``end`` by the given fraction."""
    return f"zip_with({start}, {end}, (p, q) -> p + {fraction} * (q - p))"
