"""NumPy operations on a single bounded block of vectors. Spark assigns rows to blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Number of distances held in memory at once; small enough to fit in the CPU cache.
_CHUNK_CELLS = 1 << 17


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield pairwise squared distances from points to targets, one chunk of points at a time.

    Distances are computed by matrix multiplication. Values within rounding error of zero are set to exactly zero.
    """
    origin = targets.mean(axis=0)
    points = points - origin
    targets = targets - origin
    point_norms = np.square(points).sum(axis=1)
    target_norms = np.square(targets).sum(axis=1)
    chunk_rows = max(1, _CHUNK_CELLS // len(targets))
    for start in range(0, len(points), chunk_rows):
        chunk = slice(start, start + chunk_rows)
        norm_sums = point_norms[chunk, None] + target_norms
        sq_dists = norm_sums - 2 * points[chunk] @ targets.T
        sq_dists[sq_dists < 1e-14 * norm_sums] = 0
        yield chunk, sq_dists


def nearest_centre_indices(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return np.concatenate(
        [sq_dists.argmin(axis=1) for _, sq_dists in squared_distances(points, centres)]
    )


def weighted_distance_sums(
    points: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of each point's distances to the targets, for each column of weights."""
    return np.concatenate(
        [
            np.sqrt(sq_dists) @ weights
            for _, sq_dists in squared_distances(points, targets)
        ]
    )
