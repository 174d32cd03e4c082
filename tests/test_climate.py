"""Test clustering and silhouette scores against brute force and MLlib."""

import numpy as np
import pytest
from pytest import approx

from stormwarden.config import DEFAULTS, ClusteringConfig, Settings
from stormwarden.models.climate import ClusterSelection, distinct_points
from stormwarden.operators.frames import extend, create_local_frame
from tests.support import collect_sorted_tuples

HIGH_PRECISION_SETTINGS = Settings(clustering=ClusteringConfig(silhouette_error=1e-7))


def compute_pairwise_distances(points, other_points):
    return np.array(
        [np.linalg.norm(np.asarray(other_points) - point, axis=1) for point in points]
    )


def compute_silhouette_scores(vectors, labels):
    membership = labels[:, None] == np.unique(labels)
    peer_counts = membership.sum(axis=0) - membership
    mean_distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) @ membership for vector in vectors]
    ) / np.maximum(peer_counts, 1)
    intra_dist = mean_distances[membership]
    inter_dist = np.where(membership, np.inf, mean_distances).min(axis=1)
    return np.where(
        peer_counts[membership] > 0,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def generate_blobs(n_samples):
    """Generate three overlapping clusters with outliers, plus a singleton cluster. A third of the points are duplicates."""
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 3, n_samples)
    vectors = rng.normal(size=(n_samples, 6)) + 1.5 * labels[:, None]
    vectors[::3], labels[::3] = vectors[0], labels[0]
    vectors[[4, 7]] *= 60
    labels[1] = 9
    return vectors, labels


def make_points_df(spark, vectors, labels):
    centroids = {label: vectors[labels == label].mean(axis=0) for label in set(labels)}
    rows = [
        (
            f"E{i}",
            vector.tolist(),
            int(label),
            float(np.linalg.norm(vector - centroids[label])),
        )
        for i, (vector, label) in enumerate(zip(vectors, labels))
    ]
    profiles_df = create_local_frame(
        spark, rows, "entity string, vector array<double>, cluster int, distance double"
    )
    return extend(distinct_points(profiles_df, "cluster", "distance"), clustering="0")


@pytest.mark.parametrize(
    ("count", "expected"), [(3, []), (5, [(2, 0, [1.0, 2.0], 5, 0.0, -1.0, True)])]
)
def test_cluster_selection_handles_too_few_or_identical_profiles(
    spark, count, expected
):
    profiles_df = create_local_frame(
        spark,
        [(str(i), [1.0, 2.0]) for i in range(count)],
        "entity string, vector array<double>",
    )
    assert (
        collect_sorted_tuples(
            ClusterSelection.of(profiles_df, DEFAULTS).to_frame(spark)
        )
        == expected
    )
