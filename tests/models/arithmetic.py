"""NumPy reference implementations of model inputs and evaluation metrics."""

import numpy as np

from cairnwatch.models.features_sql import TRAINING_FEATURE_TABLE
from tests.comparison import run_sql


def load_samples_and_features(data_dir):
    """Return the complete samples sorted by ID and their standardised feature matrix."""
    samples_pdf = (
        run_sql(TRAINING_FEATURE_TABLE, data_dir).sort_by("sample_id").to_pandas()
    )
    return samples_pdf, np.stack(samples_pdf.features)


def squared_distances(points, other_points):
    squared_norm_sums = (points**2).sum(axis=1)[:, None] + (other_points**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * points @ other_points.T, 0)


def silhouette_scores(points, labels):
    """Compute each point's silhouette score from pairwise squared Euclidean distances."""
    cluster_ids, cluster_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    distance_sums = np.stack(
        [
            squared_distances(points, points[labels == n]).sum(axis=1)
            for n in cluster_ids
        ]
    )
    intra_dist = distance_sums[cluster_idx, range(len(points))] / np.maximum(
        sizes[cluster_idx] - 1, 1
    )
    inter_dist = np.where(
        cluster_ids[:, None] == labels, np.inf, distance_sums / sizes[:, None]
    ).min(axis=0)
    return np.where(
        sizes[cluster_idx] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def cluster_centroids(points, labels):
    return np.stack(
        [
            points[labels == cluster_id].mean(axis=0)
            for cluster_id in range(labels.max() + 1)
        ]
    )


def nearest_centroid_fraction(points, labels):
    return (
        squared_distances(points, cluster_centroids(points, labels)).argmin(axis=1)
        == labels
    ).mean()


def sum_of_squares(points):
    return ((points - points.mean(axis=0)) ** 2).sum()


def macro_recall(y_true, y_pred):
    return (y_true == y_pred).groupby(y_true).mean().mean()
