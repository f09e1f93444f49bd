"""Complete-linkage clustering of variables, with the cluster count chosen by silhouette score."""

from typing import NamedTuple

import numpy as np

_MAX_CLUSTERS = 10


class Clustering(NamedTuple):
    """Each point's cluster label (lowest member index), leaf position and first merge height."""

    leader: np.ndarray
    leaf_order: np.ndarray
    merge_height: np.ndarray


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance between every pair of rows."""
    return np.array([np.linalg.norm(points - point, axis=1) for point in points])


def complete_linkage(points: np.ndarray, n_clusters: int | None = None) -> Clustering:
    """Cluster three or more rows, breaking distance ties by lowest row indices.

    If `n_clusters` is omitted, use the count from 2 to 10 with the highest mean silhouette score.
    Ties go to the smallest count.
    """
    n_points = len(points)
    distances = pairwise_distances(points)
    linkage = distances + np.diag(np.full(n_points, np.inf))
    labels = np.arange(n_points)
    leaves = [[point] for point in range(n_points)]
    merge_height = np.full(n_points, np.inf)
    labels_by_k = {n_points: labels}
    for remaining in range(n_points - 1, 0, -1):
        first, second = np.unravel_index(np.argmin(linkage), linkage.shape)
        merged = [first, second]
        merge_height[merged] = np.minimum(merge_height[merged], linkage[first, second])
        linkage[first] = linkage[:, first] = np.maximum(linkage[first], linkage[second])
        linkage[second] = linkage[:, second] = np.inf
        leaves[first] += leaves[second]
        labels_by_k[remaining] = labels = np.where(labels == second, first, labels)
    if n_clusters is None:
        counts = range(2, min(_MAX_CLUSTERS, n_points - 1) + 1)
        n_clusters = max(
            counts,
            key=lambda k: round(_silhouette_score(distances, labels_by_k[k]), 12),
        )
    return Clustering(labels_by_k[n_clusters], np.argsort(leaves[0]) + 1, merge_height)


def _silhouette_score(distances: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette score (Rousseeuw, 1987); singleton clusters score 0."""
    is_member = labels[:, None] == np.unique(labels)
    sums = distances @ is_member
    sizes = is_member.sum(axis=0)
    n_other_members = (is_member * sizes).sum(axis=1) - 1
    intra_dist = sums[is_member] / np.maximum(n_other_members, 1)
    inter_dist = np.where(is_member, np.inf, sums / sizes).min(axis=1)
    scores = (inter_dist - intra_dist) / np.maximum(
        np.maximum(intra_dist, inter_dist), np.finfo(float).tiny
    )
    return float(np.mean(np.where(n_other_members > 0, scores, 0)))
