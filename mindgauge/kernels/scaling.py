"""Multidimensional scaling by stress majorisation (de Leeuw and Mair, 2009)."""

from typing import NamedTuple

import numpy as np

from mindgauge.kernels.clustering import pairwise_distances
from mindgauge.kernels.iteration import until_converged

_INTERIOR_KNOTS = 2


class MdsResult(NamedTuple):
    """Point coordinates, Kruskal's stress-1, and each point's share of the squared error."""

    coordinates: np.ndarray
    stress: float
    stress_share: np.ndarray


def fit_mds(dissimilarity: np.ndarray, ndim: int, spline: bool) -> MdsResult:
    """Fit an embedding whose pairwise distances approximate the dissimilarities.

    With `spline`, distances approximate a jointly fitted monotone quadratic spline of the
    dissimilarities; otherwise, a scalar multiple of them. The result is centred and rotated to its
    principal axes.
    """
    n_points = len(dissimilarity)
    upper_indices = np.triu_indices(n_points, 1)
    observed = dissimilarity[upper_indices]
    if not observed.any():
        return MdsResult(np.zeros((n_points, ndim)), 0.0, np.zeros(n_points))
    basis = _monotone_basis(observed) if spline else observed[:, None]
    weights = np.ones(basis.shape[1])
    points = _classical_mds(dissimilarity, ndim)
    stress = np.inf
    for _ in until_converged("the layout"):
        distances = pairwise_distances(points)[upper_indices]
        weights = _fit_nnls(basis, distances, weights)
        disparities = basis @ weights
        squared_errors = (disparities - distances) ** 2
        prev_stress = stress
        stress = np.sqrt(squared_errors.sum() / np.sum(distances**2))
        if abs(prev_stress - stress) < 1e-10:
            break
        # Normalise the disparities so that the embedding does not collapse to a point.
        disparities /= np.sqrt(np.mean(disparities**2))
        ratios = _build_symmetric_matrix(
            disparities / np.maximum(distances, 1e-12), n_points
        )
        points = (np.diag(ratios.sum(axis=1)) - ratios) @ points / n_points
    points = points @ np.linalg.svd(points, full_matrices=False).Vh.T
    points *= np.where(
        points[np.abs(points).argmax(axis=0), np.arange(ndim)] < 0, -1, 1
    )
    point_errors = _build_symmetric_matrix(squared_errors, n_points).sum(axis=1)
    return MdsResult(
        points,
        float(stress),
        point_errors / max(point_errors.sum(), np.finfo(float).tiny),
    )


def _build_symmetric_matrix(upper_values: np.ndarray, size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size, 1)] = upper_values
    return matrix + matrix.T


def _classical_mds(dissimilarity: np.ndarray, ndim: int) -> np.ndarray:
    centring = np.eye(len(dissimilarity)) - 1 / len(dissimilarity)
    eigvals, eigvecs = np.linalg.eigh(-centring @ dissimilarity**2 @ centring / 2)
    return eigvecs[:, -ndim:] * np.sqrt(np.maximum(eigvals[-ndim:], 0))


def _monotone_basis(x: np.ndarray) -> np.ndarray:
    """Build a spline basis from an intercept and integrated hat functions.

    Any combination with non-negative weights is non-decreasing.
    """
    knots = np.unique(np.quantile(x, np.linspace(0, 1, _INTERIOR_KNOTS + 2)))
    integrals = np.zeros((len(x), len(knots)))
    for segment, (start, width) in enumerate(zip(knots, np.diff(knots))):
        fraction = np.clip((x - start) / width, 0, 1)
        integrals[:, segment] += width * (fraction - fraction**2 / 2)
        integrals[:, segment + 1] += width * fraction**2 / 2
    return np.column_stack([np.ones(len(x)), integrals])


def _fit_nnls(
    basis: np.ndarray, target: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Approximate non-negative least squares with a few sweeps of coordinate descent.

    The next MDS iteration warm-starts from the result.
    """
    gram = basis.T @ basis
    rhs = basis.T @ target
    weights = initial_weights.copy()
    for _ in range(20):
        for i in np.flatnonzero(np.diag(gram)):
            weights[i] = max(
                0.0, weights[i] + (rhs[i] - gram[i] @ weights) / gram[i, i]
            )
    return weights
