"""Least-squares factor extraction and oblique rotation for correlation matrices."""

from collections import deque

import numpy as np

from mindgauge.kernels.iteration import until_converged

MIN_UNIQUENESS = 0.005


def fit_minres(corr: np.ndarray, n_factors: int, starts: int = 1) -> np.ndarray:
    """Fit a minimum-residual factor model and return the unrotated loadings.

    The first start uses each variable's largest absolute correlation as its communality. Any
    further starts are random with a fixed seed. The solution with the lowest loss is returned.
    """
    max_corr = np.abs(corr - np.diag(np.diag(corr))).max(axis=0)
    guesses = [
        1 - max_corr,
        *np.random.default_rng(0).uniform(size=(starts - 1, len(corr))),
    ]
    fits = [
        _fit_uniquenesses(corr, n_factors, np.maximum(guess, MIN_UNIQUENESS))
        for guess in guesses
    ]
    return _select_best_fit(fits)


def oblimin(loadings: np.ndarray, starts: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Apply direct oblimin rotation (gamma 0) and return pattern loadings and factor correlations.

    Factors with near-zero loadings are left unrotated, as the criterion has no minimum with them.
    """
    pattern = loadings.copy()
    factor_corr = np.eye(loadings.shape[1])
    active = np.flatnonzero(np.linalg.norm(loadings, axis=0) > 1e-3)
    random_matrices = np.random.default_rng(0).normal(
        size=(starts - 1, len(active), len(active))
    )
    guesses = np.eye(len(active)), *np.linalg.qr(random_matrices).Q
    rotation = _select_best_fit(
        [_rotate_quartimin(loadings[:, active], guess) for guess in guesses]
    )
    pattern[:, active] = loadings[:, active] @ np.linalg.inv(rotation).T
    factor_corr[np.ix_(active, active)] = rotation.T @ rotation
    return pattern, factor_corr


def sort_and_orient_factors(
    pattern: np.ndarray, factor_corr: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort factors by descending sum of squared loadings; flip any with a negative loading sum."""
    order = np.argsort(-(pattern**2).sum(axis=0), kind="stable")
    sign = np.where(pattern.sum(axis=0) < 0, -1.0, 1.0)[order]
    factor_corr = factor_corr[np.ix_(order, order)] * np.outer(sign, sign)
    np.fill_diagonal(factor_corr, 1)
    return pattern[:, order] * sign, factor_corr


def second_order_loadings(factor_corr: np.ndarray) -> np.ndarray:
    """Fit least-squares loadings of correlated factors on a general factor, bounded to [-1, 1]."""
    off_diagonal = 1 - np.eye(len(factor_corr))
    fits = []
    for loadings in factor_corr.copy():
        for _ in until_converged("the second-order factor"):
            prev_loadings = loadings.copy()
            for i, row in enumerate(factor_corr):
                others = loadings * off_diagonal[i]
                loadings[i] = np.clip(row @ others / max(others @ others, 1e-12), -1, 1)
            if np.abs(loadings - prev_loadings).max() < 1e-10:
                break
        fits.append(
            (
                np.sum(
                    ((factor_corr - np.outer(loadings, loadings)) * off_diagonal) ** 2
                ),
                loadings,
            )
        )
    best = _select_best_fit(fits)
    return best if best.sum() >= 0 else -best


def _select_best_fit(fits: list[tuple[float, np.ndarray]]) -> np.ndarray:
    """Return the first solution within 1e-9 of the minimum loss, so rounding cannot break ties."""
    min_loss = min(loss for loss, _ in fits)
    return next(solution for loss, solution in fits if loss <= min_loss + 1e-9)


def _fit_uniquenesses(
    corr: np.ndarray, n_factors: int, uniqueness: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit uniquenesses by damped Newton steps; return the loss and principal-axis loadings."""

    def decompose(diagonal):
        eigvals, eigvecs = np.linalg.eigh(corr - np.diag(diagonal))
        discarded = (np.arange(len(corr)) < len(corr) - n_factors) | (eigvals <= 0)
        return np.sum(eigvals[discarded] ** 2), eigvals, eigvecs, discarded

    loss, eigvals, eigvecs, discarded = decompose(uniqueness)
    damping = 1.0
    for _ in until_converged("the minimum-residual fit"):
        residual_vecs = eigvecs[:, discarded]
        residual_vals = eigvals[discarded]
        residual = residual_vecs**2 @ residual_vals
        free = (uniqueness > MIN_UNIQUENESS) | (residual > 0)
        if np.abs(residual[free]).max(initial=0) < 1e-9 or damping > 1e6:
            break
        hessian = (residual_vecs @ residual_vecs.T) ** 2
        for eigval, eigvec in zip(eigvals[~discarded], eigvecs[:, ~discarded].T):
            weights = residual_vals / np.minimum(residual_vals - eigval, -1e-9)
            hessian += (
                2
                * np.outer(eigvec, eigvec)
                * ((residual_vecs * weights) @ residual_vecs.T)
            )
        hess_vals, hess_vecs = np.linalg.eigh(hessian[np.ix_(free, free)])
        trial = uniqueness.copy()
        trial[free] += hess_vecs @ (
            hess_vecs.T @ residual[free] / (np.abs(hess_vals) + damping)
        )
        trial = np.maximum(trial, MIN_UNIQUENESS)
        trial_result = decompose(trial)
        if trial_result[0] < loss:
            uniqueness, (loss, eigvals, eigvecs, discarded) = trial, trial_result
            damping /= 3
        else:
            damping *= 10
    return loss, eigvecs[:, -n_factors:] * np.sqrt(np.maximum(eigvals[-n_factors:], 0))


def _rotate_quartimin(
    loadings: np.ndarray, rotation: np.ndarray
) -> tuple[float, np.ndarray]:
    """Minimise the quartimin loss over unit-length axes by gradient projection (Jennrich, 2002).

    Spectral step sizes (Birgin et al., 2000) prevent weak factors from slowing convergence.
    """

    def evaluate_criterion(candidate):
        inverse = np.linalg.inv(candidate)
        pattern = loadings @ inverse.T
        squares = pattern**2
        other_squares = squares.sum(axis=1, keepdims=True) - squares
        gradient = -(pattern.T @ (pattern * other_squares) @ inverse).T
        projected_grad = gradient - candidate * (candidate * gradient).sum(axis=0)
        return np.sum(squares * other_squares) / 4, projected_grad

    loss, grad = evaluate_criterion(rotation)
    step = 1.0
    recent_losses = deque([loss], maxlen=10)
    for _ in until_converged("the rotation"):
        grad_norm_sq = np.sum(grad**2)
        if grad_norm_sq < 1e-13 or step < 1e-12:
            break
        trial = rotation - step * grad
        trial /= np.linalg.norm(trial, axis=0)
        trial_loss, trial_grad = evaluate_criterion(trial)
        if trial_loss < max(recent_losses) - 1e-4 * step * grad_norm_sq:
            curvature = np.sum((trial - rotation) * (trial_grad - grad))
            step = (
                np.sum((trial - rotation) ** 2) / curvature
                if curvature > 0
                else 2 * step
            )
            rotation = trial
            loss = trial_loss
            grad = trial_grad
            recent_losses.append(loss)
        else:
            step /= 2
    return loss, rotation
