"""Factorability tests and factor retention criteria for correlation matrices."""

import math

import numpy as np

_MIN_EIGENVALUE = 1e-10


def smallest_eigenvalue(corr: np.ndarray) -> float:
    """Return the smallest eigenvalue, or NaN if any correlation is undefined."""
    return math.nan if np.isnan(corr).any() else float(np.linalg.eigvalsh(corr)[0])


def is_positive_definite(corr: np.ndarray) -> bool:
    """Check whether a correlation matrix is positive definite.

    A pairwise-complete matrix may not be, because each pair is computed from different rows.
    """
    return smallest_eigenvalue(corr) > _MIN_EIGENVALUE


def bartlett_statistic(corr: np.ndarray, n: int) -> float:
    """Compute the chi-square statistic for Bartlett's test of sphericity."""
    return -(n - 1 - (2 * len(corr) + 5) / 6) * np.linalg.slogdet(corr).logabsdet


def chi_square_tail(statistic: float, df: int) -> float:
    """Compute the upper tail probability using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = np.arange(df % 2 / 2, df / 2)
    terms = [math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in powers]
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if df % 2 else 0.0))


def sampling_adequacy(corr: np.ndarray) -> tuple[np.ndarray, float]:
    """Compute the Kaiser-Meyer-Olkin measure per variable and overall (Kaiser and Rice, 1974)."""
    corr_ss = _squared_off_diagonal(corr).sum(axis=0)
    partial_ss = _squared_off_diagonal(
        _covariance_to_correlation(np.linalg.inv(corr))
    ).sum(axis=0)
    with np.errstate(invalid="ignore"):
        return corr_ss / (corr_ss + partial_ss), corr_ss.sum() / (
            corr_ss.sum() + partial_ss.sum()
        )


def information_criteria(
    corr: np.ndarray, loadings: np.ndarray, n: int, df: int
) -> dict[str, float]:
    """Compute likelihood-ratio BIC, its sample-size adjusted variant, and residual-based BIC."""
    n_vars, n_factors = loadings.shape
    implied = loadings @ loadings.T
    np.fill_diagonal(implied, 1)
    chi_square = math.nan
    if is_positive_definite(corr) and is_positive_definite(implied):
        ratio = np.linalg.solve(implied, corr)
        discrepancy = np.trace(ratio) - np.linalg.slogdet(ratio).logabsdet - n_vars
        chi_square = (n - 1 - (2 * n_vars + 5) / 6 - 2 * n_factors / 3) * discrepancy
    return {
        "bic": chi_square - df * math.log(n),
        "sabic": chi_square - df * math.log((n + 2) / 24),
        "ebic": n * _squared_off_diagonal(corr - implied).sum() - df * math.log(n),
    }


def velicer_map(corr: np.ndarray, k: int) -> float:
    """Compute the mean squared partial correlation with `k` components removed (Velicer, 1976)."""
    if not is_positive_definite(corr):
        return math.nan
    eigvals, eigvecs = np.linalg.eigh(corr)
    residual = (eigvecs[:, :-k] * eigvals[:-k]) @ eigvecs[:, :-k].T
    with np.errstate(invalid="ignore", divide="ignore"):
        return _squared_off_diagonal(_covariance_to_correlation(residual)).sum() / (
            len(corr) * (len(corr) - 1)
        )


def _covariance_to_correlation(covariance: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.diag(covariance))
    return covariance / np.outer(scale, scale)


def _squared_off_diagonal(matrix: np.ndarray) -> np.ndarray:
    return matrix**2 * (1 - np.eye(len(matrix)))
