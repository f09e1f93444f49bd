"""Moments of variable pairs, computed over pairwise-complete rows."""

from typing import NamedTuple, Self

import numpy as np

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION = 1e-6


class PairMoments(NamedTuple):
    """Moment matrices whose entry [i, j] covers the rows where both i and j are observed."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Self:
        """Compute the mean and centred sum of squares of i and its centred cross-product with j."""
        observed = np.isfinite(block)
        mask = observed.astype(float)
        shift = np.where(observed, block, 0)[
            observed.argmax(axis=0), np.arange(block.shape[1])
        ]
        shifted = np.where(observed, block - shift, 0)

        n = mask.T @ mask
        sums = shifted.T @ mask
        raw_squares = (shifted * shifted).T @ mask
        shifted_mean = sums / np.maximum(n, 1)
        mean = shift[:, None] + shifted_mean
        squares = raw_squares - sums * shifted_mean
        products = shifted.T @ shifted - sums * shifted_mean.T

        # Recompute pairs that lost precision because a variable is near-constant on shared rows.
        for i, j in np.argwhere((squares < _CANCELLATION * raw_squares) & (n > 1)):
            complete_pairs = block[observed[:, i] & observed[:, j]][:, [i, j]]
            x, y = (complete_pairs - complete_pairs[0]).T
            mean[i, j] = complete_pairs[0, 0] + x.mean()
            squares[i, j] = np.sum((x - x.mean()) ** 2)
            products[i, j] = products[j, i] = (x - x.mean()) @ (y - y.mean())
        return cls(n, mean, squares, products)

    def merge(self, other: Self) -> Self:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        other_fraction = other.n / np.maximum(n, 1)
        delta = other.mean - self.mean
        return PairMoments(
            n,
            np.where(self.n > 0, self.mean + delta * other_fraction, other.mean),
            self.squares + other.squares + delta * delta * self.n * other_fraction,
            self.products + other.products + delta * delta.T * self.n * other_fraction,
        )


class ColumnMoments(NamedTuple):
    """Moments of corresponding columns of x and y, over the rows where both are observed."""

    n: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    squares_x: np.ndarray
    squares_y: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> Self:
        """Compute the means and centred sums over the entries selected by `mask`."""
        n = mask.sum(axis=0)
        first_valid = (mask.argmax(axis=0), np.arange(mask.shape[1]))

        def centre(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            values = np.where(mask, values, 0.0)
            shift = values[first_valid]
            values -= shift
            values *= mask
            shifted_mean = values.sum(axis=0) / np.maximum(n, 1)
            values -= shifted_mean
            values *= mask
            return shift + shifted_mean, values

        (mean_x, x), (mean_y, y) = centre(x), centre(y)
        sums = (
            np.einsum("cm,cm->m", *operands) for operands in ((x, x), (y, y), (x, y))
        )
        return cls(n, mean_x, mean_y, *sums)

    def merge(self, other: Self) -> Self:
        """Combine the moments of two sets of rows."""
        n = self.n + other.n
        other_fraction = other.n / np.maximum(n, 1)
        delta_x = other.mean_x - self.mean_x
        delta_y = other.mean_y - self.mean_y
        weight = self.n * other_fraction
        return ColumnMoments(
            n,
            self.mean_x + delta_x * other_fraction,
            self.mean_y + delta_y * other_fraction,
            self.squares_x + other.squares_x + weight * delta_x * delta_x,
            self.squares_y + other.squares_y + weight * delta_y * delta_y,
            self.products + other.products + weight * delta_x * delta_y,
        )
