"""Bin packing for a histogram of item lengths, using linear grouping.

Following Fernandez de la Vega and Lueker (1981), large lengths are rounded up within groups of
equal cardinality, leaving few distinct sizes. A small linear programme finds the best mix of bin
configurations for those sizes (Gilmore and Gomory 1961). Actual lengths then replace the rounded
ones, and small items fill the remaining space by best fit. Identical bins are processed in batches,
so time and memory depend on the capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Pairs of (small-item threshold as a fraction of capacity, number of groups for large items).
_GROUPING_SCHEMES = ((1 / 3, 400), (1 / 5, 160), (1 / 10, 100))
_WASTE_TOLERANCE = 0.005
_PIVOT_TOLERANCE = 1e-6
_MAX_PRICING_ROUNDS = 2_000
_OPTIMALITY_GAP = 1e-4


class Bins(NamedTuple):
    """A batch of `count` bins with the same `free` space and `runs` of (length, items per bin)."""

    free: int
    count: int
    runs: tuple[tuple[int, int], ...] = ()

    def add(self, count: int, length: int, per_bin: int) -> "Bins":
        """Return `count` of these bins with `per_bin` items of `length` added to each."""
        return Bins(
            self.free - length * per_bin, count, (*self.runs, (length, per_bin))
        )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Bins]:
    """Plan bins that hold exactly `histogram[length]` items of each length from 1 to `capacity`.

    Rounding wastes less space when few items count as large, but best fit needs enough small items
    to fill the gaps. The small-item threshold is therefore lowered until waste is within tolerance,
    and the plan with the fewest bins is returned.
    """
    total_length = sum(length * count for length, count in histogram.items())
    plans = []
    for small_threshold, n_groups in _GROUPING_SCHEMES:
        plans.append(
            pack_by_linear_grouping(histogram, capacity, small_threshold, n_groups)
        )
        if (count_bins(plans[-1]) - 1) * capacity <= (
            1 + _WASTE_TOLERANCE
        ) * total_length:
            break
    return min(plans, key=count_bins)


def count_bins(plan: list[Bins]) -> int:
    """Return the number of bins in a plan."""
    return sum(bins.count for bins in plan)


def pack_by_linear_grouping(
    histogram: Mapping[int, int], capacity: int, small_threshold: float, n_groups: int
) -> list[Bins]:
    """Build a packing plan, treating lengths up to `small_threshold * capacity` as small."""
    large = {
        size: n
        for size, n in histogram.items()
        if small_threshold * capacity < size < capacity
    }
    groups = _build_linear_groups(large, n_groups)
    sizes = np.array(list(groups), np.int64)
    demands = np.array(
        [sum(n for _, n in members) for members in groups.values()], float
    )
    plan = []
    for configuration, count in _solve_configuration_lp(sizes, demands, capacity):
        batches = [Bins(capacity, count)]
        for size in np.repeat(sizes, configuration).tolist():
            batches = [
                batch
                for bins in batches
                for batch in _assign_group_items(bins, groups[size])
            ]
        plan += batches
    remaining = Counter(histogram)
    for bins in plan:
        for length, per_bin in bins.runs:
            remaining[length] -= bins.count * per_bin
    return _best_fit_decreasing(
        [bins for bins in plan if bins.runs], +remaining, capacity
    )


def _build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque]:
    """Map each group's rounded size to its [length, count] members, longest first."""
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups, free_slots = {}, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                members = groups.setdefault(length, deque())
                free_slots = cardinality
            n_assigned = min(count, free_slots)
            members.append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the LP relaxation; return (items per size, floored bin count) for each configuration.

    Uses the revised simplex method with knapsack-based column generation. Every basis packs all
    items, so reaching `_MAX_PRICING_ROUNDS` may use extra bins but never drops items.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    # Perturb the demands slightly to avoid stalling on degenerate pivots.
    demands = demands * (1 + 1e-4 * np.random.default_rng(0).random(len(sizes)))
    for _ in range(_MAX_PRICING_ROUNDS):
        inverse = np.linalg.inv(basis)
        candidates = _solve_pricing_knapsack(sizes, inverse.sum(axis=0), capacity)
        if not _pivot_into_basis(candidates, basis, inverse, demands):
            break
    bin_counts = np.linalg.solve(basis, demands)
    return [(column, int(n)) for column, n in zip(basis.T, bin_counts) if n >= 1]


def _pivot_into_basis(
    candidates: np.ndarray, basis: np.ndarray, inverse: np.ndarray, demands: np.ndarray
) -> int:
    """Pivot improving candidate columns into the basis in place and return the pivot count."""
    for n_pivots in range(len(candidates)):
        total_prices = candidates @ inverse.sum(axis=0)
        if total_prices.max() <= 1 + _OPTIMALITY_GAP:
            return n_pivots
        entering = candidates[total_prices.argmax()]
        direction = inverse @ entering
        bin_counts = np.maximum(inverse @ demands, 0)
        eligible_rows = np.flatnonzero(direction > _PIVOT_TOLERANCE)
        leaving = eligible_rows[
            (bin_counts[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        step = direction / direction[leaving]
        step[leaving] -= 1 / direction[leaving]
        inverse -= np.outer(step, inverse[leaving])
        basis[:, leaving] = entering
    return len(candidates)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the configuration containing it with the highest total dual price."""
    values = np.zeros(capacity + 1)
    item_counts = np.zeros((capacity + 1, len(sizes)))
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        totals = np.where(remaining >= 0, values[remaining] + prices, 0)
        is_positive = totals.max(axis=1) > 0
        capacities = capacities[is_positive]
        best_items = totals.argmax(axis=1)[is_positive]
        values[capacities], item_counts[capacities] = (
            totals.max(axis=1)[is_positive],
            item_counts[capacities - sizes[best_items]],
        )
        item_counts[capacities, best_items] += 1
    return item_counts[capacity - sizes] + np.eye(len(sizes))


def _assign_group_items(bins: Bins, members: deque) -> list[Bins]:
    """Move one item from `members` into each bin, stopping early if the group is exhausted."""
    filled, n_unfilled = [], bins.count
    while n_unfilled and members:
        length, count = members[0]
        n_assigned = min(n_unfilled, count)
        filled.append(bins.add(n_assigned, length, 1))
        n_unfilled, members[0][1] = n_unfilled - n_assigned, count - n_assigned
        if n_assigned == count:
            members.popleft()
    return [*filled, bins._replace(count=n_unfilled)] if n_unfilled else filled


def _best_fit_decreasing(
    plan: list[Bins], histogram: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Pack items, longest first, into the fullest bin they fit, opening new bins as needed."""
    plan = sorted(plan)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit_index = bisect_left(plan, (length,))
            per_new_bin = min(capacity // length, remaining)
            new_bins = Bins(capacity, remaining // per_new_bin)
            bins = plan.pop(best_fit_index) if best_fit_index < len(plan) else new_bins
            per_bin = min(bins.free // length, remaining)
            n_used = min(bins.count, remaining // per_bin)
            insort(plan, bins.add(n_used, length, per_bin))
            if n_used < bins.count:
                insort(plan, bins._replace(count=bins.count - n_used))
            remaining -= n_used * per_bin
    return plan
