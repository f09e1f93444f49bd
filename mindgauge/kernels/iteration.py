"""Iteration limit for iterative fits that raises an error on non-convergence."""

from collections.abc import Iterator

MAX_STEPS = 500_000


def until_converged(description: str) -> Iterator[int]:
    """Yield iteration indices; raise if the caller has not broken out within `MAX_STEPS`."""
    yield from range(MAX_STEPS)
    raise ArithmeticError(f"{description} did not converge in {MAX_STEPS} steps")
