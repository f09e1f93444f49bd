"""Null-safe statistics. Undefined results are null rather than NaN, infinity or an error."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_samp,
    kurtosis,
    least,
    skewness,
    stddev_samp,
    when,
)

# Differences and standard deviations below this are treated as floating-point error.
TOLERANCE = 1e-9


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = col(column) if isinstance(column, str) else column
    return when(F.abs(column) <= sys.float_info.max, column)


def strict_sum(column: Column | str) -> Column:
    """Return the sum of a group, or null if any value is null."""
    return when(count(column) == count("*"), F.sum(column))


def is_non_constant(column: Column | str) -> Column:
    """Check whether a group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(column) < F.max(column)


def sample_skew(column: Column | str) -> Column:
    """Return a group's skewness using the sample SD (b1 of Joanes and Gill, 1998)."""
    correction = 1 - 1 / count(column)
    return when(
        is_non_constant(column), finite_or_null(skewness(column) * correction**1.5)
    )


def sample_kurtosis(column: Column | str) -> Column:
    """Return a group's excess kurtosis using the sample SD (b2 of Joanes and Gill, 1998)."""
    correction = 1 - 1 / count(column)
    return when(
        is_non_constant(column),
        finite_or_null((kurtosis(column) + 3) * correction**2 - 3),
    )


def pearson(x: Column, y: Column) -> Column:
    """Return a group's correlation over complete pairs; null if x or y is constant over them."""
    is_complete = x.isNotNull() & y.isNotNull()
    sd_x = stddev_samp(when(is_complete, x))
    sd_y = stddev_samp(when(is_complete, y))
    return when(
        least(sd_x, sd_y) >= TOLERANCE, finite_or_null(covar_samp(x, y) / sd_x / sd_y)
    )
