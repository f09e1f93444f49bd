"""Outlier detection. Each method scans its input several times, so pass a materialised table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx, when

from mindgauge.functions.numeric import TOLERANCE, finite_or_null
from mindgauge.operators.bounded import (
    broadcast_if_small,
    join_group_stats,
    find_skewed_groups,
)
from mindgauge.operators.quantiles import with_quantiles

# Scales the median absolute deviation to estimate the standard deviation of normal data.
_MAD_TO_SD = 1.4826


def flag_iqr_outliers(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    k: float = 1.5,
    name: str = "is_outlier",
) -> DataFrame:
    """Flag values more than `k` interquartile ranges beyond their group's exact quartiles.

    A null value gets a null flag.
    """
    quartiles = with_quantiles(
        df, by, {"_q1": (value_col, 0.25), "_q3": (value_col, 0.75)}
    )
    is_outlier = _is_outside_fences(
        col(value_col), *_compute_iqr_fences(col("_q1"), col("_q3"), k)
    )
    return quartiles.withColumn(name, is_outlier).drop("_q1", "_q3")


def outlier_counts(
    flagged: DataFrame, by: Sequence[str], flag_col: str = "is_outlier"
) -> DataFrame:
    """Count the non-null flags (`n`) and the outliers (`n_outliers`) per group."""
    return flagged.groupBy(*by).agg(
        count(flag_col).alias("n"), count_if(flag_col).alias("n_outliers")
    )


def compute_approx_fences(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    k: float = 1.5,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute IQR fences from approximate quartiles, and the exact count of values outside them.

    The rank error of a quartile is at most 1 / `accuracy` of the group size.
    """
    low, high = _compute_iqr_fences(col("q1"), col("q3"), k)
    quartiles = df.groupBy(*by).agg(
        percentile_approx(value_col, [0.25, 0.75], accuracy).alias("q")
    )
    # Quantile sketches depend on merge order, so they must be computed only once.
    fences = broadcast_if_small(
        quartiles.select(
            *by, col("q")[0].alias("q1"), col("q")[1].alias("q3")
        ).withColumns({"low_fence": low, "high_fence": high})
    )
    flagged = join_group_stats(df, fences, by).withColumn(
        "is_outlier",
        _is_outside_fences(col(value_col), col("low_fence"), col("high_fence")),
    )
    return join_group_stats(outlier_counts(flagged, by), fences, by).select(
        *by, "n", "q1", "q3", "low_fence", "high_fence", "n_outliers"
    )


def flag_robust_outliers(
    paired: DataFrame,
    by: Sequence[str],
    x: str = "test",
    y: str = "retest",
    alpha: float = 0.001,
) -> DataFrame:
    """Add the squared robust distance `d2` of each pair from its group's centre, and `is_outlier`.

    This is the orthogonalised Gnanadesikan-Kettenring estimator (Maronna and Zamar, 2002). In two
    dimensions its axes are the sum and the difference of the robustly scaled values, so it needs
    only medians. If a pair is incomplete or its group has no spread, `d2` is null and `is_outlier`
    is false.
    """
    groups_are_small = find_skewed_groups(paired, by).isEmpty()
    is_complete = finite_or_null(x).isNotNull() & finite_or_null(y).isNotNull()
    pairs = paired.withColumns(
        {"_x": when(is_complete, col(x)), "_y": when(is_complete, col(y))}
    )
    rotated = _with_robust_scale(pairs, by, ["_x", "_y"], groups_are_small).select(
        *paired.columns,
        expr("_x / _x_scale + _y / _y_scale").alias("_u"),
        expr("_x / _x_scale - _y / _y_scale").alias("_v"),
    )
    d2 = expr("pow(_u_deviation / _u_scale, 2) + pow(_v_deviation / _v_scale, 2)")
    chi_square_cutoff = -2 * math.log(alpha)
    return (
        _with_robust_scale(rotated, by, ["_u", "_v"], groups_are_small)
        .select(*paired.drop("d2").columns, d2.alias("d2"))
        .withColumn("is_outlier", (col("d2") > chi_square_cutoff).eqNullSafe(True))
    )


def _with_robust_scale(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], groups_are_small: bool
) -> DataFrame:
    """Add each column's absolute `_deviation` from its median and its `_scale` (null if zero)."""
    centred = with_quantiles(
        df, by, {f"{c}_median": (c, 0.5) for c in columns}, groups_are_small
    ).withColumns({f"{c}_deviation": expr(f"abs({c} - {c}_median)") for c in columns})
    with_mad = with_quantiles(
        centred,
        by,
        {f"{c}_mad": (f"{c}_deviation", 0.5) for c in columns},
        groups_are_small,
    )
    scales = {c: col(f"{c}_mad") * _MAD_TO_SD for c in columns}
    return with_mad.withColumns(
        {f"{c}_scale": when(scale >= TOLERANCE, scale) for c, scale in scales.items()}
    )


def _compute_iqr_fences(q1: Column, q3: Column, k: float) -> tuple[Column, Column]:
    margin = (q3 - q1) * k
    return q1 - margin, q3 + margin


def _is_outside_fences(value: Column, low: Column, high: Column) -> Column:
    return (value < low - TOLERANCE) | (value > high + TOLERANCE)
