"""Central moments that can be computed per batch and merged afterwards (Pébay 2008)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    kurtosis,
    skewness,
    try_divide,
    var_pop,
    when,
)

from mindgauge.functions.numeric import finite_or_null, is_non_constant
from mindgauge.operators.distributions import skew_status


def compute_central_moments(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's counts, mean, range and sums of powers of deviations, `m2` to `m4`."""
    x = finite_or_null(value_col)
    n, variance = count(x), var_pop(x)
    moments = {"m2": variance, "m3": skewness(x) * variance**1.5}
    moments["m4"] = (kurtosis(x) + 3) * variance**2
    return df.groupBy(*by).agg(
        n.alias("n"),
        count_if(x.isNull()).alias("n_missing"),
        avg(x).alias("mean"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
        *(
            when(is_non_constant(x), n * moment).otherwise(0.0).alias(name)
            for name, moment in moments.items()
        ),
    )


def merge_moments(partial_moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's few partial results from `compute_central_moments` into one row."""
    window = Window.partitionBy(*by)
    pooled_mean = try_divide(
        F.sum(F.expr("n * mean")).over(window), F.sum("n").over(window)
    )
    with_deltas = partial_moments.withColumns(
        {"pooled": pooled_mean, "d": col("mean") - pooled_mean}
    )
    agg_exprs = {
        "n": "sum(n)",
        "n_missing": "sum(n_missing)",
        "mean": "max(pooled)",
        "min_value": "min(min_value)",
        "max_value": "max(max_value)",
        "m2": "sum(m2 + n * d * d)",
        "m3": "sum(m3 + 3 * d * m2 + n * pow(d, 3))",
        "m4": "sum(m4 + 4 * d * m3 + 6 * d * d * m2 + n * pow(d, 4))",
    }
    return with_deltas.groupBy(*by).agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )


def describe_moments(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Derive the same summary statistics as `describe_indices` from precomputed moments."""
    sd = F.expr("sqrt(try_divide(m2, n - 1))")
    has_spread = F.expr("min_value < max_value")

    def standardise_moment(order: int) -> Column:
        return when(
            has_spread, finite_or_null(try_divide(f"m{order}", col("n") * sd**order))
        )

    return moments.select(
        *by,
        "n",
        "n_missing",
        "mean",
        when(has_spread, finite_or_null(sd)).when(col("n") > 1, 0.0).alias("sd"),
        "min_value",
        "max_value",
        standardise_moment(3).alias("skew"),
        (standardise_moment(4) - 3).alias("kurtosis"),
    ).withColumn("skew_status", skew_status())
