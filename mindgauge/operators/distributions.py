"""Distribution summaries as DataFrames: moments, histograms and normal Q-Q plot data."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_keys,
    percentile_approx,
    posexplode,
    sequence,
    size,
    stddev_samp,
    try_divide,
    when,
)

from mindgauge.functions.formulas import string_array
from mindgauge.functions.normal import with_normal_quantile
from mindgauge.functions.numeric import (
    TOLERANCE,
    finite_or_null,
    sample_kurtosis,
    sample_skew,
    is_non_constant,
)
from mindgauge.operators.bounded import broadcast_if_small, join_group_stats
from mindgauge.operators.ranking import add_row_numbers

MODERATE_SKEW = 0.5
HIGH_SKEW = 1.0


def describe_indices(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute the count, moments and range of each group's finite values. Supports streaming."""
    x = finite_or_null(value_col)
    sd = when(is_non_constant(x), finite_or_null(stddev_samp(x))).when(
        count(x) > 1, 0.0
    )
    return (
        df.groupBy(*by)
        .agg(
            count(x).alias("n"),
            count_if(x.isNull()).alias("n_missing"),
            avg(x).alias("mean"),
            sd.alias("sd"),
            F.min(x).alias("min_value"),
            F.max(x).alias("max_value"),
            sample_skew(x).alias("skew"),
            sample_kurtosis(x).alias("kurtosis"),
        )
        .withColumn("skew_status", skew_status())
    )


def skew_status() -> Column:
    """Classify the `skew` column by magnitude; a null skew is 'acceptable'."""
    abs_skew = F.abs("skew")
    status = when(abs_skew > HIGH_SKEW, "highly").when(
        abs_skew > MODERATE_SKEW, "moderately"
    )
    return status.otherwise("acceptable")


def histogram(
    df: DataFrame, by: Sequence[str], value_col: str, bins: int = 30
) -> DataFrame:
    """Count each group's values in equal-width bins spanning its range, including empty bins.

    A value on a bin edge falls in the upper bin, and the maximum falls in the last bin.
    """
    values = df.select(*by, finite_or_null(value_col).alias("x")).where("x IS NOT NULL")
    ranges = broadcast_if_small(
        values.groupBy(*by).agg(
            F.min("x").alias("low"), expr("max(x) - min(x)").alias("width")
        )
    )
    bin_index = floor(try_divide((col("x") - col("low")) * bins, "width") + TOLERANCE)
    bin_no = least(coalesce(bin_index, lit(0)) + 1, lit(bins)).cast("int")
    counts = (
        join_group_stats(values, ranges, by)
        .groupBy(*by, bin_no.alias("bin_no"))
        .count()
    )
    all_bins = ranges.withColumn("bin_no", explode(sequence(lit(1), lit(bins))))
    return (
        counts.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*by, "bin_no")
        .agg(
            F.max(col("low") + (col("bin_no") - 1) * col("width") / bins).alias(
                "bin_from"
            ),
            F.max(col("low") + col("bin_no") * col("width") / bins).alias("bin_to"),
            coalesce(F.sum("count"), lit(0)).alias("n"),
        )
    )


def qq_points(
    df: DataFrame, by: Sequence[str], value_col: str, tie_break: str
) -> DataFrame:
    """Pair each `observed` value with its `theoretical` normal quantile for a Q-Q plot.

    `sort_no` is the value's rank within its group. `line_value` is the y value of the reference
    line through the quartiles, which normally distributed data would follow.
    """
    values = df.select(
        *by, tie_break, finite_or_null(value_col).alias("observed")
    ).dropna(subset="observed")
    ranked = add_row_numbers(values, by, ["observed", tie_break], "sort_no", "n")

    def quartile(p: float) -> Column:
        weight = greatest(1 - F.abs(col("sort_no") - 1 - (col("n") - 1) * p), lit(0))
        return F.sum(weight * col("observed"))

    reference_lines = ranked.groupBy(*by).agg(
        ((quartile(0.75) + quartile(0.25)) / 2).alias("centre"),
        ((quartile(0.75) - quartile(0.25)) / (2 * NormalDist().inv_cdf(0.75))).alias(
            "slope"
        ),
    )
    # Plotting positions: Blom's for small groups and Hazen's for others.
    probability = "if(n <= 10, (sort_no - 0.375D) / (n + 0.25D), (sort_no - 0.5D) / n)"
    points = with_normal_quantile(ranked, "theoretical", probability)
    return (
        join_group_stats(points, broadcast_if_small(reference_lines), by)
        .withColumn("line_value", expr("centre + slope * theoretical"))
        .select(*by, "sort_no", tie_break, "observed", "theoretical", "line_value")
    )


def approx_qq_grid(
    df: DataFrame, by: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Pair each group's 99 approximate percentiles with normal quantiles, in a single pass."""
    probabilities = [pct / 100 for pct in range(1, 100)]
    percentiles = df.groupBy(*by).agg(
        count(value_col).alias("n"),
        percentile_approx(value_col, probabilities, accuracy).alias("grid"),
    )
    points = percentiles.select(
        *by, "n", posexplode("grid").alias("position", "observed")
    )
    numbered = points.withColumn("pct", col("position") + 1)
    return with_normal_quantile(numbered, "theoretical", "pct / 100").select(
        *by, "pct", "n", "theoretical", "observed"
    )


def missingness(
    profiles: DataFrame, by: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Count missing values per group and variable, and complete cases per group."""
    variable_names = string_array(variables)
    totals = profiles.groupBy(*by).agg(
        count("*").alias("n_users"),
        count_if(size("profile") == len(variables)).alias("n_complete"),
    )
    observed_counts = (
        profiles.select(*by, explode(map_keys("profile")).alias("variable"))
        .groupBy(*by, "variable")
        .agg(count("*").alias("n_observed"))
    )
    grid = totals.withColumn("variable", explode(variable_names))
    return (
        join_group_stats(grid, observed_counts, [*by, "variable"])
        .withColumn("n_missing", expr("n_users - coalesce(n_observed, 0)"))
        .withColumn("share_missing", expr("n_missing / n_users"))
        .select(*by, "variable", "n_users", "n_missing", "share_missing", "n_complete")
    )
