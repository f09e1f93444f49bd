"""Exact quantiles per group, for groups of any size.

Spark's `percentile` holds all values of a group in one task. This module finds the required order
statistics by iterative histogram refinement instead: each pass counts the values per bin, keeps the
bin containing the target rank and subdivides it. Only bin counts are shuffled, and about four
passes suffice for 10^11 values.

The quantile p interpolates linearly at sorted position 1 + (n - 1)p of a group's finite values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log2,
    percentile,
    posexplode,
    signum,
    struct,
    when,
)

from mindgauge.functions.numeric import finite_or_null
from mindgauge.operators.bounded import (
    broadcast_if_small,
    join_group_stats,
    find_skewed_groups,
)

_BINS_PER_OCTAVE = 256
_BINS_PER_PASS = 16_384
# Shifts the base-2 logarithm of even the smallest double above zero.
_EXPONENT_OFFSET = 1_100

# Maps each output column name to (input column, probability).
QuantileSpecs = Mapping[str, tuple[str, float]]


def with_quantiles(
    df: DataFrame,
    by: Sequence[str],
    specs: QuantileSpecs,
    groups_are_small: bool | None = None,
) -> DataFrame:
    """Add each group's exact quantiles to its rows.

    If a count shows that every group fits in a task, one window replaces the histogram passes.
    Pass `groups_are_small` to skip that count when its result is already known.
    """
    if groups_are_small is None:
        groups_are_small = find_skewed_groups(df, by).isEmpty()
    if not groups_are_small:
        return join_group_stats(
            df, broadcast_if_small(compute_exact_quantiles(df, by, specs)), by
        )

    def compute_window_quantile(column: str, p: float) -> Column:
        probabilities = [
            spec_p for spec_col, spec_p in specs.values() if spec_col == column
        ]
        quantiles = percentile(finite_or_null(column), probabilities).over(
            Window.partitionBy(*by)
        )
        return quantiles[probabilities.index(p)]

    return df.withColumns(
        {name: compute_window_quantile(*spec) for name, spec in specs.items()}
    )


def compute_exact_quantiles(
    df: DataFrame, by: Sequence[str], specs: QuantileSpecs
) -> DataFrame:
    """Return one row per group that has a finite value, with one column per requested quantile.

    Each of the two order statistics bracketing a quantile has one row of search state: the target
    has 0-based rank `_rank` among the values from `_low` to `_high`. The search has converged when
    these bounds are equal.
    """
    columns = list(dict.fromkeys(column for column, _ in specs.values()))
    values = df.select(
        *by,
        *[finite_or_null(column).cast("double").alias(column) for column in columns],
    )
    points = values.unpivot(list(by), columns, "_column", "_x").where("_x IS NOT NULL")
    series_key = [*by, "_column"]
    searches = broadcast_if_small(_start_searches(points, series_key, specs))
    while not (pending := searches.where("_low < _high")).isEmpty():
        narrowed = _narrow_searches(points, series_key, pending)
        searches = broadcast_if_small(
            narrowed.unionByName(searches.where("_low = _high"))
        )

    def interpolate(name: str) -> Column:
        is_target = col("_name") == name
        lower = F.min(when(is_target, col("_low")))
        upper = F.max(when(is_target, col("_low")))
        fraction = F.max(when(is_target, col("_fraction")))
        return when(lower == upper, lower).otherwise(
            (1 - fraction) * lower + fraction * upper
        )

    return searches.groupBy(*by).agg(*[interpolate(name).alias(name) for name in specs])


def _start_searches(
    points: DataFrame, series_key: Sequence[str], specs: QuantileSpecs
) -> DataFrame:
    """Run the first pass with logarithmic bins, which need no bounds and handle extreme values."""
    exponent = log2(F.abs("_x")) + _EXPONENT_OFFSET
    bins = _count_bins(
        points, series_key, signum("_x") * floor(exponent * _BINS_PER_OCTAVE)
    )
    targets = [
        struct(lit(name).alias("_name"), lit(column).alias("_of"), lit(p).alias("_p"))
        for name, (column, p) in specs.items()
    ]
    position = (col("_n") - 1) * col("_p")
    candidates = (
        bins.withColumn("_n", F.sum("_size").over(Window.partitionBy(*series_key)))
        .select("*", inline(array(*targets)))
        .where("_of = _column")
        .select("*", posexplode(array(floor(position), ceil(position))))
        .withColumnsRenamed({"pos": "_side", "col": "_rank"})
        .withColumn("_fraction", position - floor(position))
    )
    return _select_target_bin(candidates, series_key)


def _narrow_searches(
    points: DataFrame, series_key: Sequence[str], searches: DataFrame
) -> DataFrame:
    points_in_range = join_group_stats(points, searches, series_key, "inner").where(
        "_x BETWEEN _low AND _high"
    )
    bin_index = floor(expr("(_x - _low) / (_high - _low)") * _BINS_PER_PASS)
    search_key = [*series_key, "_name", "_side", "_fraction", "_rank"]
    return _select_target_bin(
        _count_bins(points_in_range, search_key, bin_index), series_key
    )


def _count_bins(points: DataFrame, keys: Sequence[str], bin_index: Column) -> DataFrame:
    bins = points.groupBy(*keys, bin_index).agg(
        count("*").alias("_size"), F.min("_x").alias("_low"), F.max("_x").alias("_high")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_low"))
    return bins.withColumn("_before", cumulative_count - col("_size"))


def _select_target_bin(bins: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Keep the bin containing the target rank; its first and last values need no further pass."""
    target_bins = bins.withColumn("_rank", expr("_rank - _before")).where(
        "_rank >= 0 AND _rank < _size"
    )
    return target_bins.select(
        *series_key,
        "_name",
        "_side",
        "_fraction",
        "_rank",
        expr("if(_rank = _size - 1, _high, _low)").alias("_low"),
        expr("if(_rank = 0, _low, _high)").alias("_high"),
    )
