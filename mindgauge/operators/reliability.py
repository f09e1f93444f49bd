"""Reliability of an index: test-retest, split-half and internal consistency.

Where a function takes `usable`, only rows that meet this condition are included, but a group
without any such row is still reported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    countDistinct,
    covar_samp,
    explode_outer,
    inline,
    least,
    lit,
    map_keys,
    var_samp,
    when,
)

from mindgauge.functions.formulas import total
from mindgauge.functions.numeric import TOLERANCE, finite_or_null
from mindgauge.operators.bounded import broadcast_if_small, join_group_stats
from mindgauge.operators.outliers import flag_robust_outliers
from mindgauge.operators.reshape import to_wide
from mindgauge.operators.transforms import choose_variant

_MIN_PAIRS = 3
_PEARSON_EXPR = "covariance / sqrt(var_x) / sqrt(var_y)"


def fit_linear_regression(
    df: DataFrame, by: Sequence[str], x: str, y: str, usable: Column | None = None
) -> DataFrame:
    """Compute the least-squares fit of `y` on `x` and Pearson's `r` over the `n` complete pairs.

    `slope`, `intercept` and `r` are null with fewer than three pairs or a constant variable.
    """
    return _compute_pair_moments(df, by, x, y, usable).select(
        *by,
        "n",
        _null_if_undefined("covariance / var_x").alias("slope"),
        _null_if_undefined("mean_y - covariance / var_x * mean_x").alias("intercept"),
        _null_if_undefined(_PEARSON_EXPR).alias("r"),
    )


def icc(
    paired: DataFrame, by: Sequence[str], usable: Column | None = None
) -> DataFrame:
    """Compute the test-retest agreement `icc` and Pearson's `r` over `n_obs` complete pairs.

    This is ICC(2,1) of Shrout and Fleiss (1979), which, unlike r, penalises a systematic shift in
    scores. With two occasions its mean squares reduce to the moments of the pair. Both statistics
    are null with fewer than three pairs or constant scores on either occasion.
    """
    icc_expr = """try_divide(
        2 * covariance,
        var_x + var_y + pow(mean_x - mean_y, 2) - (var_x + var_y - 2 * covariance) / n)"""
    return _compute_pair_moments(paired, by, "test", "retest", usable).select(
        *by,
        col("n").alias("n_obs"),
        _null_if_undefined(icc_expr).alias("icc"),
        _null_if_undefined(_PEARSON_EXPR).alias("r"),
    )


def compute_retest_reliability(paired: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `icc`, excluding each group's bivariate outliers."""
    return icc(flag_robust_outliers(paired, by), by, usable=~col("is_outlier"))


def is_unreliable(cutoff: float) -> Column:
    """Check whether `icc` is below `cutoff` by more than the floating-point tolerance."""
    return col("icc") < cutoff - TOLERANCE


def find_unreliable_indices(reliability: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """Return the series whose chosen variant has an `icc` below `cutoff`."""
    return choose_variant(reliability).where(is_unreliable(cutoff))


def compute_split_half_reliability(
    half_scores: DataFrame, by: Sequence[str], case_col: str
) -> DataFrame:
    """Correlate the 'odd' and 'even' scores of the `n` cases that have both.

    `reliability` is `r` corrected to the full test length with the Spearman-Brown formula.
    """
    paired = to_wide(
        half_scores, [*by, case_col], "trial_set", ["odd", "even"], ["score"], "{level}"
    )
    r = col("r")
    return fit_linear_regression(paired, by, "odd", "even").select(
        *by, "n", "r", when(r >= -0.999, 2 * r / (1 + r)).alias("reliability")
    )


def compute_cronbach_alpha(answers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute Cronbach's `alpha` over the `n` cases scored on all `n_items` items of a group.

    `answers` has one row per case, whose `items` map each item shown to its score, and is scanned
    twice.
    """
    shown_items = answers.select(*by, explode_outer(map_keys("items")).alias("item"))
    item_counts = broadcast_if_small(
        shown_items.groupBy(*by).agg(countDistinct("item").alias("n_items"))
    )
    complete_cases = join_group_stats(answers, item_counts, by).where(
        "size(array_compact(map_values(items))) = n_items"
    )
    # Append the case's total as an extra item with a null key, so one aggregation covers both.
    with_total_expr = f"""array_append(
        map_entries(items),
        struct(string(NULL) AS key, {total("map_values(items)")} AS value))"""
    variances = (
        complete_cases.select(*by, inline(F.expr(with_total_expr)))
        .groupBy(*by, "key")
        .agg(count("*").alias("n"), var_samp("value").alias("variance"))
        .groupBy(*by)
        .agg(
            F.max("n").alias("n"),
            F.expr("sum(variance) FILTER (WHERE key IS NOT NULL)").alias("of_items"),
            F.expr("sum(variance) FILTER (WHERE key IS NULL)").alias("of_total"),
        )
    )
    alpha = F.expr("""CASE WHEN n_items >= 2 AND of_total >= 1e-12
        THEN n_items / (n_items - 1) * (1 - of_items / of_total) END""")
    return (
        item_counts.unionByName(variances, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("n_items", "n", "of_items", "of_total")
            ]
        )
        .select(
            *by,
            "n_items",
            coalesce("n", lit(0)).alias("n"),
            finite_or_null(alpha).alias("alpha"),
        )
    )


def _compute_pair_moments(
    df: DataFrame, by: Sequence[str], x: str, y: str, usable: Column | None
) -> DataFrame:
    is_valid = col(x).isNotNull() & col(y).isNotNull()
    if usable is not None:
        is_valid &= usable
    pairs = df.select(
        *by, when(is_valid, col(x)).alias("_x"), when(is_valid, col(y)).alias("_y")
    )
    return pairs.groupBy(*by).agg(
        count("_x").alias("n"),
        avg("_x").alias("mean_x"),
        avg("_y").alias("mean_y"),
        var_samp("_x").alias("var_x"),
        var_samp("_y").alias("var_y"),
        covar_samp("_x", "_y").alias("covariance"),
    )


def _null_if_undefined(expr: str) -> Column:
    is_defined = (col("n") >= _MIN_PAIRS) & (least("var_x", "var_y") >= TOLERANCE**2)
    return finite_or_null(when(is_defined, F.expr(expr)))
