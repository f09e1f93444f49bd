"""Normalizing transformations for skewed indices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, log10, sqrt, when

from mindgauge.functions.numeric import finite_or_null, sample_skew
from mindgauge.operators.bounded import broadcast_if_small
from mindgauge.operators.distributions import MODERATE_SKEW
from mindgauge.operators.occasions import OCCASIONS, SERIES_KEY
from mindgauge.operators.selection import orient_scores

# A variant is either the original or the transformed version of a series.
VARIANT_KEY = [*SERIES_KEY, "index_type"]


def compute_series_shapes(pairs: DataFrame) -> DataFrame:
    """Compute the `skew` of `test`, the `need_trans` flag and per-occasion maxima per series."""
    shape_stats = pairs.groupBy(SERIES_KEY).agg(
        sample_skew("test").alias("skew"),
        *[F.max(occasion).alias(f"max_{occasion}") for occasion in OCCASIONS],
    )
    return shape_stats.withColumn(
        "need_trans", (F.abs("skew") > MODERATE_SKEW).eqNullSafe(True)
    )


def filter_skewed_series(
    pairs: DataFrame, shape_stats: DataFrame, join_keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the rows of series above the skew threshold, joined to their shape statistics."""
    return pairs.join(shape_stats.where("need_trans"), list(join_keys))


def transform_skewed(pairs: DataFrame, shape_stats: DataFrame) -> DataFrame:
    """Return the rows of skewed series with `skew_fix` applied and `score` recomputed.

    Every transformation preserves order. Values outside its domain become null.
    """
    return _apply_skew_transforms(filter_skewed_series(pairs, shape_stats))


def pool_variants(pairs: DataFrame) -> DataFrame:
    """Return all pairs as `index_type` 'origin', plus a 'trans' variant of each skewed series.

    `is_chosen` marks the variant to analyse: the transformed one wherever it exists.
    """
    index_types = expr("if(need_trans, array('origin', 'trans'), array('origin'))")
    variants = (
        pairs.join(broadcast_if_small(compute_series_shapes(pairs)), SERIES_KEY)
        .withColumn("index_type", explode(index_types))
        .withColumn("skew_fix", expr("if(index_type = 'trans', skew_fix, NULL)"))
        .withColumn("is_chosen", expr("index_type = 'trans' OR NOT need_trans"))
    )
    return _apply_skew_transforms(variants).select(
        *pairs.columns, "index_type", "need_trans", "is_chosen"
    )


def choose_variant(variants: DataFrame) -> DataFrame:
    """Keep the variant marked `is_chosen` for each series."""
    return variants.where("is_chosen")


def _apply_skew_transforms(df: DataFrame) -> DataFrame:
    transformed_cols = {
        occasion: _transform_value(col(occasion), col(f"max_{occasion}"))
        for occasion in OCCASIONS
    }
    return orient_scores(df.withColumns(transformed_cols), "test", "score")


def _transform_value(x: Column, maximum: Column) -> Column:
    method = col("skew_fix")
    return finite_or_null(
        when(method == "log", log10(x))
        .when(method == "sqrt", sqrt(x))
        .when(method == "log_complement", -log10(1 - x))
        .when(method == "reflect_sqrt", -sqrt(maximum - x))
        .when(method == "reflect_log", -log10(maximum - x + 1))
        .otherwise(x)
    )
