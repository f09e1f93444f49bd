"""Correlation matrices for data with missing values, and per-group matrix computations."""

from collections.abc import Callable, Iterator, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    map_keys,
    max_by,
    size,
    when,
)
from pyspark.sql.types import StructType

from mindgauge.functions.formulas import string_array
from mindgauge.functions.numeric import TOLERANCE, finite_or_null
from mindgauge.kernels.blocks import to_dense_matrix
from mindgauge.kernels.moments import PairMoments
from mindgauge.operators.bounded import collect_distinct_levels

MOMENTS_SCHEMA = """n_cases bigint, n bigint, mean_x double, mean_y double,
    squares_x double, squares_y double, products double"""
_PARTIAL_MOMENTS_SCHEMA = f"i int, j int, {MOMENTS_SCHEMA}"
# A task flushes its buffered moments once they exceed this many pairs across all groups.
_MAX_PAIRS_HELD = 5_000_000
# Bounds memory use: each task holds several square arrays of this width.
MAX_VARIABLES = 5_000


def collect_profile_variables(profiles: DataFrame) -> list[str]:
    """Return the distinct variable names across all profiles, in code point order."""
    return collect_distinct_levels(
        profiles.select(explode(map_keys("profile")).alias("name")), "name"
    )


def correlation_matrix(
    profiles: DataFrame,
    by: Sequence[str],
    variables: Sequence[str],
    missing: Literal["pairwise", "complete"] = "pairwise",
    min_sd: float = TOLERANCE,
) -> DataFrame:
    """Compute Pearson's `r` for every ordered pair (`variable_x`, `variable_y`) of `variables`.

    `n_cases` is the group's case count and `n` the number of cases with both values. If `missing`
    is 'complete', only cases with all variables are used. `r` is null for fewer than two cases or
    a standard deviation below `min_sd`.

    Each task pre-aggregates its cases into one set of moments per group using matrix products, so
    pairs are never exploded per case and the shuffle does not grow with the number of cases.
    """
    if len(variables) > MAX_VARIABLES:
        raise ValueError(
            f"a correlation matrix can have at most {MAX_VARIABLES} variables"
        )
    variable_names = string_array(variables)
    if missing == "complete":
        profiles = profiles.where(
            size(array_except(variable_names, map_keys("profile"))) == 0
        )
    elif missing != "pairwise":
        raise ValueError(f"missing must be 'pairwise' or 'complete', not {missing!r}")

    profiles = profiles.select(*by, "profile")
    if not by:
        # Add a null profile so that empty input still gives a result, like any global aggregate.
        null_profile = lit(None).cast(profiles.schema["profile"].dataType)
        profiles = profiles.union(
            profiles.sparkSession.range(1, numPartitions=1).select(null_profile)
        )
    partial_moments = profiles.mapInArrow(
        lambda batches: _compute_partial_moments(batches, list(by), list(variables)),
        _build_keyed_schema(profiles, by, _PARTIAL_MOMENTS_SCHEMA),
    )
    min_sum_squares = least("squares_x", "squares_y")
    has_variance = (min_sum_squares > 0) & (
        min_sum_squares >= (col("n") - 1) * min_sd**2
    )
    r = when(
        has_variance,
        finite_or_null(expr("products / sqrt(squares_x) / sqrt(squares_y)")),
    )
    symmetric_pairs = array_distinct(array(array("i", "j"), array("j", "i")))
    return (
        merge_partial_moments(partial_moments, [*by, "i", "j"])
        .select(
            *by, "n_cases", "n", r.alias("r"), explode(symmetric_pairs).alias("pair")
        )
        .select(
            *by,
            get(variable_names, col("pair")[0]).alias("variable_x"),
            get(variable_names, col("pair")[1]).alias("variable_y"),
            "n_cases",
            "n",
            expr("if(abs(r) > 1 OR pair[0] = pair[1], signum(r), r)").alias("r"),
        )
    )


class CorrelationMatrix(NamedTuple):
    """One group's correlations, with its variables in code point order and NaN for null."""

    key: dict
    variables: list[str]
    r: np.ndarray
    n_cases: int

    @property
    def is_complete(self) -> bool:
        """Whether every correlation is defined."""
        return not np.isnan(self.r).any()


def apply_per_matrix(
    correlations: DataFrame,
    by: Sequence[str],
    func: Callable[[CorrelationMatrix], dict | None],
    columns: str,
) -> DataFrame:
    """Run `func` on the executors, once per group of a table in `correlation_matrix` format.

    `func` returns a dict matching the DDL schema `columns`, or None to emit no rows. Each group's
    row count is the square of the number of variables, regardless of the number of cases.
    """

    def apply_to_matrix(key: dict, pairs: pd.DataFrame) -> dict | None:
        matrix = pairs.pivot(index="variable_x", columns="variable_y", values="r")
        n_cases = int(pairs["n_cases"].iloc[0])
        return func(
            CorrelationMatrix(
                key, list(matrix.index), matrix.to_numpy(dtype=float), n_cases
            )
        )

    pairs = correlations.select(*by, "variable_x", "variable_y", "n_cases", "r")
    return apply_per_group(pairs, by, apply_to_matrix, columns)


def apply_per_group(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[[dict, pd.DataFrame], dict | None],
    columns: str,
) -> DataFrame:
    """Apply `func` to each group's key and rows. Meant for aggregated, not person-level, data."""
    schema = _build_keyed_schema(df, by, columns)
    output_cols = schema.fieldNames()

    def apply_to_group(key_values, pdf):
        key = dict(zip(by, key_values))
        result = func(key, pdf)
        return (
            pd.DataFrame()
            if result is None
            else pd.DataFrame({**key, **result})[output_cols]
        )

    if by:
        # The groups are small but expensive, so repartition explicitly to stop AQE coalescing them.
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism, *by)
    return df.groupBy(*by).applyInPandas(apply_to_group, schema)


def _build_keyed_schema(df: DataFrame, by: Sequence[str], columns: str) -> StructType:
    return StructType(
        [*(df.schema[key] for key in by), *StructType.fromDDL(columns)]
    ).toNullable()


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch], by: list[str], variables: list[str]
) -> Iterator[pa.RecordBatch]:
    buffer: dict[tuple, tuple[int, PairMoments]] = {}
    for batch in batches:
        matrix = to_dense_matrix(batch["profile"], variables)
        has_profile = batch["profile"].is_valid().to_numpy(zero_copy_only=False)
        for key, row_indices in _iter_group_indices(batch, by):
            n_cases = int(has_profile[row_indices].sum())
            moments = PairMoments.of(matrix[row_indices])
            if key in buffer:
                n_cases = buffer[key][0] + n_cases
                moments = buffer[key][1].merge(moments)
            buffer[key] = n_cases, moments
            if len(buffer) * len(variables) ** 2 > _MAX_PAIRS_HELD:
                yield from _iter_upper_triangle_batches(buffer, by)
                buffer = {}
    yield from _iter_upper_triangle_batches(buffer, by)


def _iter_group_indices(
    batch: pa.RecordBatch, by: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    row_indices = np.arange(len(batch))
    if not by:
        yield (), row_indices
        return
    key_table = pa.table({**{key: batch[key] for key in by}, "_row": row_indices})
    groups = key_table.group_by(by, use_threads=False).aggregate([("_row", "list")])
    for *key, group_indices in zip(*groups.select([*by, "_row_list"]).columns):
        yield tuple(key), group_indices.values.to_numpy()


def _iter_upper_triangle_batches(
    buffer: dict[tuple, tuple[int, PairMoments]], by: list[str]
) -> Iterator[pa.RecordBatch]:
    for key, (n_cases, moments) in buffer.items():
        i, j = np.triu_indices(len(moments.n))
        yield pa.record_batch(
            {
                **{name: pa.repeat(value, len(i)) for name, value in zip(by, key)},
                "i": i.astype(np.int32),
                "j": j.astype(np.int32),
                "n_cases": np.full(len(i), n_cases),
                "n": moments.n[i, j].astype(np.int64),
                "mean_x": moments.mean[i, j],
                "mean_y": moments.mean[j, i],
                "squares_x": moments.squares[i, j],
                "squares_y": moments.squares[j, i],
                "products": moments.products[i, j],
            }
        )


def merge_partial_moments(
    partial_moments: DataFrame, pair_keys: Sequence[str]
) -> DataFrame:
    """Merge partial moments, centring on the largest partial's means for numerical stability."""
    mean_deltas = {
        f"d{side}": col(f"mean_{side}")
        - max_by(f"mean_{side}", "n").over(Window.partitionBy(*pair_keys))
        for side in "xy"
    }

    def pool_moment(moment_col: str, delta_a: str, delta_b: str):
        within_and_between = f"sum({moment_col} + n * {delta_a} * {delta_b})"
        mean_correction = f"try_divide(sum(n * {delta_a}) * sum(n * {delta_b}), sum(n))"
        return expr(f"{within_and_between} - {mean_correction}").alias(moment_col)

    return (
        partial_moments.withColumns(mean_deltas)
        .groupBy(*pair_keys)
        .agg(
            F.sum("n_cases").alias("n_cases"),
            F.sum("n").alias("n"),
            pool_moment("squares_x", "dx", "dx"),
            pool_moment("squares_y", "dy", "dy"),
            pool_moment("products", "dx", "dy"),
        )
    )
