"""Ranking and sorting operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from mindgauge.functions.formulas import string_array
from mindgauge.operators.bounded import broadcast_if_small, join_group_stats
from mindgauge.sources.scratch import stash


def add_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    row_number_col: str,
    size_col: str,
) -> DataFrame:
    """Add the 1-based row number in each group as `row_number_col`, and its size as `size_col`.

    Unlike `row_number` over a window, this range-partitions a large group so that several tasks
    sort it. Each partition is numbered independently, then offset by the preceding row count.
    """
    partitioned = stash(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*by)
    rows_before = F.sum("_rows").over(window.orderBy("_range")) - col("_rows")
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first"))
        .select(
            *by,
            "_range",
            (rows_before + 1 - col("_first")).alias("_shift"),
            F.sum("_rows").over(window).alias(size_col),
        )
    )
    return (
        join_group_stats(partitioned, broadcast_if_small(offsets), [*by, "_range"])
        .withColumn(row_number_col, col("_id") + col("_shift"))
        .drop("_range", "_id", "_shift")
    )


def add_fractional_rank(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str = "percrank"
) -> DataFrame:
    """Add the ascending rank of `value_col` divided by the number of values in its group.

    Ties share their mean rank. Null values are not counted and get no rank.
    """
    values = df.select(*by, value_col).dropna(subset=value_col)
    ranks = (
        add_row_numbers(values, by, [value_col], "_position", "_size")
        .groupBy(*by, value_col)
        .agg(
            expr("(min(_position) + max(_position)) / 2 / max(_size)").alias(output_col)
        )
    )
    return join_group_stats(df, broadcast_if_small(ranks), [*by, value_col])


def rank_variables(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    output_col: str,
    variable_col: str = "variable",
) -> DataFrame:
    """Rank each group's variables by descending `value`, then by name; nulls get no rank."""
    window = Window.partitionBy(*by).orderBy(value.desc_nulls_last(), variable_col)
    return df.withColumn(output_col, when(value.isNotNull(), row_number().over(window)))


def order_by_levels(
    df: DataFrame, column: str, levels: Sequence[str], then_by: Sequence[str] = ()
) -> DataFrame:
    """Sort by the position of `column` in `levels`, which is added as `<column>_rank`.

    Unlisted and null values sort last. `then_by` should have high cardinality, so that the sort
    can distribute a frequent level across tasks.
    """
    position = array_position(string_array(levels), col(column))
    rank = when(position > 0, position).otherwise(len(levels) + 1).cast("int")
    return df.withColumn(f"{column}_rank", rank).orderBy(f"{column}_rank", *then_by)
