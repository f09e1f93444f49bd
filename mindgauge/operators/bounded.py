"""Size checks for data that is broadcast, collected or processed by a single task.

Statistics for large groups are computed with `groupBy`, which uses map-side aggregation, and then
joined back. This keeps a skewed series (say, a third of all rows) distributed across the cluster,
whereas a window function would send it to one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from mindgauge.sources.scratch import stash

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_GROUP_ROWS = 100_000
MAX_LEVELS = 1_000_000
# Size limit for the rows one task merges or sorts. Parsed payloads are several times larger.
MAX_TASK_BYTES = 32 * 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it is within the row and byte limits.

    Larger tables fall back to an adaptive shuffle join. Either way `df` is computed once.
    """
    materialized_df, can_broadcast = materialize_and_check_size(df)
    return broadcast(materialized_df) if can_broadcast else materialized_df


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize `df` and use metrics observed during the write to check the broadcast limits."""
    observation = Observation()
    materialized_df = stash(df.observe(observation, *_size_metrics(df)))
    return materialized_df, _within_broadcast_limits(**observation.get)


def broadcast_materialized_if_small(materialized_df: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but measure an already materialized table without rewriting it."""
    metrics = materialized_df.agg(*_size_metrics(materialized_df)).first()
    return (
        broadcast(materialized_df)
        if _within_broadcast_limits(*metrics)
        else materialized_df
    )


def find_skewed_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the groups with too many rows for one task, and the number of `tasks` each needs."""
    n_tasks = ceil(count("*") / MAX_GROUP_ROWS).alias("tasks")
    return broadcast_if_small(df.groupBy(*by).agg(n_tasks).where("tasks > 1"))


def is_skewed_group() -> Column:
    """Return an aggregate expression that is true if the group has too many rows for one task."""
    return count("*") > MAX_GROUP_ROWS


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of `df`, in bytes."""
    return lit(
        sum(
            _size(df[position], field.dataType)
            for position, field in enumerate(df.schema)
        )
    )


def estimate_num_tasks(size: int | None) -> int:
    """Estimate the number of tasks needed to hold `size` bytes of rows in memory."""
    return math.ceil((size or 1) / MAX_TASK_BYTES)


def join_group_stats(
    df: DataFrame, stats: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `stats` (one row per group) to `df`, using null-safe equality on the grouping keys."""
    if not by:
        raise ValueError("at least one grouping column is needed")
    aliases = {key: f"_group_{position}" for position, key in enumerate(by)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(stats.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_listed: int = 200
) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`. Small key sets use `isin` for predicate pushdown."""
    keys = [row[0] for row in keys_df.select(key).limit(max_listed + 1).collect()]
    if len(keys) > max_listed:
        return df.join(keys_df, key, "left_semi")
    return df.where(col(key).isin(keys))


def collect_distinct_levels(
    df: DataFrame, column: str, max_levels: int = MAX_LEVELS
) -> list:
    """Collect the sorted non-null levels of a categorical column, such as variable or map names.

    Raises ValueError if the cardinality exceeds `max_levels`, as the column is then not categorical.
    """
    rows = df.select(column).dropna().distinct().limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} different values")
    return sorted(row[0] for row in rows)


def _within_broadcast_limits(rows: int, size: int | None) -> bool:
    return rows <= MAX_BROADCAST_ROWS and (size or 0) <= MAX_BROADCAST_BYTES


def _size_metrics(df: DataFrame) -> tuple[Column, Column]:
    return count("*").alias("rows"), F.sum(estimate_row_bytes(df)).alias("size")


def _size(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes, since compressed file size is a poor proxy."""
    if isinstance(kind, StructType):
        return sum(_size(value[field.name], field.dataType) for field in kind)
    if isinstance(kind, ArrayType) and isinstance(
        item_size := _size(value[0], kind.elementType), int
    ):
        return 8 + item_size * coalesce(array_size(value), lit(0)).cast("bigint")
    if isinstance(kind, (ArrayType, BinaryType, MapType, StringType)):
        return 8 + coalesce(octet_length(value.cast("string")), lit(0)).cast("bigint")
    return 8
