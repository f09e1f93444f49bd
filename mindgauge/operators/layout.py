"""Repartition raw sessions in a single shuffle for writing to a table partitioned by game."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, pmod, xxhash64

from mindgauge.operators.bounded import (
    broadcast_if_small,
    is_skewed_group,
    join_group_stats,
    find_skewed_groups,
    estimate_row_bytes,
    estimate_num_tasks,
)

SHARD_KEYS = ["game_id", "shard"]

MergeFunction = Callable[[DataFrame], DataFrame]


class GameShards:
    """Partitions the sessions in `source` into balanced shards of bounded size.

    Each game gets a contiguous byte range matching its sessions' in-memory size, and the combined
    range is split evenly. A large game therefore spans many shards, while small games share one.

    Rows of a game with equal values in the `alike` columns are assigned to the same shard. After
    `gather`, merging such rows by a grouping that includes `SHARD_KEYS` therefore needs no further
    shuffle, and neither does a write partitioned by game.
    """

    def __init__(self, source: DataFrame, alike: Sequence[str]):
        self._scan = source
        self._alike = alike
        game_stats = source.groupBy("game_id").agg(
            F.sum(estimate_row_bytes(source)).alias("_length"),
            is_skewed_group().alias("_is_large"),
        )
        start_offset = F.sum("_length").over(Window.orderBy("game_id")) - col("_length")
        self._games = broadcast_if_small(game_stats.withColumn("_start", start_offset))
        total_bytes, self._has_large_game = self._games.agg(
            F.sum("_length"), F.max("_is_large")
        ).first()
        self._count = max(
            estimate_num_tasks(total_bytes),
            source.sparkSession.sparkContext.defaultParallelism,
        )
        self._width = (total_bytes or 0) // self._count + 1

    def assign(self, sessions: DataFrame) -> DataFrame:
        """Add each session's `shard`."""
        offset = col("_start") + pmod(xxhash64(*self._alike), col("_length"))
        shard = floor(offset / self._width).cast("int")
        with_game_stats = join_group_stats(sessions, self._games, ["game_id"])
        return with_game_stats.select(*sessions.columns, shard.alias("shard"))

    def thin_out(self, sessions: DataFrame, merge: MergeFunction) -> DataFrame:
        """Pre-aggregate groups that are too large for one task by applying `merge` map-side."""
        if not self._has_large_game:
            return sessions
        return merge_skewed_groups(sessions, self._scan, self._alike, merge)

    def gather(self, sharded_df: DataFrame) -> DataFrame:
        """Repartition into one partition per shard."""
        return sharded_df.repartitionById(self._count, "shard")


def merge_skewed_groups(
    sessions: DataFrame, source: DataFrame, alike: Sequence[str], merge: MergeFunction
) -> DataFrame:
    """Apply `merge` to `sessions` whose `alike` key has too many rows in `source` for one task."""
    key_hash = xxhash64(*alike)
    skewed_keys = find_skewed_groups(source.select(key_hash.alias("flood")), ["flood"])
    if skewed_keys.isEmpty():
        return sessions
    join_condition = key_hash == col("flood")
    merged = merge(sessions.join(skewed_keys, join_condition, "left_semi"))
    return sessions.join(skewed_keys, join_condition, "left_anti").unionByName(merged)
