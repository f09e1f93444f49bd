"""Filter a large table by a set of users that may itself be large."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from mindgauge.operators.bounded import (
    find_skewed_groups,
    estimate_row_bytes,
    materialize_and_check_size,
    estimate_num_tasks,
)
from mindgauge.operators.layout import merge_skewed_groups

# Spark's bitmaps have this many bits, so the Bloom filter below is at most 16 MB.
_BITMAP_BITS = 32_768
_BITMAPS = 4_096


class UserSet:
    """A materialized set of users. Membership checks use all of its columns as the join key."""

    def __init__(self, users: DataFrame):
        self._users, self.is_small = materialize_and_check_size(users)
        self._key = users.columns

    def sift(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to members' rows without a shuffle, ahead of any expensive step.

        The result is exact if the set `is_small`. Otherwise this uses a fixed-size Bloom filter,
        whose false positives are removed by `confirm`.
        """
        if self.is_small:
            return df.join(broadcast(self._users), self._key, "left_semi").select(
                df.columns
            )
        bit_index = pmod(xxhash64(*self._key), lit(_BITMAPS * _BITMAP_BITS))
        position_cols = {
            "_bitmap": floor(bit_index / _BITMAP_BITS),
            "_bit": bit_index % _BITMAP_BITS,
        }
        bitmap_agg = bitmap_construct_agg("_bit").alias("_bits")
        bloom_filter = (
            self._users.withColumns(position_cols).groupBy("_bitmap").agg(bitmap_agg)
        )
        key_casts = {
            field.name: col(field.name).cast(field.dataType)
            for field in self._users.schema
        }
        with_bitmap = (
            df.withColumns(key_casts)
            .withColumns(position_cols)
            .join(broadcast(bloom_filter), "_bitmap")
        )
        byte_expr = "int(conv(hex(substr(_bits, _bit DIV 8 + 1, 1)), 16, 10))"
        return with_bitmap.where(f"getbit({byte_expr}, _bit % 8) = 1").select(
            df.columns
        )

    def confirm(self, prefiltered: DataFrame, source: DataFrame) -> DataFrame:
        """Remove Bloom filter false positives from the output of `sift`.

        The join is salted to handle skew: a user with many rows in `source`, the table that the
        rows come from, is spread across as many tasks as needed.
        """
        if self.is_small:
            return prefiltered
        skewed_users = find_skewed_groups(source, ["user_id"])
        num_salts = coalesce("tasks", lit(1))
        salt = pmod(F.hash(*prefiltered.columns), num_salts)
        all_salts = sequence(lit(0), num_salts - 1)
        salted_df = prefiltered.join(skewed_users, "user_id", "left").withColumn(
            "_salt", salt
        )
        salted_users = self._users.join(skewed_users, "user_id", "left").withColumn(
            "_salt", explode(all_salts)
        )
        return salted_df.join(salted_users, [*self._key, "_salt"], "left_semi").select(
            prefiltered.columns
        )


def filter_by_users(
    df: DataFrame, users: DataFrame, source: DataFrame, distinct: bool = False
) -> DataFrame:
    """Filter `df`, which is derived from the table `source`, to the rows that match `users`.

    If `distinct` is set, rows are deduplicated after prefiltering and before any large join.
    """
    user_set = UserSet(users)
    prefiltered = user_set.sift(df)
    return user_set.confirm(
        _deduplicate(prefiltered, source) if distinct else prefiltered, source
    )


def _deduplicate(df: DataFrame, source: DataFrame) -> DataFrame:
    """Return the distinct rows of `df`, which is derived from the table `source`.

    A score takes only a few bytes on disk, so map-side deduplication would hold millions of rows
    per task. Large tables are therefore deduplicated after the shuffle, with the partition count
    based on their in-memory size.
    """
    num_partitions = estimate_num_tasks(
        df.agg(F.sum(estimate_row_bytes(df))).first()[0]
    )
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.distinct()
    preaggregated = merge_skewed_groups(
        df, source, ["user_id"], lambda skewed_df: skewed_df.distinct()
    )
    return preaggregated.repartition(num_partitions, *df.columns).distinct()
