"""Streaming jobs that process scored attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    inline,
    lit,
    monotonically_increasing_id,
)

from mindgauge.operators import occasions
from mindgauge.operators.bounded import (
    broadcast_if_small,
    is_skewed_group,
    join_group_stats,
    estimate_num_tasks,
)
from mindgauge.operators.members import UserSet
from mindgauge.operators.occasions import ATTEMPT_COLUMNS, PAIR_KEY
from mindgauge.operators.running_moments import (
    compute_central_moments,
    describe_moments,
    merge_moments,
)
from mindgauge.sources.batch_tables import AppendTable, get_new_rows
from mindgauge.sources.scratch import stash
from mindgauge.streaming.job import UpsertJob

_SERIES_KEY = ["game_id", "index_name"]
_SCORE_KEY = ["attempt_id", "index_name"]
_SERIES_NAME_COLUMNS = [column for column in PAIR_KEY if column != "user_id"]
_ENCODED_PAIR_KEY = ["user_id", "series"]
_ATTEMPT_BYTES = 64


class OccasionPairs(UpsertJob):
    """Maintains each user's test and retest scores, even when attempts arrive out of order.

    Each stored pair includes its one or two source attempts. No other state is needed, because a
    superseded attempt can never be selected again. Each micro-batch pairs its attempts with the
    stored ones using the batch job's logic, then upserts the changed pairs. The table is split
    into `buckets` by user, and a micro-batch reads only the buckets that contain its users.

    Attempts are shuffled once, for both the pairing and the bucketed write. Series names are
    encoded as a numeric ID before the shuffle, as they would otherwise be half of the row size.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, games: DataFrame, buckets: int = 16
    ):
        super().__init__(spark, base_dir, "pairs", PAIR_KEY, buckets)
        self._games = games

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return occasions.merge_forms(stream_df, self._games).select(
            *PAIR_KEY, *ATTEMPT_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        users = stash(
            batch_df.groupBy("user_id").agg(is_skewed_group().alias("is_busy"))
        )
        counts = batch_df.groupBy(_SERIES_NAME_COLUMNS).count()
        series = broadcast_if_small(
            counts.withColumn("series", monotonically_increasing_id())
        )
        n_attempts = series.agg(F.sum("count")).first()[0] or 0
        attempts = batch_df.withColumn("arrived", lit(batch_id).cast("bigint"))
        if self.batches():
            # Stale versions of a pair are safe to read: their attempts are superseded again.
            # False positives from the user filter are also safe: those pairs remain unchanged.
            candidate_pairs = self.table.versions(near=users)
            stored_pairs = UserSet(users.select("user_id")).sift(candidate_pairs)
            attempts = attempts.unionByName(
                stored_pairs.select(*PAIR_KEY, inline("attempts"))
            )
            n_attempts += candidate_pairs.count()

        partition_id, n_partitions = self.table.slices(
            estimate_num_tasks(n_attempts * _ATTEMPT_BYTES)
        )
        encoded_attempts = join_group_stats(
            attempts, series, _SERIES_NAME_COLUMNS, "inner"
        ).select(
            partition_id.alias("slice"), *_ENCODED_PAIR_KEY, *ATTEMPT_COLUMNS, "arrived"
        )
        latest_attempts = occasions.get_latest_attempts(
            encoded_attempts,
            by=["slice"],
            busy_users=broadcast_if_small(users.where("is_busy")),
            pair_key=_ENCODED_PAIR_KEY,
            gather=lambda df: df.repartitionById(n_partitions, "slice"),
        )
        pairs = occasions.pair_attempts(latest_attempts, ["slice"], _ENCODED_PAIR_KEY)
        changed_pairs = pairs.where(array_contains("attempts.arrived", batch_id)).join(
            series, "series"
        )
        updates = changed_pairs.select(*PAIR_KEY, *occasions.OCCASIONS, "attempts")
        self.table.upsert(updates, batch_id, sliced=True)

    def read(self) -> DataFrame:
        return self.table.read().drop("attempts")


class SeriesMoments(UpsertJob):
    """Maintains running descriptive statistics per game and index over deduplicated scores.

    Each micro-batch appends its new scores to the `counted` table, then merges their moments with
    the stored moments. Spark's state store is not used.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir, "moments", _SERIES_KEY)
        self._counted = AppendTable(spark, f"{base_dir}/counted")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_SCORE_KEY, "game_id", "score")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_first_batch = not self.batches()
        new_scores = (
            batch_df.distinct()
            if is_first_batch
            else get_new_rows(batch_df, self._counted.read(), _SCORE_KEY)
        )
        self._counted.append(new_scores, batch_id)
        moments = compute_central_moments(
            self._counted.read_batch(batch_id), _SERIES_KEY, "score"
        )
        if not is_first_batch:
            moments = merge_moments(moments.unionByName(self.table.read()), _SERIES_KEY)
        self.table.upsert(moments, batch_id)

    def read(self) -> DataFrame:
        return describe_moments(self.table.read(), _SERIES_KEY)
