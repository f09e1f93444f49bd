"""Session score table, updated incrementally as batches of uploads arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from mindgauge.operators import scoring, validation
from mindgauge.operators.bounded import (
    broadcast_materialized_if_small,
    collect_distinct_levels,
)
from mindgauge.plans.sessions.uploads import Uploads
from mindgauge.sources.batch_tables import AppendTable, get_new_rows
from mindgauge.sources.scratch import stash

_SESSION_COLUMNS = ["user_id", "game_id", "game_name", "game_time"]
_SCORE_COLUMNS = ["session_id", "index_name", *_SESSION_COLUMNS, "score"]


class IndexStore:
    """Incremental store whose `read` always returns the scores of all valid sessions ingested.

    Each batch (delivery) scores only new sessions and appends them, partitioned by game. A game's
    partition is overwritten without its withdrawn scores when its major version increases, and is
    compacted once `compact_every` batches have appended to it. Other partitions are not rewritten.
    """

    def __init__(self, spark: SparkSession, base_dir: str, compact_every: int = 16):
        self._scores = AppendTable(spark, f"{base_dir}/scores", by="game_id")
        self._versions = AppendTable(spark, f"{base_dir}/versions")
        self._compact_every = compact_every

    def deliveries(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        return self._scores.batches()

    def refresh(self, sessions: DataFrame, games: DataFrame, batch_id: int) -> None:
        """Ingest a batch of raw sessions. Batch IDs must be increasing.

        The scores are written last, which commits the batch. After an interruption, retry with
        the same sessions and batch ID.
        """
        committed_ids = self.deliveries()
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"delivery {batch_id} comes after delivery {committed_ids[-1]}"
            )
        self._versions.append(self._raise_versions(sessions, committed_ids), batch_id)
        latest_versions = self._latest_versions(batch_id)
        if committed_ids:
            sessions = stash(
                get_new_rows(sessions, self._scores.read(), ["session_id"])
            )

        required_major = when(col("applied_rule") == "version", col("ver_major"))
        valid_sessions = Uploads(sessions, games).valid(latest=latest_versions)
        valid_sessions = valid_sessions.withColumn("needed_major", required_major)
        scores = scoring.score_sessions(
            valid_sessions, keep=[*_SESSION_COLUMNS, "needed_major"]
        )
        scores = scores.withColumn("delivery", lit(batch_id).cast("bigint"))
        upgraded_game_ids = collect_distinct_levels(
            self._versions.read_batch(batch_id).where("has_risen"), "game_id"
        )
        if overwrite_partitions := {
            *upgraded_game_ids,
            *self._scores.scattered(self._compact_every),
        }:
            retained_scores = _flag_current(
                self._scores.read(parts=overwrite_partitions), latest_versions
            ).where("is_current")
            scores = scores.union(retained_scores.select(scores.columns))
        self._scores.append(
            scores.hint("rebalance", "game_id"), batch_id, overwrite_partitions
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot after batch `as_of`."""
        return self._scores.read(as_of).select(_SCORE_COLUMNS)

    def changes(self, since: int) -> DataFrame:
        """Diff the latest snapshot against the one after batch `since`, without joining them.

        Every score in either snapshot gets an `outcome`: 'kept', 'withdrawn' or 'inserted'.
        """
        outcome = when(col("delivery") <= since, "kept").otherwise("inserted")
        current_scores = self._scores.read().select(
            *_SCORE_COLUMNS, outcome.alias("outcome")
        )
        previous_scores = _flag_current(
            self._scores.read(since), self._latest_versions(self.deliveries()[-1])
        )
        return current_scores.union(
            previous_scores.where("NOT is_current").select(
                *_SCORE_COLUMNS, lit("withdrawn")
            )
        )

    def _raise_versions(
        self, sessions: DataFrame, committed_ids: list[int]
    ) -> DataFrame:
        """Compute each game's `latest_major` including `sessions`; `has_risen` flags increases."""
        versions = validation.get_latest_versions(sessions).selectExpr(
            "*", "bigint(NULL) AS before"
        )
        if committed_ids:
            previous_versions = self._versions.read_batch(committed_ids[-1])
            versions = versions.union(
                previous_versions.select("game_id", "latest_major", "latest_major")
            )
        return versions.groupBy("game_id").agg(
            F.max("latest_major").alias("latest_major"),
            (F.max("latest_major") > F.max("before")).alias("has_risen"),
        )

    def _latest_versions(self, batch_id: int) -> DataFrame:
        return broadcast_materialized_if_small(
            self._versions.read_batch(batch_id).drop("has_risen")
        )


def _flag_current(scores: DataFrame, latest_versions: DataFrame) -> DataFrame:
    is_current = expr("needed_major IS NULL OR needed_major = latest_major")
    return scores.join(latest_versions, "game_id", "left").withColumn(
        "is_current", is_current
    )
