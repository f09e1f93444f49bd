"""Streaming jobs that process raw session uploads."""

from pyspark.sql import DataFrame, SparkSession

from mindgauge.operators import parsing, validation
from mindgauge.plans.scores.index_store import IndexStore
from mindgauge.sources.batch_tables import AppendTable, get_new_rows
from mindgauge.streaming.job import StreamJob


class SessionScreen(StreamJob):
    """Routes deduplicated sessions to the 'accepted' or 'quarantine' partition of `sessions`.

    A game's latest version is unknown while uploads are still arriving, so the version check is
    skipped and `ver_major` is passed downstream instead.
    """

    def __init__(self, spark: SparkSession, base_dir: str, games: DataFrame):
        super().__init__(spark, base_dir)
        self._games = games
        self._table = AppendTable(spark, f"{base_dir}/sessions", by="shelf")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = (
            get_new_rows(batch_df, self.read(), ["session_id"])
            if self.batches()
            else batch_df.distinct()
        )
        parsed_sessions = parsing.type_payloads(
            validation.join_game_rules(new_sessions, self._games)
        )
        routed_sessions = validation.route_sessions(
            parsed_sessions, passed="accepted", check_version=False
        )
        self._table.append(routed_sessions, batch_id)

    def batches(self) -> list[int]:
        return self._table.batches()

    def read(self) -> DataFrame:
        return self._table.read().drop("batch")

    def accepted(self) -> DataFrame:
        """Return the accepted sessions with their typed and corrected trials."""
        return (
            self.read()
            .where("shelf = 'accepted'")
            .drop("shelf", "verdict", "game_data")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected sessions with their rejection reason and raw payload."""
        return self.read().where("shelf = 'quarantine'").drop("shelf", "trials")


class SessionScores(StreamJob):
    """Scores sessions incrementally. A game's new major version invalidates its older scores."""

    def __init__(self, spark: SparkSession, base_dir: str, games: DataFrame):
        super().__init__(spark, base_dir)
        self._games = games
        self._indices = IndexStore(spark, f"{base_dir}/indices")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._indices.refresh(batch_df, self._games, batch_id)

    def batches(self) -> list[int]:
        return self._indices.deliveries()

    def read(self) -> DataFrame:
        return self._indices.read()
