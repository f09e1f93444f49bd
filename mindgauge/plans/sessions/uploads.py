"""Deduplication, parsing and validation of raw session uploads."""

from collections.abc import Collection
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from mindgauge.operators import parsing, validation
from mindgauge.operators.bounded import (
    filter_by_keys,
    estimate_row_bytes,
    estimate_num_tasks,
)
from mindgauge.operators.layout import GameShards, merge_skewed_groups
from mindgauge.sources.tables import ParquetTables


class Uploads:
    """Raw sessions and the game catalog.

    Each step is a single plan with one shuffle, which deduplicates the sessions. Deduplication
    runs first because shuffling a payload is much cheaper than parsing it, and map-side
    aggregation collapses heavily duplicated sessions. Parsing, validation and scoring then run
    row by row in the same stage.
    """

    def __init__(
        self, sessions: DataFrame, games: DataFrame, only: Column | None = None
    ):
        """`only` is a predicate on the game catalog that filters sessions to the matching games."""
        self.sessions = self._scan = sessions
        self.games = games
        if only is not None:
            self.games = games.where(only)
            self.sessions = filter_by_keys(sessions, self.games, "game_id")

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, only: Column | None = None
    ) -> Self:
        """Load the raw sessions and the game catalog from `data_dir`."""
        tables = ParquetTables(spark, data_dir)
        return cls(tables["game_sessions"], tables["games"], only)

    def distinct(self) -> DataFrame:
        """Return the deduplicated sessions."""
        return deduplicate_sessions(self.sessions, self._scan)

    def parsed(self, fields: Collection[str] = parsing.TRIAL_FIELDS) -> DataFrame:
        """Return the parseable sessions with typed trials, without validation or correction."""
        return parsing.parse_trials(
            validation.join_game_rules(self.distinct(), self.games), fields
        )

    def valid(
        self,
        fields: Collection[str] = parsing.TRIAL_FIELDS,
        latest: DataFrame | None = None,
    ) -> DataFrame:
        """Return the sessions that pass every rule, with typed and corrected trials.

        Sessions with unknown games, excluded dates or outdated versions are filtered out before
        the shuffle. `latest` overrides each game's `latest_major` version, which defaults to the
        highest among these sessions.
        """
        known_game_sessions = validation.join_game_rules(
            self.sessions, self.games
        ).where("is_known_game")
        if latest is None:
            version_filtered = validation.filter_versions(
                self._with_latest_version(known_game_sessions)
            )
        else:
            version_filtered = validation.filter_versions(
                known_game_sessions.join(latest, "game_id", "left")
            )
        deduplicated = deduplicate_sessions(
            version_filtered.select(self.sessions.columns), self._scan
        )
        with_rules = validation.join_game_rules(deduplicated, self.games)
        typed = _cast_payloads(with_rules, [*fields, *validation.RESCORED_FIELDS])
        valid_sessions = validation.filter_devices(validation.filter_payloads(typed))
        return validation.rescore_trials(valid_sessions)

    def verdicts(self) -> DataFrame:
        """Label every session with the first validation rule it fails, or 'valid'."""
        verdict = coalesce(validation.get_rejection_reason(), lit("valid")).alias(
            "verdict"
        )
        sessions = self._ready_to_check(self.distinct(), [])
        return sessions.select("session_id", "user_id", "game_id", "game_time", verdict)

    def routed(self) -> DataFrame:
        """Set each session's `shelf` to 'valid' or 'quarantine' for a write partitioned by game."""
        shards = GameShards(self._scan, alike=["session_id"])
        partially_deduplicated = shards.thin_out(
            self.sessions, merge=lambda df: df.distinct()
        )
        sessions = shards.gather(shards.assign(partially_deduplicated)).distinct()
        prepared = self._ready_to_check(sessions, parsing.TRIAL_FIELDS)
        return validation.route_sessions(prepared, passed="valid")

    def _ready_to_check(
        self, sessions: DataFrame, fields: Collection[str]
    ) -> DataFrame:
        with_rules = validation.join_game_rules(sessions, self.games)
        return _cast_payloads(self._with_latest_version(with_rules), fields)

    def _with_latest_version(self, sessions: DataFrame) -> DataFrame:
        return validation.join_latest_version(sessions, among=self.sessions)


def deduplicate_sessions(sessions: DataFrame, source: DataFrame) -> DataFrame:
    """Remove duplicate rows from `sessions`, which is derived from the table `source`.

    Duplicates match in every column, so a hash aggregate removes them without a sort.
    Payloads compress more than tenfold, and Spark sizes its tasks by compressed bytes. A large
    table is therefore deduplicated after the shuffle, with a task count based on in-memory size.
    A small one, which Spark would run in one or two tasks, is repartitioned across all cores.
    """
    parallelism = source.sparkSession.sparkContext.defaultParallelism
    num_tasks = estimate_num_tasks(
        sessions.agg(F.sum(estimate_row_bytes(sessions))).first()[0]
    )
    if num_tasks > parallelism:
        partially_deduplicated = merge_skewed_groups(
            sessions, source, ["session_id"], lambda df: df.distinct()
        )
        return partially_deduplicated.repartition(num_tasks, "session_id").distinct()
    deduplicated = sessions.distinct()
    return (
        deduplicated.repartition(parallelism)
        if 2 * source.rdd.getNumPartitions() <= parallelism
        else deduplicated
    )


def _cast_payloads(sessions: DataFrame, fields: Collection[str]) -> DataFrame:
    return parsing.type_payloads(
        sessions, dict.fromkeys([*fields, *validation.CHECKED_FIELDS])
    )
