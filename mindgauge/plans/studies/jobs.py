"""Jobs for the single-occasion and test-retest studies.

Every step is a materialized stage, so an interrupted run resumes at the first incomplete stage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from mindgauge.operators import (
    engagement,
    extracts,
    occasions,
    parsing,
    selection,
    validation,
)
from mindgauge.operators.cohorts import Cohort
from mindgauge.operators.scoring import score_sessions
from mindgauge.sources.stages import StageStore, unsorted_writes
from mindgauge.sources.tables import Tables

_SESSION_COLUMNS = [
    "session_id",
    "user_id",
    "course_name",
    "game_id",
    "game_name",
    "game_time",
]
_PAYLOAD_COLUMNS = ["payload_status", "trial_fields", "payload_values"]


def run_single_occasion(
    tables: Tables, cohort: Cohort, battery_projects: Sequence[str], store: StageStore
) -> DataFrame:
    """Run the single-occasion study and return its final stage, `indices_of_interest`."""
    with store.alongside(
        games=lambda: extracts.extract_games(tables, [cohort]),
        users=lambda: extracts.extract_users(tables, [cohort]),
        progress=lambda: extracts.extract_progress(tables, [cohort]),
        finishers=lambda: extracts.extract_finishers(tables, battery_projects),
    ):
        sessions = _materialize_valid_sessions(tables, cohort, store)
        indices = store.stage("indices", lambda: score_sessions(sessions))
    cleaned = store.stage(
        "cleaned_indices",
        lambda: occasions.clean_single_occasion_scores(
            indices, store.read("finishers"), tables["games"]
        ),
    )
    rules = selection.select_single_occasion_rules(tables["index_rules"])
    return store.stage(
        "indices_of_interest",
        lambda: selection.indices_of_interest(cleaned, rules, "session_id"),
    )


def run_retest(tables: Tables, cohort: Cohort, store: StageStore) -> DataFrame:
    """Run the test-retest study and return the paired scores with the guessing check result."""
    with store.alongside(
        games=lambda: extracts.extract_games(tables, [cohort]),
        users=lambda: extracts.extract_users(tables, [cohort]),
        chance_thresholds=lambda: engagement.chance_thresholds(tables["index_rules"]),
    ):
        sessions = _materialize_valid_sessions(tables, cohort, store)
        trial_sets = parsing.split_half(sessions, ["whole", "odd", "even"])
        indices = store.stage(
            "indices", lambda: score_sessions(trial_sets, ["session_id", "trial_set"])
        )
    attempts = indices.withColumnRenamed("session_id", "attempt_id")
    paired = store.stage(
        "paired_indices",
        lambda: occasions.pair_occasions(attempts, tables["games"], ["trial_set"]),
        partition_by=["trial_set"],
    )
    is_whole = col("trial_set") == "whole"
    thresholds = store.read("chance_thresholds")
    store.stage(
        "chance_check",
        lambda: engagement.check_chance(paired.where(is_whole), thresholds),
    )
    return engagement.flag_motivation(paired, thresholds).select(
        *paired.columns, when(is_whole, col("is_motivated")).alias("is_motivated")
    )


def _materialize_valid_sessions(
    tables: Tables, cohort: Cohort, store: StageStore
) -> DataFrame:
    """Materialize the cohort's parsed and valid sessions, and return the valid ones for scoring."""
    games = tables["games"]

    def build_parsed_sessions() -> DataFrame:
        sessions = extracts.extract_sessions(tables, [cohort])
        typed = parsing.type_payloads(validation.join_game_rules(sessions, games))
        return typed.select(
            *_SESSION_COLUMNS,
            "game_version",
            "game_duration",
            *_PAYLOAD_COLUMNS,
            "trials"
        )

    parsed = store.stage("parsed_sessions", build_parsed_sessions, ["game_id"])

    def build_valid_sessions() -> DataFrame:
        sessions = validation.join_latest_version(
            validation.join_game_rules(parsed, games), parsed
        )
        rescored = validation.rescore_trials(validation.validate_sessions(sessions))
        return rescored.select(*_SESSION_COLUMNS, "trials")

    with unsorted_writes(store.spark):
        valid_sessions = store.stage(
            "valid_sessions", build_valid_sessions, ["game_id"]
        )
    return valid_sessions.join(games.select("game_id", "scorer", "setting"), "game_id")
