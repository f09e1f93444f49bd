"""Queries that parse, audit and validate raw uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from mindgauge.operators import engagement, parsing, validation
from mindgauge.plans.sessions.uploads import Uploads, deduplicate_sessions
from mindgauge.sources.stages import StageStore
from mindgauge.sources.tables import ParquetTables


def parse_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the payload of every parseable session into ordered, typed trial rows."""
    parsed = Uploads.read(spark, data_dir).parsed()
    trials = parsing.explode_trials(parsed, ["session_id", "user_id", "game_id"])
    return trials.select(
        "session_id", "trial_no", "user_id", "game_id", *parsing.TRIAL_FIELDS
    )


def payload_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each session's payload status, number of trials and trial fields.

    The stored table `sessions` is partitioned by status: parseable sessions hold an ordered array
    of trials, and the others are quarantined with their raw payload.
    """
    sessions = ParquetTables(spark, data_dir)["game_sessions"]
    audited = parsing.parse_payloads(
        deduplicate_sessions(sessions, sessions)
    ).withColumns(
        {
            "n_trials": array_size("raw_trials"),
            "game_data": when(col("payload_status") != "ok", col("game_data")),
        }
    )
    store = StageStore(spark, out_dir, job="payload_audit", data=data_dir)
    return store.stage("sessions", lambda: audited, ["payload_status"]).select(
        "session_id", "game_id", "payload_status", "n_trials", "trial_fields"
    )


def version_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each session passes its game's date or major version rule."""
    uploads = Uploads.read(spark, data_dir)
    known_game_sessions = validation.join_game_rules(
        uploads.sessions, uploads.games
    ).where("is_known_game")
    is_valid = validation.passes_date_rule() & validation.passes_version_rule()
    return (
        validation.join_latest_version(known_game_sessions, among=uploads.sessions)
        .select(
            "session_id", "game_id", "ver_major", "applied_rule", is_valid.alias("kept")
        )
        .distinct()
    )


def device_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sessions that used a mouse, and reject them if the game requires a keyboard."""
    flagged = validation.flag_mouse_use(_parse_known_game_sessions(spark, data_dir))
    is_valid = validation.passes_device_rule().alias("kept")
    return flagged.select("session_id", "game_id", "used_mouse", is_valid)


def payload_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject sessions from early builds, identified by data missing from their trials."""
    is_valid = validation.passes_payload_rule().alias("kept")
    sessions = _parse_known_game_sessions(spark, data_dir)
    return sessions.select("session_id", "game_id", "payload_rule", is_valid)


def rescore_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded and corrected accuracy of trials from old builds with a scoring bug."""
    uploads = Uploads.read(spark, data_dir, only=col("rescore_before").isNotNull())
    affected_sessions = uploads.parsed(validation.RESCORED_FIELDS).where(
        validation.needs_rescoring()
    )
    trials = parsing.explode_trials(affected_sessions, ["session_id", "game_id"])
    corrected_accuracy = validation.answer_is_complete(col("resp"), col("cresp"))
    return trials.select(
        "session_id",
        "trial_no",
        "game_id",
        col("acc").alias("acc_recorded"),
        corrected_accuracy.alias("acc"),
    )


def validate_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every session and route it to the valid or the quarantine partition.

    Both are written in a single pass, partitioned by game: `sessions/shelf=valid` with corrected
    trials, and `sessions/shelf=quarantine` with the raw payloads.
    """
    store = StageStore(spark, out_dir, job="validate_sessions", data=data_dir)
    routed = store.stage(
        "sessions", Uploads.read(spark, data_dir).routed, ["shelf", "game_id"]
    )
    return routed.select("session_id", "user_id", "game_id", "game_time", "verdict")


def validation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and users dropped by each validation rule, per game."""
    uploads = Uploads.read(spark, data_dir)
    funnel = validation.build_validation_funnel(uploads.verdicts()).join(
        uploads.games, "game_id", "left"
    )
    return funnel.select(
        "game_id",
        "verdict",
        "game_name",
        "n_sessions",
        "n_users",
        "n_users_lost",
        "share",
    )


def fast_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who answer a self-paced test too fast to have read its items."""
    self_paced = Uploads.read(spark, data_dir, only=engagement.is_self_paced())
    return engagement.fast_responders(self_paced.parsed(["rt"]))


def _parse_known_game_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Uploads.read(spark, data_dir)
        .parsed(validation.CHECKED_FIELDS)
        .where("is_known_game")
    )
