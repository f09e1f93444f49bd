"""Session validation rules.

The rules are columns of the game catalog, which `join_game_rules` adds to every session:

- `date_rule` with `rule_from` and `rule_to`: 'exempt', a 'blackout' period or a 'cutover' date.
  Games without one accept only their highest major version instead.
- `needs_keyboard`, and `right_is_key` for games that log the right-arrow key as mouse input.
- `payload_rule` with `payload_field` and `payload_value`, which detect early builds from trial
  data: in at least one trial, the field is 'present', contains a 'digit' or 'equals' the value.
- `rescore_before`, the date before which accuracy was recorded incorrectly.

Only the version rule aggregates across sessions. All others work unchanged on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from mindgauge.functions.formulas import let
from mindgauge.operators.bounded import broadcast_if_small

# Trial fields required for validation and for rescoring accuracy, respectively.
CHECKED_FIELDS = ("device", "resp")
RESCORED_FIELDS = ("acc", "resp", "cresp")

_DATE_RULES = ("exempt", "blackout", "cutover")
_MAJOR_VERSION_PATTERN = r"(?<![0-9])([0-9]++)\.[0-9]++\.[0-9]"


def join_game_rules(sessions: DataFrame, games: DataFrame) -> DataFrame:
    """Add the catalog's columns, `is_known_game`, `applied_rule` and `ver_major` to sessions."""
    common_cols = [column for column in games.columns if column in sessions.columns]
    rules = games.drop(*set(common_cols) - {"game_id"}).withColumn(
        "applied_rule", _applied_rule()
    )
    return sessions.join(rules, "game_id", "left").withColumns(
        {
            "is_known_game": col("applied_rule").isNotNull(),
            "ver_major": extract_major_version(),
        }
    )


def extract_major_version() -> Column:
    """Extract the major version from the first `x.y.z` in `game_version`; null if there is none."""
    digits = regexp_extract("game_version", _MAJOR_VERSION_PATTERN, 1)
    return nullif(digits, lit("")).try_cast("bigint")


def get_latest_versions(sessions: DataFrame) -> DataFrame:
    """Return each game's `latest_major` version. Reads two narrow columns, never the payload."""
    versions = sessions.select("game_id", "game_version")
    return versions.groupBy("game_id").agg(
        F.max(extract_major_version()).alias("latest_major")
    )


def join_latest_version(sessions: DataFrame, among: DataFrame) -> DataFrame:
    """Add `latest_major`, the highest major version of the session's game in `among`."""
    return sessions.join(
        broadcast_if_small(get_latest_versions(among)), "game_id", "left"
    )


def passes_date_rule() -> Column:
    """Check that the session is outside its game's blackout or after its cutover, if any.

    Dates are interpreted as midnight, and a session exactly on a boundary fails.
    """
    game_time = col("game_time")
    start = col("rule_from").cast("timestamp_ntz")
    end = col("rule_to").cast("timestamp_ntz")
    return _is_true(
        when(col("applied_rule") == "blackout", (game_time < start) | (game_time > end))
        .when(col("applied_rule") == "cutover", game_time > start)
        .otherwise(True)
    )


def passes_version_rule() -> Column:
    """Return false for an outdated or unparseable version, unless the game has a date rule."""
    return _is_true(expr("applied_rule <> 'version' OR ver_major = latest_major"))


def used_mouse() -> Column:
    """Check whether any trial was answered with a mouse.

    Builds that recorded no device at all were played with a mouse. If only some trials are
    missing the device, the result is null (unknown).
    """
    corrected_devices = """transform(trials, t ->
        CASE WHEN t.resp = 'right' THEN 'keyboard' WHEN t.resp IS NOT NULL THEN t.device END)"""
    any_mouse = let(
        {
            "devices": f"array_distinct(if(right_is_key, {corrected_devices}, trials.device))"
        },
        """CASE WHEN forall(devices, d -> d IS NOT NULL)
           THEN exists(devices, d -> array_contains(split(d, '-'), 'mouse')) END""",
    )
    return when(~array_contains("trial_fields", "device"), True).otherwise(
        expr(any_mouse)
    )


def passes_device_rule() -> Column:
    """Return false if the game requires a keyboard and mouse use cannot be ruled out."""
    return _is_true(~col("needs_keyboard") | ~used_mouse())


def passes_payload_rule() -> Column:
    """Check that at least one trial satisfies the game's payload rule, if it has one."""
    return _is_true(expr("""CASE payload_rule
            WHEN 'present' THEN array_contains(trial_fields, lower(payload_field))
            WHEN 'digit' THEN exists(payload_values, text -> text RLIKE '[0-9]')
            WHEN 'equals' THEN array_contains(payload_values, payload_value)
            ELSE true END"""))


def filter_date_rules(sessions: DataFrame) -> DataFrame:
    """Drop sessions played during a blackout or before a cutover."""
    return sessions.where(passes_date_rule())


def filter_versions(sessions: DataFrame) -> DataFrame:
    """Apply each game's date rule or, if it has none, keep only its `latest_major` version."""
    return filter_date_rules(sessions).where(passes_version_rule())


def flag_mouse_use(sessions: DataFrame) -> DataFrame:
    """Add `used_mouse` to sessions whose payload has been parsed."""
    return sessions.withColumn("used_mouse", used_mouse())


def filter_devices(sessions: DataFrame) -> DataFrame:
    """Drop sessions of keyboard-only games that may have been played with a mouse."""
    return sessions.where(passes_device_rule())


def filter_payloads(sessions: DataFrame) -> DataFrame:
    """Drop sessions whose payload is unparseable or comes from an early build."""
    return sessions.where("payload_status = 'ok'").where(passes_payload_rule())


def validate_sessions(sessions: DataFrame) -> DataFrame:
    """Keep the sessions that pass every rule.

    Spark pushes the game, date and version filters down below the parsing step, so the payloads
    that they reject are never parsed.
    """
    return filter_devices(
        filter_payloads(filter_versions(sessions.where("is_known_game")))
    )


def get_rejection_reason(check_version: bool = True) -> Column:
    """Return the name of the first rule that a session fails, or null if it passes all of them."""
    rules = {
        "unknown_game": col("is_known_game"),
        "unreadable": col("payload_status") == "ok",
        "date": passes_date_rule(),
        "version": passes_version_rule() if check_version else lit(True),
        "device": passes_device_rule(),
        "payload": passes_payload_rule(),
    }
    return coalesce(*[when(~passes, name) for name, passes in rules.items()])


def needs_rescoring() -> Column:
    """Check whether the session was played before its game's `rescore_before` date."""
    return _is_true(col("game_time") < col("rescore_before").cast("timestamp_ntz"))


def answer_is_complete(resp: Column, cresp: Column) -> Column:
    """Return 1 if `resp` contains every comma-separated token of `cresp`, in any order; else 0."""
    missing_tokens = array_except(split(cresp, ","), split(resp, ","))
    return _is_true(size(missing_tokens) == 0).cast("int")


def rescore_trials(sessions: DataFrame) -> DataFrame:
    """Recompute `acc` in the parsed trials of sessions from builds that recorded it incorrectly."""
    rescored_trials = transform(
        "trials",
        lambda t: t.withField("acc", answer_is_complete(t["resp"], t["cresp"])),
    )
    return sessions.withColumn(
        "trials", when(needs_rescoring(), rescored_trials).otherwise(col("trials"))
    )


def route_sessions(
    sessions: DataFrame, passed: str, check_version: bool = True
) -> DataFrame:
    """Add each session's validation result (`verdict`) and output destination (`shelf`).

    Valid sessions get the `passed` label in both columns and keep their parsed, rescored `trials`.
    Rejected sessions get the failed rule's name and go to 'quarantine' with their raw `game_data`.
    """
    checked_sessions = sessions.withColumn(
        "verdict", coalesce(get_rejection_reason(check_version), lit(passed))
    )
    has_passed = col("verdict") == passed
    return rescore_trials(checked_sessions).select(
        "session_id",
        "user_id",
        "game_id",
        "game_time",
        "ver_major",
        "verdict",
        when(has_passed, passed).otherwise("quarantine").alias("shelf"),
        when(has_passed, col("trials")).alias("trials"),
        when(~has_passed, col("game_data")).alias("game_data"),
    )


def build_validation_funnel(validation_results: DataFrame) -> DataFrame:
    """Count sessions and users per game and `verdict`, given one row per session.

    `n_users_lost` counts the users who have no 'valid' session for the game.
    """
    # Pre-aggregate so collect_list holds at most one entry per verdict, even for very active users.
    counts_per_user = (
        validation_results.groupBy("game_id", "user_id", "verdict")
        .agg(count("*").alias("n"))
        .groupBy("game_id", "user_id")
        .agg(
            collect_list(struct("verdict", "n")).alias("counts"),
            bool_and(col("verdict") != "valid").alias("is_lost"),
        )
    )
    return (
        counts_per_user.select("game_id", "is_lost", inline("counts"))
        .groupBy("game_id", "verdict")
        .agg(
            F.sum("n").alias("n_sessions"),
            count("*").alias("n_users"),
            count_if("is_lost").alias("n_users_lost"),
        )
        .withColumn(
            "share", expr("n_sessions / sum(n_sessions) OVER (PARTITION BY game_id)")
        )
    )


def _applied_rule() -> Column:
    return when(col("date_rule").isin(*_DATE_RULES), col("date_rule")).otherwise(
        "version"
    )


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
