"""Extract data for one or more cohorts from the platform's normalised tables.

Cohort filters are applied to the dimension tables to allow predicate pushdown. Rows of non-cohort
users are dropped before any shuffle, and large joins to the users are salted to handle skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnull

from mindgauge.operators.cohorts import Cohort, completed_users, filter_cohort
from mindgauge.operators.layout import SHARD_KEYS, GameShards
from mindgauge.operators.members import UserSet, filter_by_users
from mindgauge.sources.tables import Tables

_PLAY_COLUMNS = ["study", "user_id", "course_name", "game_id", "game_name"]
_SESSION_COLUMNS = [
    *_PLAY_COLUMNS,
    "game_version",
    "game_time",
    "game_duration",
    "game_data",
]
_SCORE_COLUMNS = [
    *_PLAY_COLUMNS,
    "ability_id",
    "game_time",
    "game_score_raw",
    "game_score_std",
]


def extract_sessions(tables: Tables, cohorts: Sequence[Cohort]) -> DataFrame:
    """Return the cohorts' deduplicated sessions, keeping the smallest `session_id` of each.

    Payloads are shuffled only once, and the result is already partitioned for writing by game.
    """
    raw_sessions = tables["game_sessions"]
    user_set = UserSet(_get_cohort_users(tables, cohorts))
    shards = GameShards(raw_sessions, alike=["user_id", "game_time", "game_duration"])
    prefiltered = user_set.sift(_with_course_and_game(raw_sessions, tables, cohorts))
    sessions = shards.assign(prefiltered.select("session_id", *_SESSION_COLUMNS))
    preaggregated = shards.thin_out(sessions, _deduplicate_sessions)
    if user_set.is_small:
        partitioned = shards.gather(preaggregated)
    else:
        # Check membership on the key columns only, then union the matches in as marker rows
        # (null `session_id`) so they are shuffled to the same shards as the sessions.
        membership_keys = [*SHARD_KEYS, "study", "user_id"]
        markers = user_set.confirm(
            sessions.select(membership_keys).distinct(), raw_sessions
        )
        with_markers = preaggregated.unionByName(markers, allowMissingColumns=True)
        is_member = bool_or(isnull("session_id")).over(
            Window.partitionBy(membership_keys)
        )
        partitioned = shards.gather(with_markers).withColumn("has_ticket", is_member)
        partitioned = partitioned.where("has_ticket AND session_id IS NOT NULL")
    return _deduplicate_sessions(partitioned).select("session_id", *_SESSION_COLUMNS)


def extract_scores(tables: Tables, cohorts: Sequence[Cohort]) -> DataFrame:
    """Return the platform's deduplicated raw and standardised scores per play and ability."""
    platform_scores = tables["platform_scores"]
    scores = _with_course_and_game(platform_scores, tables, cohorts).select(
        _SCORE_COLUMNS
    )
    return filter_by_users(
        scores,
        _get_cohort_users(tables, cohorts),
        source=platform_scores,
        distinct=True,
    )


def extract_users(tables: Tables, cohorts: Sequence[Cohort]) -> DataFrame:
    """Return demographics for cohort users enrolled in a course with at least one game."""
    courses = _get_course_games(tables, cohorts).select("study", "course_id").distinct()
    enrolled_users = (
        tables["enrolments"]
        .join(courses, "course_id")
        .select("user_id", "study")
        .distinct()
    )
    return _get_cohort_table(tables, "participants", cohorts).join(
        enrolled_users, ["user_id", "study"], "left_semi"
    )


def extract_games(tables: Tables, cohorts: Sequence[Cohort]) -> DataFrame:
    """Return the games in the courses that each cohort's users are enrolled in, played or not."""
    courses = _get_cohort_courses(tables, cohorts)
    enrolments = (
        tables["enrolments"].select("user_id", "course_id").join(courses, "course_id")
    )
    cohort_enrolments = enrolments.distinct().join(
        _get_cohort_users(tables, cohorts), ["study", "user_id"]
    )
    return (
        _get_course_games(tables, cohorts)
        .join(
            cohort_enrolments.drop("user_id").distinct(),
            ["study", "course_id"],
            "left_semi",
        )
        .select("study", "game_id", "game_name", "game_name_abbr", "scorer")
        .distinct()
    )


def extract_progress(
    tables: Tables, cohorts: Sequence[Cohort] | None = None
) -> DataFrame:
    """Return progress per enrolment for the cohorts, or for all users if `cohorts` is None."""
    columns = ["enrolment_id", "user_id", "project_name", "project_progress"]
    enrolments = tables["enrolments"].withColumnRenamed("progress", "project_progress")
    if cohorts is None:
        return enrolments.join(tables["projects"], "project_id").select(columns)
    project_enrolments = enrolments.join(
        _get_cohort_table(tables, "projects", cohorts), "project_id"
    )
    cohort_enrolments = filter_by_users(
        project_enrolments.select("study", *columns),
        _get_cohort_users(tables, cohorts),
        enrolments,
    )
    return cohort_enrolments.select("study", *columns)


def extract_finishers(tables: Tables, projects: Sequence[str]) -> DataFrame:
    """Return the users who completed all the given projects, regardless of cohort."""
    return completed_users(extract_progress(tables), projects)


def extract_abilities(tables: Tables) -> DataFrame:
    """Return the ability taxonomy as recorded in the platform's scores."""
    taxonomy_cols = ["ability_id", "ab_type", "ab_name_first", "ab_name_second"]
    return tables["platform_scores"].select(taxonomy_cols).distinct()


def _deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("shard", *_SESSION_COLUMNS).agg(
        F.min("session_id").alias("session_id")
    )


def _get_cohort_table(
    tables: Tables, table_name: str, cohorts: Sequence[Cohort]
) -> DataFrame:
    return filter_cohort(tables[table_name], table_name, cohorts)


def _get_cohort_users(tables: Tables, cohorts: Sequence[Cohort]) -> DataFrame:
    return _get_cohort_table(tables, "participants", cohorts).select("study", "user_id")


def _with_course_and_game(
    plays: DataFrame, tables: Tables, cohorts: Sequence[Cohort]
) -> DataFrame:
    projects = _get_cohort_table(tables, "projects", cohorts).select(
        "study", "project_id", "course_name"
    )
    games = _get_cohort_table(tables, "games", cohorts).select(
        "study", "game_id", "game_name"
    )
    return plays.join(projects, "project_id").join(games, ["study", "game_id"])


def _get_cohort_courses(tables: Tables, cohorts: Sequence[Cohort]) -> DataFrame:
    return (
        _get_cohort_table(tables, "projects", cohorts)
        .select("study", "course_id")
        .distinct()
    )


def _get_course_games(tables: Tables, cohorts: Sequence[Cohort]) -> DataFrame:
    course_games = tables["course_games"].join(
        _get_cohort_courses(tables, cohorts), "course_id"
    )
    return course_games.join(
        _get_cohort_table(tables, "games", cohorts), ["study", "game_id"]
    )
