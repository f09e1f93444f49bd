import math

import pytest

from mindgauge.operators import cohorts, extracts
from mindgauge.operators.cohorts import Cohort, Condition
from mindgauge.plans.cohorts import queries
from mindgauge.plans.design import DEFAULT, StudyDesign
from tests.builders import make_df, make_game, session, table, write_tables
from tests.compare import assert_same_rows


def test_completed_users_requires_exactly_full_progress(spark):
    progress = {
        1: [100, 99],
        2: [100, 100],
        3: [100] * 3,
        4: [100, 100, None],
        5: [200, math.nan],
    }
    rows = [
        (user_id, "A", value)
        for user_id, values in progress.items()
        for value in values
    ]
    schema = "user_id int, project_name string, project_progress double"
    completed_df = cohorts.completed_users(
        make_df(spark, [*rows, (2, "a", 50)], schema), ["A", "B"]
    )
    assert_same_rows(completed_df.collect(), [(2, 2)])


def test_cohorts_can_overlap_and_filter_by_game(spark):
    tables = {
        "game_sessions": table(
            spark,
            "game_sessions",
            [
                session(1, "[]", project_id=1),
                session(2, "[]", project_id=1),
                session(3, "[]", project_id=1, game_id=2),
                session(4, "[]", project_id=1, user_id=2),
                session(5, "[{}]"),
            ],
        ),
        "participants": table(
            spark, "participants", [{"user_id": 1, "grade": "7b"}, {"user_id": 2}]
        ),
        "projects": table(spark, "projects", [{"project_id": 1, "course_id": 1}]),
        "games": table(spark, "games", [make_game(1), make_game(2)]),
    }
    grade_filter = Condition("participants", "grade", pattern="^7")
    study_cohorts = [
        Cohort("all", [grade_filter]),
        Cohort("one", [grade_filter, Condition("games", "game_id", [2])]),
    ]
    sessions_df = extracts.extract_sessions(tables, study_cohorts).select(
        "study", "session_id"
    )
    assert_same_rows(sessions_df.collect(), [("all", 1), ("all", 3), ("one", 3)])


@pytest.mark.parametrize(
    "arguments",
    [("pupils", "school", ["x"]), ("games", "game_id"), ("games", "game_id", [1], "1")],
)
def test_condition_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Condition(*arguments)


def test_extract_sessions_deduplicates_repeated_uploads(spark, tmp_path, no_broadcasts):
    duplicates = [session(100 - n // 2, "[]", project_id=1) for n in range(40)]
    unique_sessions = [
        session(n, "[]", project_id=1, user_id=n, game_duration=n) for n in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        game_sessions=duplicates + unique_sessions,
        participants=[{"user_id": 1, "school": "Velmora"}, {"user_id": 2}],
        projects=[(1, "Spring", 1, "Battery A")],
        games=[make_game(1)],
    )
    sessions_df = queries.extract_sessions(spark, data_dir)
    assert sorted(row["session_id"] for row in sessions_df.collect()) == [1, 81]


def test_session_extract_is_partitioned_by_study_and_game(spark, data_dir, tmp_path):
    sessions_df = queries.extract_sessions(spark, data_dir, str(tmp_path))
    study, game_id, count = sessions_df.groupBy("study", "game_id").count().first()
    assert (
        spark.read.parquet(
            f"{tmp_path}/sessions/study={study}/game_id={game_id}"
        ).count()
        == count
    )


def test_user_with_unknown_school_is_only_in_whole_cohort(spark):
    users_df = make_df(
        spark, [(0, "Main"), (1, "Main "), (2, None)], "user_id bigint, school string"
    )
    grouped_df = cohorts.attach_school_group(
        spark.range(4).toDF("user_id"), users_df, ["Main"]
    )
    assert_same_rows(
        cohorts.attach_cohorts(grouped_df).select("user_id", "cohort").collect(),
        [(0, "main"), (1, "other"), *((user_id, "whole") for user_id in range(4))],
    )


def test_study_design_loads_from_dict():
    design = StudyDesign.from_dict(
        {
            "n_draws": 9,
            "single": [{"table": "participants", "field": "city", "values": ["Ys"]}],
        }
    )
    assert design.single == Cohort(
        "single", (Condition("participants", "city", ["Ys"]),)
    )
    assert (design.n_draws, design.retest) == (9, DEFAULT.retest)


def test_rejects_string_where_list_is_expected():
    with pytest.raises(ValueError, match="must be a list"):
        StudyDesign.from_dict({"battery_projects": "Battery A"})
    with pytest.raises(ValueError, match="must be a list"):
        Condition("participants", "school", "Northgate")
