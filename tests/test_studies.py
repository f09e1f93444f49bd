from collections import defaultdict

import pytest

from mindgauge.plans.sessions import queries as sessions
from mindgauge.plans.statements import load_statement
from mindgauge.plans.studies import jobs, queries
from tests import brute_force
from tests.builders import read_rows
from tests.compare import assert_same_rows, run_sql


def fetch_query_rows(name, data_dir):
    return run_sql(load_statement(name), data_dir).to_pylist()


def fetch_extracted_sessions(study, data_dir):
    return [
        row
        for row in fetch_query_rows("extract_sessions", data_dir)
        if row["study"] == study
    ]


def expected_single_occasion(data_dir):
    games = {game["game_id"]: game for game in read_rows(data_dir, "games")}
    completed_user_ids = {
        row["user_id"] for row in fetch_query_rows("completed_users", data_dir)
    }
    rules = {}
    for rule in sorted(
        read_rows(data_dir, "index_rules"), key=lambda rule: rule["rule_no"]
    ):
        if rule["study"] == "single" and rule["dimension"] is not None:
            rules.setdefault((rule["game_name"], rule["index_name"]), rule)
    series = defaultdict(list)
    for row in brute_force.attempts(
        fetch_extracted_sessions("single", data_dir), games.values()
    ):
        *ids, game_name, game_time, score = row.values()
        abbr, rule = games[row["game_id"]]["game_name_abbr"], rules.get(
            (game_name, row["index_name"])
        )
        abbr = abbr[:-1] if abbr.endswith(("A", "B")) else abbr
        if (
            rule
            and rule["game_name_abbr"] == abbr
            and row["user_id"] in completed_user_ids
        ):
            sign = {"t": -1, "f": 1}.get(rule["reversed"])
            label = f"{abbr}.{row['index_name']}"
            oriented_score = None if None in (sign, score) else sign * score
            series[label].append(
                (
                    *ids,
                    game_name,
                    abbr,
                    game_time,
                    label,
                    rule["dimension"],
                    score,
                    oriented_score,
                )
            )
    return [
        (*row, flag)
        for rows in series.values()
        for row, flag in zip(
            rows, brute_force.flag_iqr_outliers([row[-2] for row in rows])
        )
    ]


def test_single_occasion_study_resumes_after_interruption(
    spark, larger_data_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(jobs, "score_sessions", raise_interrupt)
        queries.single_occasion_study(spark, larger_data_dir, str(tmp_path))
    mtimes_by_path = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    assert any("valid_sessions/game_id=" in str(path) for path in mtimes_by_path)

    expected = expected_single_occasion(larger_data_dir)
    for _ in range(2):
        result_df = queries.single_occasion_study(spark, larger_data_dir, str(tmp_path))
        assert_same_rows(result_df.collect(), expected)
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_by_path.items()
    )


def test_retest_study_matches_brute_force(spark, larger_data_dir):
    games = read_rows(larger_data_dir, "games")
    retest_sessions = fetch_extracted_sessions("retest", larger_data_dir)
    thresholds = {
        (row["game_name"], row["index_name"]): row["threshold"]
        for row in fetch_query_rows("chance_thresholds", larger_data_dir)
    }
    trial_slices = {
        "whole": slice(None),
        "odd": slice(0, None, 2),
        "even": slice(1, None, 2),
    }
    expected = []
    for trial_set, trial_slice in trial_slices.items():
        for pair in brute_force.pairs(
            brute_force.attempts(retest_sessions, games, trial_slice), games
        ):
            _, game_name, _, index_name, test, retest = pair
            threshold = (
                thresholds.get((game_name, index_name))
                if trial_set == "whole"
                else None
            )
            is_above_chance = (
                None if None in (threshold, test, retest) else test > threshold + 1e-9
            )
            expected.append((trial_set, *pair, is_above_chance))
    assert {row[-1] for row in expected} == {None, True, False}
    assert_same_rows(queries.retest_study(spark, larger_data_dir).collect(), expected)


def test_stores_corrected_valid_sessions_and_quarantines_raw_invalid_sessions(
    spark, dirty_dir, tmp_path
):
    sessions.validate_sessions(spark, dirty_dir, str(tmp_path))
    raw_sessions = read_rows(dirty_dir, "game_sessions")
    valid_sessions = brute_force.valid_sessions(
        raw_sessions, read_rows(dirty_dir, "games")
    )
    expected_valid = {
        session["session_id"]: trials for session, _, trials in valid_sessions
    }

    def read_partition(name, column):
        rows = (
            spark.read.parquet(f"{tmp_path}/sessions/shelf={name}")
            .toArrow()
            .to_pylist()
        )
        return {row["session_id"]: row[column] for row in rows}

    assert read_partition("valid", "trials") == expected_valid
    expected_rejected = {
        row["session_id"]: row["game_data"]
        for row in raw_sessions
        if row["session_id"] not in expected_valid
    }
    assert read_partition("quarantine", "game_data") == expected_rejected
