import math
from collections import defaultdict
from dataclasses import replace

import numpy as np

from mindgauge.operators import reliability
from mindgauge.operators.outliers import flag_robust_outliers
from mindgauge.plans.design import DEFAULT
from mindgauge.plans.scores import queries as scores
from mindgauge.plans.screening import queries as screening
from mindgauge.plans.statements import load_statement
from tests import brute_force
from tests.builders import make_df, read_rows
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

MAHALANOBIS_CUTOFF = -2 * math.log(0.001)


def make_retest_pairs_df(spark, **groups):
    rows = [
        (g, n, *pair) for g, pairs in groups.items() for n, pair in enumerate(pairs)
    ]
    return make_df(spark, rows, "g string, user_id int, test double, retest double")


def test_icc_penalizes_mean_shift_and_requires_three_pairs_with_variance(spark):
    pairs_df = make_retest_pairs_df(
        spark,
        textbook=zip([9, 6, 8, 7, 10, 6], [8, 2, 8, 6, 9, 7]),
        shifted=[(x, x + 2) for x in range(1, 6)],
        constant=[(x, 0.1) for x in range(5)],
        few=[(1, 2), (2, 1), (3, None)],
        none=[(None, 1)],
    )
    assert_same_rows(
        reliability.icc(pairs_df, ["g"]).collect(),
        [
            ("textbook", 6, 0.647887, 0.750177),
            ("shifted", 5, 0.555556, 1),
            ("constant", 5, None, None),
            ("few", 2, None, None),
            ("none", 0, None, None),
        ],
        tolerance=1e-6,
    )


def test_robust_distances_are_scale_invariant_and_skip_zero_spread_groups(spark):
    rng = np.random.default_rng(2)
    points = np.vstack(
        [[2, -2], rng.normal(size=(60, 1)) + 0.3 * rng.normal(size=(60, 2))]
    )
    pairs_df = make_retest_pairs_df(
        spark,
        plain=[*points.tolist(), (1e6, None)],
        rescaled=(points * [100, 0.01] + [5, -3]).tolist(),
        flat=[(1, 1), (1, 2), (1, 3), (50, 90)],
    )
    flagged = flag_robust_outliers(pairs_df, ["g"]).drop("test", "retest").collect()
    distances = list(enumerate(brute_force.compute_robust_distances(points).tolist()))
    expected = [
        (g, n, d2, d2 > MAHALANOBIS_CUTOFF)
        for g in ("plain", "rescaled")
        for n, d2 in distances
    ]
    expected += [
        ("plain", 61, None, False),
        *(("flat", n, None, False) for n in range(4)),
    ]
    assert_same_rows(flagged, expected)
    assert distances[0][1] > MAHALANOBIS_CUTOFF


def test_group_without_outliers_keeps_all_pairs(spark):
    pairs_df = make_retest_pairs_df(spark, tidy=zip(range(8), [1, 0, 3, 2, 6, 4, 5, 7]))
    assert reliability.compute_retest_reliability(pairs_df, ["g"]).first()["n_obs"] == 8


def test_reliability_screen_matches_sql_when_all_keys_are_hot(
    spark, dirty_dir, small_tasks
):
    screen_df = screening.reliability_screen(spark, dirty_dir)
    assert_matches_sql(screen_df, load_statement("reliability_screen"), dirty_dir)


def test_cronbach_alpha_uses_complete_cases_only(spark):
    complete_cases = [
        (9, 2, 5, 8),
        (6, 1, 3, 2),
        (8, 4, 6, 8),
        (7, 1, 2, 6),
        (10, 5, 6, 9),
        (6, 2, 4, 7),
    ]
    groups = {
        "textbook": [*complete_cases, (1, 9, 1), (1, 9, 1, None)],
        "one item": [(1,), (2,)],
        "no spread": [(1, 0), (0, 1)],
        "no items": [()],
    }
    rows = [
        (g, list(zip("abcd", case))) for g, cases in groups.items() for case in cases
    ]
    answers_df = make_df(spark, rows, "g string, items map<string, double>")
    assert_same_rows(
        reliability.compute_cronbach_alpha(answers_df, ["g"]).collect(),
        [
            ("textbook", 4, 6, 0.909316),
            ("one item", 1, 2, None),
            ("no spread", 2, 2, None),
            ("no items", 0, 1, None),
        ],
        tolerance=1e-6,
    )


def test_cronbach_alpha_from_uploads_matches_brute_force(spark, larger_data_dir):
    sessions, games = (
        read_rows(larger_data_dir, name) for name in ("game_sessions", "games")
    )
    answers_by_game = defaultdict(list)
    for _, game, trials in brute_force.valid_sessions(sessions, games):
        if game["consistency"] == "alpha":
            uses_points = game["scorer"] == "points"
            latest_by_item = {
                t["item"]: t["points"] if uses_points else t["acc"] == 1 for t in trials
            }
            answers_by_game[game["game_id"]].append(latest_by_item)
    expected = []
    for game_id, cases in answers_by_game.items():
        items = {item for case in cases for item in case} - {None}
        matrix = np.array(
            [[case.get(item) for item in items] for case in cases], dtype=float
        )
        matrix = matrix[~np.isnan(matrix).any(axis=1)]
        k = len(items)
        alpha = k / (k - 1) * (1 - matrix.var(axis=0).sum() / matrix.sum(axis=1).var())
        expected.append((game_id, k, len(matrix), alpha))
    assert_same_rows(scores.cronbach_alpha(spark, larger_data_dir).collect(), expected)


def test_reliability_from_raw_uploads_matches_brute_force(spark, larger_data_dir):
    sessions, games = (
        read_rows(larger_data_dir, name) for name in ("game_sessions", "games")
    )
    series = defaultdict(list)
    for _, *key, test, retest in brute_force.pairs(
        brute_force.attempts(sessions, games), games
    ):
        series[tuple(key)].append((test, retest))
    expected = []
    for key, pairs in series.items():
        flags = brute_force.flag_iqr_outliers([test for test, _ in pairs])
        valid_pairs = [
            pair for pair, flag in zip(pairs, flags) if None not in pair and not flag
        ]
        n, icc, r = brute_force.agreement(valid_pairs)
        expected.append((*key, n, icc, r, None if icc is None else icc >= 0.5 - 1e-9))
    assert_same_rows(
        scores.session_retest_reliability(spark, larger_data_dir).collect(), expected
    )


def test_low_reliability_fits_match_brute_force(spark, larger_data_dir):
    def fetch_rows(name):
        return run_sql(load_statement(name), larger_data_dir).to_pylist()

    def get_series_key(row):
        return row["game_name"], row["index_name"]

    fast_responders = sorted(
        fetch_rows("fast_responders"), key=lambda row: row["game_id"]
    )
    screening_game = next(
        g
        for g in read_rows(larger_data_dir, "games")
        if g["game_id"] == fast_responders[0]["game_id"]
    )
    careless_user_ids = {
        row["user_id"]
        for row in fast_responders
        if row["game_id"] == screening_game["game_id"]
    }
    chosen_rows = [
        r
        for r in fetch_rows("pool_variants")
        if r["is_chosen"] and None not in (r["test"], r["retest"])
    ]
    expected = []
    for key in [
        get_series_key(row)
        for row in fetch_rows("reliability_screen")
        if row["is_unreliable"]
    ]:
        series_rows = [row for row in chosen_rows if get_series_key(row) == key]
        all_pairs = np.array([(row["test"], row["retest"]) for row in series_rows])
        screened_pairs = all_pairs[
            [row["user_id"] not in careless_user_ids for row in series_rows]
        ]
        inliers = screened_pairs[
            brute_force.compute_robust_distances(screened_pairs) <= MAHALANOBIS_CUTOFF
        ]
        for stage, pairs in {
            "all": all_pairs,
            "no_careless": screened_pairs,
            "no_outliers": inliers,
        }.items():
            fit = *np.polyfit(*pairs.T, 1), np.corrcoef(pairs.T)[0, 1]
            expected.append((*key, stage, len(pairs), *fit))
    design = replace(DEFAULT, careless_game=screening_game["game_name_abbr"])
    assert_same_rows(
        screening.low_reliability_fits(spark, larger_data_dir, design).collect(),
        expected,
    )
