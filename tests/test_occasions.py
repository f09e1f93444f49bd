import math
import random

import pytest

from mindgauge.operators import engagement, occasions, selection
from tests import brute_force
from tests.builders import make_attempt, make_df, make_game, table
from tests.compare import assert_same_rows

PLAIN = make_game(1, "Tap")
FORM_A = make_game(2, "LogicA")
FORM_B = make_game(3, "LogicB")
FORMLESS_TWIN = make_game(4, "Logic")
NAME_IN_A = make_game(5, "Trail", game_name="TrailA")
GAMES = [PLAIN, FORM_A, FORM_B, FORMLESS_TWIN, NAME_IN_A]
PAIRS_SCHEMA = (
    "user_id int, game_name string, index_name string, test double, retest double"
)


def pair(spark, attempts):
    scores_df = table(spark, "index_scores", attempts)
    games_df = table(spark, "games", GAMES)
    return occasions.pair_occasions(scores_df, games_df).collect()


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        ([(PLAIN, 10, 1), (PLAIN, 20, 2), (PLAIN, 30, 3)], ("Game Tap", 20, 30)),
        ([(PLAIN, 30, 3), (PLAIN, 20, 2)], ("Game Tap", 20, 30)),
        ([(PLAIN, 10, 1), (PLAIN, 5, 1)], ("Game Tap", 10, 5)),
        ([(PLAIN, 10, 1)], ("Game Tap", 10, None)),
        (
            [(PLAIN, 10, 1), (PLAIN, math.nan, 2), (PLAIN, math.inf, 3)],
            ("Game Tap", None, None),
        ),
        ([(FORM_B, 5, 1), (FORM_A, 6, 2), (FORM_A, 7, 3)], ("Game Logic", 7, 5)),
        ([(FORM_B, 5, 1), (FORMLESS_TWIN, 9, 2)], ("Game Logic", None, 5)),
        ([(NAME_IN_A, 1, 1), (NAME_IN_A, 2, 2)], ("TrailA", 1, 2)),
    ],
)
def test_pairing_selects_test_and_retest_attempts(spark, history, expected):
    attempts = [make_attempt(n, *entry) for n, entry in enumerate(history)]
    (row,) = pair(spark, attempts * 2)
    assert (row["game_name"], row["test"], row["retest"]) == expected


def test_pairing_excludes_outdated_game_names(spark):
    assert pair(spark, [make_attempt(1, PLAIN | {"game_name": "Old Tap"}, 1)]) == []


def test_pairing_matches_brute_force_with_skew_and_duplicates(spark, small_tasks):
    rng = random.Random(5)
    user_ids = [1] * 300 + [2] * 12 + list(range(3, 60)) * 4
    attempts = [
        make_attempt(
            n,
            rng.choice(GAMES),
            rng.choice([None, n]),
            rng.randint(1, 4),
            user_id,
            rng.choice("ab"),
        )
        for n, user_id in enumerate(user_ids)
    ]
    attempts += [make_attempt(9999, PLAIN, 1, day=9, index_name="a")] * 300
    assert_same_rows(pair(spark, attempts), brute_force.pairs(attempts, GAMES))


def test_single_occasion_keeps_repeat_attempts_and_form_suffix(spark):
    attempts = [
        make_attempt(1, FORM_A, 1),
        make_attempt(2, FORM_A, 2),
        make_attempt(3, FORM_A, 3, user_id=2),
    ]
    cleaned_df = occasions.clean_single_occasion_scores(
        table(spark, "index_scores", attempts * 2),
        make_df(spark, [(1,)], "user_id bigint"),
        table(spark, "games", GAMES),
    )
    assert_same_rows(
        cleaned_df.select("attempt_id", "game_name", "game_name_abbr").collect(),
        [(1, "Game LogicA", "Logic"), (2, "Game LogicA", "Logic")],
    )


def rule(rule_no, game_name="Tap", index_name="nc", **overrides):
    names = {
        "game_name": game_name,
        "game_name_abbr": game_name,
        "index_name": index_name,
    }
    return {"rule_no": rule_no, "study": "retest", **names, **overrides}


def test_chance_thresholds_are_binomial_quantiles(spark):
    quantiles = {
        (1, 0.05): 0,
        (80, 0.5): 47,
        (120, 0.33): 48,
        (144, 0.25): 45,
        (200, 0.5): 112,
        (324, 0.5): 177,
        (10_000, 0.5): 5082,
        (2_000_000_000, 1e-9): 5,
        (1000, 1 - 1e-15): 1000,
    }
    rules = [rule(n, str(n), num_trials=n, chance=chance) for n, chance in quantiles]
    rules += [
        rule(2, "200", "pc", num_trials=200, chance=0.5),
        rule(3, num_trials=9, chance=1.0),
    ]
    assert_same_rows(
        engagement.chance_thresholds(table(spark, "index_rules", rules)).collect(),
        [("200", "pc", 0.56), *((str(n), "nc", q) for (n, _), q in quantiles.items())],
    )


def test_chance_check_requires_score_above_threshold_and_retest_by_default(spark):
    thresholds_df = make_df(
        spark,
        [("Tap", "nc", 112)],
        "game_name string, index_name string, threshold double",
    )
    score_pairs = [(112, 150), (113, 0), (113, None), (None, 150)]
    pairs_df = make_df(
        spark,
        [(n, "Tap", "nc", *scores) for n, scores in enumerate(score_pairs)],
        PAIRS_SCHEMA,
    )

    def get_motivation_flags(**options):
        result_df = engagement.check_chance(pairs_df, thresholds_df, **options)
        return dict(result_df.select("user_id", "is_motivated").collect())

    assert get_motivation_flags() == {0: False, 1: True}
    assert get_motivation_flags(require_retest=False) == {0: False, 1: True, 2: True}


def test_uses_first_selected_rule_per_series(spark):
    rules = [
        rule(1, check_result="shelved", reversed="no"),
        rule(2, check_result="target", reversed="yes"),
        rule(3, check_result="target", reversed="no"),
        rule(4, "Unsure", check_result="target"),
        rule(5, "Unplayed", check_result="target"),
    ]
    rules_df = selection.select_retest_rules(
        table(spark, "index_rules", rules), ["target"]
    )
    pairs_df = make_df(
        spark,
        [(1, name, "nc", 4, 5) for name in ("Tap", "Unsure", "Unruled")],
        PAIRS_SCHEMA,
    )
    pairs_df = pairs_df.withColumn("game_name_abbr", pairs_df["game_name"])
    selected_df = selection.select_indices(pairs_df, rules_df).select(
        "game_name", "score"
    )
    assert dict(selected_df.collect()) == {"Tap": -4, "Unsure": None}
    assert (
        selection.find_unmatched_rules(rules_df, pairs_df).first()["game_name"]
        == "Unplayed"
    )


def test_variable_label_includes_index_name_only_when_ambiguous(spark):
    pairs_df = make_df(
        spark,
        [(1, "A", "x", 0, 0), (1, "A", "y", 0, 0), (1, "B", "x", 0, 0)],
        PAIRS_SCHEMA,
    )
    assert {
        row["variable"] for row in selection.label_variables(pairs_df).collect()
    } == {
        "A.x",
        "A.y",
        "B",
    }
