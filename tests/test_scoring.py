import random
from collections import defaultdict

import pytest

from mindgauge.operators import scoring
from mindgauge.operators.parsing import split_half
from mindgauge.operators.scoring import Scorer
from mindgauge.plans.scores import queries
from mindgauge.plans.sessions.uploads import Uploads
from tests import brute_force
from tests.builders import make_game, read_rows, session, table, write_tables
from tests.compare import assert_same_rows

SCORER_NAMES = sorted({scorer.name for scorer in scoring.SCORERS})

# Synthetic trial values, deliberately including edge cases and malformed input.
TRIAL_FIELD_VALUES = {
    "acc": [1, 1, 1, "1", 0, -1, 2, 1.0, None],
    "rt": [250, 250, 431.5, "612", 900, 1200, 0, -5, "n/a", None],
    "task": ["a", "a", "b", "", None],
    "cue": ["none", "none", "aud", "vis", "endo", "exo", "None"],
    "level": [3, 3, 5, 7, 9, 4.5, None],
    "block": [1, 2, 3, None],
    "item": ["AB", "AC", "CA", "BD", "ab", "CD", None],
    "n_left": [0, -3, 8, 10, 12, 2147483647, None],
    "n_right": [8, 9, 10, 20],
    "minmove": [3, 4, None],
    "moves": [3, 4, 5, None],
    "points": [-2, 0, 3, 4.5, None],
    "escortscore": [0.25, 0.5, None],
    "type": ["target", "target", "lure", "foil", "Target", None],
    "strand": [
        "aud",
        "vis",
        "mem",
        "prac",
        "test",
        "test",
        "learn",
        "name",
        "job",
        None,
    ],
    "resp": ["old", "similar", "new", "Old", None],
}
ANSWERS_BY_SCORER = {
    "span": ["1,2,3", "1,2,3", "1,3,2", "1,2", "1, 2", "1,2,3,4", ",", "", None],
    "error": [
        "10",
        "-350.5",
        "725",
        90,
        "3,4",
        "-1.5,2",
        "0,0",
        "1e3",
        " 4",
        "5.",
        "1,2,3",
        None,
    ],
}
TRIAL_TYPES_BY_SCORER = {
    "congruency": ["con", "inc", "neutral", None],
    "stop_signal": ["go", "go", "stop", "catch"],
    "capacity": ["change", "same", None],
}


def generate_random_trials(rng, family):
    values = TRIAL_FIELD_VALUES | {
        "type": TRIAL_TYPES_BY_SCORER.get(family, TRIAL_FIELD_VALUES["type"])
    }
    if family in ANSWERS_BY_SCORER:
        strands = ["allo", "ego", None]
        values |= {
            "resp": ANSWERS_BY_SCORER[family],
            "cresp": ANSWERS_BY_SCORER[family],
            "strand": strands,
        }
    if rng.random() < 0.2:
        values |= {"acc": [rng.choice([0, 1])]}
    return [
        {
            key: rng.choice(options)
            for key, options in values.items()
            if rng.random() < 0.95
        }
        for _ in range(rng.choice([1, 2, 3, 5, 12, 40]))
    ]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = random.Random(7)
    variants = {(s.name, s.setting) for s in scoring.SCORERS} | {
        (f, "other") for f in SCORER_NAMES
    }
    variants = [*sorted(variants, key=str), (None, None), ("unheard_of", None)]
    games = [
        make_game(n, scorer=name, setting=setting)
        for n, (name, setting) in enumerate(variants)
    ]
    sessions = [
        session(
            g["game_id"] * 100 + n,
            generate_random_trials(rng, g["scorer"]),
            game_id=g["game_id"],
        )
        for g in games
        for n in range(30)
    ]
    sessions += [
        session(g["game_id"] * 100 + 99, [{}], game_id=g["game_id"]) for g in games
    ]
    output_dir = tmp_path_factory.mktemp("odd-trials")
    return write_tables(output_dir, games=games, game_sessions=sessions + sessions[::7])


@pytest.mark.parametrize("family", SCORER_NAMES)
def test_scorer_matches_brute_force_on_edge_case_trials(spark, odd_dir, family):
    games = {
        g["game_id"]: g for g in read_rows(odd_dir, "games") if g["scorer"] == family
    }
    expected = {
        (s["session_id"], name, s["user_id"], s["game_id"], value)
        for s in read_rows(odd_dir, "game_sessions")
        if (game := games.get(s["game_id"]))
        for name, value in brute_force.scores(
            game, brute_force.parse_typed_trials(s, game)
        ).items()
    }
    assert_same_rows(
        getattr(queries, f"score_{family}")(spark, odd_dir).collect(), expected
    )


def test_valid_session_scores_match_brute_force(spark, larger_data_dir):
    sessions, games = (
        read_rows(larger_data_dir, name) for name in ("game_sessions", "games")
    )
    scores_df = queries.score_sessions(spark, larger_data_dir)
    assert_same_rows(
        scores_df.collect(), map(dict.values, brute_force.attempts(sessions, games))
    )


def expected_split_half_scores(data_dir):
    sessions = read_rows(data_dir, "game_sessions")
    games = read_rows(data_dir, "games")
    return [
        (s["session_id"], half, name, s["user_id"], s["game_id"], value)
        for s, game, trials in brute_force.valid_sessions(sessions, games)
        for half, half_trials in (("odd", trials[::2]), ("even", trials[1::2]))
        for name, value in brute_force.scores(game, half_trials).items()
    ]


def test_split_halves_are_scored_independently(spark, odd_dir):
    assert_same_rows(
        queries.split_half_scores(spark, odd_dir).collect(),
        expected_split_half_scores(odd_dir),
    )


def test_split_half_reliability_matches_brute_force(spark, data_dir):
    split_half_game_ids = {
        g["game_id"]
        for g in read_rows(data_dir, "games")
        if g["consistency"] == "prophecy"
    }
    series = defaultdict(lambda: defaultdict(list))
    for session_id, _, name, _, game_id, value in expected_split_half_scores(data_dir):
        if game_id in split_half_game_ids:
            series[game_id, name][session_id] += [] if value is None else [value]
    expected = []
    for key, halves in series.items():
        n, _, r = brute_force.agreement(
            [pair for pair in halves.values() if len(pair) == 2]
        )
        expected.append(
            (*key, n, r, None if r is None or r < -0.999 else 2 * r / (1 + r))
        )
    assert_same_rows(
        queries.split_half_reliability(spark, data_dir).collect(), expected
    )


def parsed(spark, trials, **settings):
    sessions_df = table(spark, "game_sessions", [session(1, trials)])
    return Uploads(
        sessions_df, table(spark, "games", [make_game(1, **settings)])
    ).parsed()


def test_single_trial_session_has_no_even_half(spark):
    halves_df = split_half(parsed(spark, [{"acc": 1}]))
    assert [row["trial_set"] for row in halves_df.collect()] == ["odd"]


def test_supports_custom_scorer(spark):
    custom_scorer = Scorer(
        "extremes",
        terms={"times": "trials.rt"},
        indices={"range": "array_max(times) - times[0]"},
    )
    sessions_df = parsed(
        spark, [{"rt": 200}, {"rt": 950}, {"rt": 400}], scorer="extremes"
    )
    scores_df = scoring.score_sessions(sessions_df, keep=[], scorers=[custom_scorer])
    assert_same_rows(scores_df.collect(), [(1, "range", 750.0)])


def test_unknown_scorer_name_raises():
    with pytest.raises(ValueError, match="no scorer"):
        scoring.get_scorers_by_name("telepathy")
