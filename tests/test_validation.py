from datetime import date, datetime

import pytest

from mindgauge.operators.engagement import fast_responders
from mindgauge.operators.validation import build_validation_funnel
from mindgauge.plans.sessions.uploads import Uploads
from tests.builders import make_df, make_game, session, table
from tests.compare import assert_same_rows

ONE_TRIAL = [{"acc": 1}]


def make_uploads(spark, sessions, **rules):
    return Uploads(
        table(spark, "game_sessions", sessions),
        table(spark, "games", [make_game(1, **rules)]),
    )


def verdicts(spark, sessions, **rules):
    """Return verdicts ordered by session ID, asserting that they agree with `Uploads.valid`."""
    uploads = make_uploads(spark, sessions, **rules)
    rows = uploads.verdicts().orderBy("session_id").collect()
    valid_ids = {
        row["session_id"] for row in uploads.valid().select("session_id").collect()
    }
    assert valid_ids == {row["session_id"] for row in rows if row["verdict"] == "valid"}
    return [row["verdict"] for row in rows]


def make_sessions_at_times(*times):
    return [
        session(n, ONE_TRIAL, game_time=t, game_version=f"{n}.0.0")
        for n, t in enumerate(times)
    ]


def make_sessions_with_payloads(*payloads):
    return [session(n, payload) for n, payload in enumerate(payloads)]


def test_blackout_rule_has_inclusive_midnight_bounds_and_ignores_versions(spark):
    sessions = make_sessions_at_times(
        datetime(2024, 4, 27, 23, 59),
        datetime(2024, 4, 28),
        datetime(2024, 5, 7),
        datetime(2024, 5, 7, 0, 1),
    )
    rule = {
        "date_rule": "blackout",
        "rule_from": date(2024, 4, 28),
        "rule_to": date(2024, 5, 7),
    }
    assert verdicts(spark, sessions, **rule) == ["valid", "date", "date", "valid"]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ({"date_rule": "cutover", "rule_from": date(2024, 6, 1)}, ["valid", "date"]),
        ({"date_rule": "cutover"}, ["date", "date"]),
        ({"date_rule": "exempt"}, ["valid", "valid"]),
        ({"date_rule": "Exempt"}, ["version", "valid"]),
    ],
)
def test_cutover_and_exempt_date_rules(spark, rule, expected):
    sessions = make_sessions_at_times(
        datetime(2024, 6, 1, 0, 0, 1), datetime(2024, 6, 1)
    )
    assert verdicts(spark, sessions, **rule) == expected


def test_max_major_version_compares_numerically_and_ignores_malformed_versions(spark):
    versions = ["9.4.0", "10.0.1", "build 77 (10.2.0)", "11.1", None, f"{'9' * 25}.0.0"]
    sessions = [session(n, ONE_TRIAL, game_version=v) for n, v in enumerate(versions)]
    assert verdicts(spark, sessions) == ["version", "valid", "valid"] + ["version"] * 3


def test_max_version_per_game_includes_rejected_sessions(spark):
    sessions = [
        session(1, ONE_TRIAL),
        session(2, "[]", game_version="2.0.0"),
        session(3, "[]", game_version="3.0.0", game_id=404),
        session(4, ONE_TRIAL, game_version="2.1.0"),
    ]
    assert verdicts(spark, sessions * 2) == [
        "version",
        "unreadable",
        "unknown_game",
        "valid",
    ]


def test_keyboard_game_requires_non_mouse_device_on_every_trial(spark):
    sessions = make_sessions_with_payloads(
        [{"acc": 1}],
        [{"device": "keyboard-mouse"}],
        [{"device": "keyboard"}, {"device": None}],
        [{"device": "keyboard"}, {"Device": "mousepad"}],
    )
    assert verdicts(spark, sessions, needs_keyboard=True) == ["device"] * 3 + ["valid"]
    assert verdicts(spark, sessions) == ["valid"] * 4


def test_accepts_right_arrow_key_logged_as_mouse(spark):
    sessions = make_sessions_with_payloads(
        [{"device": "mouse", "resp": "right"}],
        [{"device": "mouse", "resp": "left"}],
        [{"device": "keyboard"}],
        [{"resp": "right"}],
    )
    actual = verdicts(spark, sessions, needs_keyboard=True, right_is_key=True)
    assert actual == ["valid"] + ["device"] * 3


@pytest.mark.parametrize(
    ("rule", "field", "kept"),
    [
        ("present", "Remark", [0, 1, 2]),
        ("digit", "remark", [1]),
        ("equals", "remark", [2]),
        ("present", None, []),
        ("unheard_of", "remark", [0, 1, 2, 3]),
    ],
)
def test_payload_rules_support_arbitrary_keys(spark, rule, field, kept):
    sessions = make_sessions_with_payloads(
        [{"remark": None}], [{}, {"REMARK": 7}], [{"remark": "lure"}], [{}]
    )
    actual = verdicts(
        spark, sessions, payload_rule=rule, payload_field=field, payload_value="lure"
    )
    assert actual == ["valid" if n in kept else "payload" for n in range(4)]


def test_rescoring_ignores_token_order_and_extra_tokens_before_cutoff_date(spark):
    trials = [
        {"acc": 5, "cresp": "a,b", "resp": resp}
        for resp in ("b,c,a", "a", "a, b", None)
    ]
    sessions = [
        session(1, trials, game_time=datetime(2025, 1, 19, 23, 59)),
        session(2, trials, game_time=datetime(2025, 1, 20)),
    ]
    valid_df = make_uploads(spark, sessions, rescore_before=date(2025, 1, 20)).valid()
    assert dict(valid_df.select("session_id", "trials.acc").collect()) == {
        1: [1, 0, 0, 0],
        2: [5] * 4,
    }


def test_funnel_counts_user_as_lost_only_without_valid_sessions(spark):
    rows = [(1, 1, "valid"), (1, 1, "device"), (1, 2, "device"), (1, 2, "device")]
    funnel_df = build_validation_funnel(
        make_df(spark, rows, "game_id int, user_id int, verdict string")
    )
    assert_same_rows(
        funnel_df.collect(), [(1, "valid", 1, 1, 0, 0.25), (1, "device", 3, 2, 1, 0.75)]
    )


def test_fast_responders_excludes_users_with_missing_response_time(spark):
    sessions = [
        session(1, [{"rt": 0}, {"rt": 600}]),
        session(2, [{"rt": 3000}]),
        session(2, [{"rt": 3000}]),
        session(3, [{"rt": 100}], user_id=2),
        session(4, [{"rt": 100}, {}], user_id=2),
        session(5, [{"rt": 2000}], user_id=3),
    ]
    assert_same_rows(
        fast_responders(make_uploads(spark, sessions).parsed()).collect(),
        [(1, 1, 3, 1200)],
    )
