import pytest

from mindgauge.operators import parsing, scoring
from mindgauge.plans.sessions.uploads import Uploads
from tests.builders import make_game, session, table

# Synthetic payloads, most of them intentionally malformed.
STATUS_BY_PAYLOAD = {
    None: "missing",
    "": "missing",
    " \t\r\n": "missing",
    "[]": "empty",
    " [ ] ": "empty",
    "[{}]": "ok",
    '\n[{"a": [1, {"b": 2}]}]\n': "ok",
    '{"acc": 1}': "malformed",
    '[{"acc": 1}': "malformed",
    '[{"acc": 1}] trailing': "malformed",
    '[{"acc": 1}],[{"acc": 0}]': "malformed",
    '[{"acc": 1}],[{"acc": 0}]]': "malformed",
    '[{"acc": 1},]': "malformed",
    '[{"acc": 1}, null]': "malformed",
    '[{"acc": 1}, 2]': "malformed",
    '[[{"acc": 1}]]': "malformed",
    "[{'acc': 1}]": "malformed",
    '[{"rt": NaN}]': "malformed",
    '[{"rt": 01}]': "malformed",
    '[{"resp": 01.5}]': "malformed",
    '[{"resp": 1.5.}]': "malformed",
    "null": "malformed",
    "\u00a0": "malformed",
}


def parse_trial_rows(spark, payload, **game_overrides):
    sessions_df = table(spark, "game_sessions", [session(1, payload)])
    parsed_df = Uploads(
        sessions_df, table(spark, "games", [make_game(1, **game_overrides)])
    ).parsed()
    return parsing.explode_trials(parsed_df, []).orderBy("trial_no").collect()


def test_payload_must_be_valid_json_array_of_objects(spark):
    sessions_df = table(
        spark,
        "game_sessions",
        [session(n, text) for n, text in enumerate(STATUS_BY_PAYLOAD)],
    )
    rows = parsing.parse_payloads(sessions_df).collect()
    assert {
        row["game_data"]: row["payload_status"] for row in rows
    } == STATUS_BY_PAYLOAD
    for row in rows:
        is_invalid = row["payload_status"] != "ok"
        assert (
            (row["raw_trials"] is None) == (row["trial_fields"] is None) == is_invalid
        )


def test_trial_fields_include_unknown_keys_and_null_values(spark):
    sessions_df = table(
        spark, "game_sessions", [session(1, [{"RT": None}, {"Note": "x", "rt": 1}])]
    )
    assert parsing.parse_payloads(sessions_df).first()["trial_fields"] == ["note", "rt"]


@pytest.mark.parametrize(
    "payload",
    ['[{"RT": 2}]', '[{"rt": 1, "rt": 2}]', '[{"rt": 1, "acc": 1, "Rt": 3, "RT": 2}]'],
)
def test_keys_are_case_insensitive_and_duplicates_use_last_value(spark, payload):
    assert [trial["rt"] for trial in parse_trial_rows(spark, payload)] == [2.0]


def test_duplicate_key_with_null_overrides_earlier_value(spark):
    assert parse_trial_rows(spark, '[{"rt": 1, "RT": null}]')[0]["rt"] is None


def test_numbers_may_be_quoted_but_must_be_json_numbers(spark):
    cases = {
        "7": (7, 7.0),
        '"-7"': (-7, -7.0),
        "7.0": (None, 7.0),
        '"1e2"': (None, 100.0),
        "2147483648": (None, 2147483648.0),
        **dict.fromkeys(
            ["1e999", '"1e999"', "9" * 400, "true", "null", "[1]"], (None, None)
        ),
        **dict.fromkeys(
            ['" 7"', '"7\\n"', '"+7"', '"07"', '"7d"', '"NaN"', '""'], (None, None)
        ),
        '"1,2"': (None, None),
    }
    trials = [f'{{"acc": {value}, "rt": {value}}}' for value in cases]
    single_session_rows = parse_trial_rows(spark, f"[{','.join(trials)}]")
    assert [(trial["acc"], trial["rt"]) for trial in single_session_rows] == list(
        cases.values()
    )

    sessions_df = table(
        spark, "game_sessions", [session(n, f"[{t}]") for n, t in enumerate(trials)]
    )
    parsed_df = Uploads(sessions_df, table(spark, "games", [])).parsed()
    multi_session_rows = (
        parsing.explode_trials(parsed_df, ["session_id"])
        .orderBy("session_id")
        .collect()
    )
    assert [(trial["acc"], trial["rt"]) for trial in multi_session_rows] == list(
        cases.values()
    )


def test_preserves_strings_and_serializes_other_values_as_json(spark):
    trials = parse_trial_rows(
        spark, [{"resp": value} for value in (" Ünï 码 ", 12, 2.5, True, [1, "a"])]
    )
    assert [trial["resp"] for trial in trials] == [
        " Ünï 码 ",
        "12",
        "2.5",
        "true",
        '[1,"a"]',
    ]
    assert [trial["trial_no"] for trial in trials] == [1, 2, 3, 4, 5]


def test_unquoted_decimal_in_string_field_preserves_formatting(spark):
    payload = r'[{"Resp" : 0.0005 , "status": "\"resp\":1.5,", "rt": 1.50, "cresp":-12345678.50}]'
    (trial,) = parse_trial_rows(spark, payload)
    assert (trial["resp"], trial["cresp"]) == ("0.0005", "-12345678.50")
    assert (trial["status"], trial["rt"]) == ('"resp":1.5,', 1.5)


@pytest.mark.parametrize(
    "rest", ['"rt":1', '"rt":1.5', '"note":"a."', r'"x\\":[":1.5,"]']
)
def test_parsed_value_is_independent_of_other_fields(spark, rest):
    values = [
        '{"item":3}',
        "1e2",
        "-0",
        "0.0005",
        '[1.50,{"resp":[[2E-7]],"cue":"0.10"}]',
    ]
    sessions = [
        session(n, f'[{{{rest},"resp":{value}}}]') for n, value in enumerate(values)
    ]
    parsed_df = parsing.parse_payloads(table(spark, "game_sessions", sessions)).orderBy(
        "session_id"
    )
    assert [row["raw_trials"][0]["resp"] for row in parsed_df.collect()] == values


def test_unrelated_field_does_not_affect_score(spark):
    payloads = [
        '[{"resp":1e2,"cresp":90}%s]' % suffix for suffix in ("", ',{"note":"a."}')
    ]
    sessions_df = table(
        spark, "game_sessions", [session(*pair) for pair in enumerate(payloads)]
    )
    games_df = table(spark, "games", [make_game(1, scorer="error", setting="line")])
    scores_df = scoring.score_sessions(Uploads(sessions_df, games_df).valid())
    error_rows = scores_df.where("index_name = 'mean_abs_err'").collect()
    assert [row["score"] for row in error_rows] == [None, None]


def test_payload_rule_matches_raw_number_text_for_any_key(spark):
    keys = dict(enumerate(["status", "note", "level"]))
    rule = {"payload_rule": "equals", "payload_value": "0.0005"}
    games = [make_game(n, payload_field=key, **rule) for n, key in keys.items()]
    sessions = [
        session(n, f'[{{"{key}":0.0005}}]', game_id=n) for n, key in keys.items()
    ]
    uploads = Uploads(
        table(spark, "game_sessions", sessions), table(spark, "games", games)
    )
    assert uploads.valid().count() == 3


def test_game_can_override_payload_keys(spark):
    payload = [{"acc": 0, "rt": 1, "correct": 1, "LATENCY": 300}, {"acc": 1, "rt": 2}]
    trials = parse_trial_rows(spark, payload, acc_key="Correct", rt_key="latency")
    assert [(trial["acc"], trial["rt"]) for trial in trials] == [
        (1, 300.0),
        (None, None),
    ]


def test_large_payload_is_not_truncated(spark):
    trials = parse_trial_rows(spark, [{"acc": 1, "rt": n + 0.5} for n in range(30_000)])
    assert [trial["rt"] for trial in trials] == [n + 0.5 for n in range(30_000)]
