import random
import re
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from mindgauge.operators import parsing
from mindgauge.plans.scores.index_store import IndexStore
from mindgauge.sources.batch_tables import AppendTable
from mindgauge.sources.schemas import SCHEMAS
from mindgauge.sources.tables import read_stream
from mindgauge.streaming.enrolments import BatteryCompletion
from mindgauge.streaming.scores import OccasionPairs, SeriesMoments
from mindgauge.streaming.sessions import SessionScores, SessionScreen
from tests import brute_force
from tests.builders import make_arrow_table, make_attempt, make_game, session, table
from tests.compare import assert_same_rows

CORRECT_TRIALS = [{"acc": 1}]
CORRECTED_COUNT_GAMES = [
    make_game(1, scorer="corrected_count"),
    make_game(2, scorer="corrected_count", date_rule="exempt"),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that lands rows as a new file, restarts the job and returns its output.

    With `crash`, the job first fails after writing the batch but before Spark commits it.
    """
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def land_and_run(job, table_name, rows, crash=False):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[table_name]),
            landing_dir / f"{next(file_ids)}.parquet",
        )
        stream_df = read_stream(spark, table_name, str(landing_dir), files_per_batch=1)
        if crash:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                Exception, match="power cut"
            ):
                patch.setattr(job, "store", inject_failure_after(job.store))
                job.catch_up(stream_df)
        return job.catch_up(stream_df)

    return land_and_run


def inject_failure_after(func):
    def call_then_fail(*args):
        func(*args)
        raise RuntimeError("power cut")

    return call_then_fail


def test_each_session_is_routed_exactly_once(spark, tmp_path, deliver):
    games = [
        make_game(1, rescore_before=date(2030, 1, 1)),
        make_game(2, needs_keyboard=True),
    ]
    job = SessionScreen(spark, f"{tmp_path}/job", table(spark, "games", games))
    first_session = session(1, [{"acc": 0, "resp": "b,a", "cresp": "a"}])
    deliver(job, "game_sessions", [first_session, first_session, session(2, "[]")])
    v2_session = session(3, CORRECT_TRIALS, game_version="2.0.0")
    deliver(
        job,
        "game_sessions",
        [first_session, v2_session, session(4, CORRECT_TRIALS, game_id=2)],
        crash=True,
    )
    routed_df = deliver(
        job,
        "game_sessions",
        [v2_session, session(5, CORRECT_TRIALS, game_id=404, game_version="dev")],
    )
    assert_same_rows(
        routed_df.select(
            "session_id", "shelf", "verdict", "ver_major", "trials.acc"
        ).collect(),
        [
            (1, "accepted", "accepted", 1, [1]),
            (2, "quarantine", "unreadable", 1, None),
            (3, "accepted", "accepted", 2, [0]),
            (4, "quarantine", "device", 1, None),
            (5, "quarantine", "unknown_game", None, None),
        ],
    )
    assert (
        job.accepted().count(),
        job.quarantine().dropna(subset="game_data").count(),
    ) == (2, 3)


def test_streaming_scores_match_full_recompute(spark, tmp_path, deliver):
    job = SessionScores(
        spark, f"{tmp_path}/job", table(spark, "games", CORRECTED_COUNT_GAMES)
    )
    first_batch = [session(1, CORRECT_TRIALS), session(2, CORRECT_TRIALS, game_id=2)]
    second_batch = [
        *first_batch,
        *(
            session(2 + n, CORRECT_TRIALS, game_id=n, game_version="2.0.0")
            for n in (1, 2)
        ),
    ]
    for rows in (first_batch, second_batch):
        stored_df = deliver(job, "game_sessions", rows, crash=rows is second_batch)
        assert_same_rows(
            stored_df.collect(),
            map(dict.values, brute_force.attempts(rows, CORRECTED_COUNT_GAMES)),
        )


def test_index_store_retracts_outdated_scores_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    store = IndexStore(spark, str(tmp_path))
    games_df = table(spark, "games", CORRECTED_COUNT_GAMES)

    def refresh(batch_id, *sessions):
        store.refresh(table(spark, "game_sessions", sessions), games_df, batch_id)
        return sorted(row["session_id"] for row in store.read().collect())

    assert refresh(
        1, session(1, CORRECT_TRIALS), session(2, CORRECT_TRIALS, game_id=2)
    ) == [1, 2]
    other_game_files = sorted(tmp_path.glob("scores/*/game_id=2/*"))
    unreadable_v2_session = session(3, None, game_version="2.0.0")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(AppendTable, "append", inject_failure_after(AppendTable.append))
        refresh(2, unreadable_v2_session)
    assert store.read().count() == 2
    assert refresh(2, unreadable_v2_session) == [2]
    assert refresh(
        4, session(4, CORRECT_TRIALS), session(5, CORRECT_TRIALS, game_version="2.1.0")
    ) == [2, 5]

    assert (
        other_game_files
        and sorted(tmp_path.glob("scores/*/game_id=2/*")) == other_game_files
    )
    assert store.read(as_of=1).count() == 2
    outcomes = dict(store.changes(since=1).select("session_id", "outcome").collect())
    assert outcomes == {1: "withdrawn", 2: "kept", 5: "inserted"}
    with pytest.raises(ValueError, match="comes after"):
        refresh(3)


def test_index_store_parses_only_new_sessions_and_compaction_drops_retracted_scores(
    spark, tmp_path, monkeypatch
):
    store = IndexStore(spark, str(tmp_path), compact_every=2)
    games_df = table(spark, "games", CORRECTED_COUNT_GAMES)
    parsed_ids = []
    original_parse = parsing.type_payloads

    def parse_spy(sessions, fields):
        parsed_ids.append(sorted(row["session_id"] for row in sessions.collect()))
        return original_parse(sessions, fields)

    monkeypatch.setattr(parsing, "type_payloads", parse_spy)
    sessions = [
        session(1, CORRECT_TRIALS),
        session(2, CORRECT_TRIALS, game_id=2),
        session(3, CORRECT_TRIALS, game_id=2),
    ]
    sessions.append(session(4, CORRECT_TRIALS, game_version="2.0.0"))
    for batch_id in (2, 3, 4):
        store.refresh(
            table(spark, "game_sessions", sessions[:batch_id]), games_df, batch_id
        )
    assert parsed_ids == [[1, 2], [3], [4]]
    active_files = store.read().inputFiles()
    assert all("batch=4" in path for path in active_files)
    assert sorted(
        row["session_id"] for row in spark.read.parquet(*active_files).collect()
    ) == [2, 3, 4]


def test_pairs_use_event_time_not_arrival_order(spark, tmp_path, deliver, small_tasks):
    rng = random.Random(8)
    games = [
        make_game(1, "Tap"),
        make_game(2, "LogicA"),
        make_game(3, "LogicB"),
        make_game(4, "Logic"),
    ]
    attempts = [
        make_attempt(
            n,
            rng.choice(games),
            rng.choice([n, n, None]),
            rng.randint(1, 5),
            rng.choice([0, n % 40]),
        )
        for n in range(300)
    ]
    job = OccasionPairs(spark, f"{tmp_path}/job", table(spark, "games", games))
    delivered_rows = []
    for crash in (False, True, False):
        rows = rng.choices(attempts, k=150)
        delivered_rows += rows
        stored_df = deliver(job, "index_scores", rows, crash)
        assert_same_rows(stored_df.collect(), brute_force.pairs(delivered_rows, games))


def test_pairs_batch_uses_single_shuffle_without_name_columns(
    spark, tmp_path, deliver, monkeypatch, capsys
):
    games = [make_game(1, "Tap")]
    original_append = AppendTable.append
    job = OccasionPairs(
        spark, f"{tmp_path}/job", table(spark, "games", games), buckets=4
    )
    rows = [make_attempt(n, games[0], n, 1 + n % 7, user_id=n % 30) for n in range(90)]
    deliver(job, "index_scores", rows[:45])

    def explain_and_append(self, pairs_df, *args, **kwargs):
        pairs_df.explain("formatted")
        original_append(self, pairs_df, *args, **kwargs)

    monkeypatch.setattr(AppendTable, "append", explain_and_append)
    stored_df = deliver(job, "index_scores", rows[45:])
    plan_nodes = re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]
    (shuffle,) = [node for node in plan_nodes if node.startswith("Exchange")]
    assert "game_name" not in shuffle and "index_name" not in shuffle
    assert len(list(tmp_path.glob("job/pairs/*/batch=1/*/*.parquet"))) == 4
    assert_same_rows(stored_df.collect(), brute_force.pairs(rows, games))


def test_running_moments_count_each_score_once(spark, tmp_path, deliver):
    job = SeriesMoments(spark, f"{tmp_path}/job")
    rows = [
        make_attempt(n, make_game(1), x)
        for n, x in enumerate([1, 2, None, 3, 4, float("nan"), 100])
    ]
    deliver(job, "index_scores", [*rows[:3], make_attempt(9, make_game(2), 5)])
    deliver(job, "index_scores", rows[1:5], crash=True)
    assert_same_rows(
        deliver(job, "index_scores", rows * 2).collect(),
        [
            (1, "nc", 5, 2, 22, 43.617657, 1, 100, 1.071550, -0.922101, "highly"),
            (2, "nc", 1, 0, 5, None, 5, 5, None, None, "acceptable"),
        ],
        tolerance=1e-6,
    )


def test_additional_enrolment_can_revert_completion(spark, tmp_path, deliver):
    projects_df = table(spark, "projects", [(1, "A", 1), (2, "B", 1), (3, "Other", 1)])
    job = BatteryCompletion(spark, f"{tmp_path}/job", projects_df, ["A", "B"])
    enrolment_ids = count()

    def enrol(*enrolments, crash=False):
        rows = [
            (next(enrolment_ids), user, 1, project, progress)
            for user, project, progress in enrolments
        ]
        return deliver(job, "enrolments", rows, crash).collect()

    assert_same_rows(
        enrol((1, 1, 100), (1, 2, 100), (2, 1, 100), (3, 3, 100), (4, 1, None)),
        [(1, 2, 200, True), (2, 1, 100, False), (4, 1, None, False)],
    )
    assert_same_rows(
        enrol((1, 2, 10), (2, 2, 100), crash=True),
        [(1, 3, 210, False), (2, 2, 200, True), (4, 1, None, False)],
    )
