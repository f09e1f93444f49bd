"""Check that payload and score data per task is bounded in bytes, regardless of compression."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from mindgauge.operators import bounded, occasions
from mindgauge.operators.members import UserSet
from mindgauge.plans.cohorts import queries as cohorts
from mindgauge.plans.sessions import queries as sessions
from mindgauge.plans.sessions.uploads import Uploads
from tests.builders import NOON, make_game, session, table, write_tables

N_SESSIONS = 400
# Tasks target about 20 sessions each; allow headroom for uneven hash partitioning.
MAX_SESSIONS_PER_TASK = 45
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def heavy_dir(tmp_path, monkeypatch):
    """Write synthetic 1 KB sessions, heavily skewed towards one game and with some duplicates."""
    monkeypatch.setattr(bounded, "MAX_TASK_BYTES", 22_000, raising=False)
    trials = [{"acc": 1, "item": "x" * 1000}]
    rows = [
        session(
            n,
            trials,
            user_id=n % 2,
            game_id=1 if n % 25 else 2,
            project_id=1,
            game_duration=n,
        )
        for n in range(N_SESSIONS)
    ]
    return write_tables(
        tmp_path / "data",
        game_sessions=rows + rows[:5] + rows[:1] * 15,
        participants=[
            {"user_id": 0, "school": "Velmora"},
            {"user_id": 1, "school": "Velmora Lab", "grade": "2024 intake"},
        ],
        projects=[(1, "Spring", 1, "Battery A")],
        games=[make_game(1), make_game(2)],
    )


def assert_write_tasks_within_limit(output_dir, n_sessions):
    """Check total and per-task row counts, using the task number in each part file's name."""
    rows_per_task = Counter()
    for path in output_dir.rglob("part-*.parquet"):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert rows_per_task.total() == n_sessions
    assert max(rows_per_task.values()) <= MAX_SESSIONS_PER_TASK


@pytest.mark.parametrize("max_broadcast_rows", [0, 10**6])
def test_extraction_splits_skewed_game_across_tasks(
    spark, heavy_dir, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    cohorts.extract_sessions(spark, heavy_dir, f"{tmp_path}/out")
    assert_write_tasks_within_limit(tmp_path / "out/sessions", N_SESSIONS)


def test_validation_splits_skewed_game_across_tasks(spark, heavy_dir, tmp_path):
    sessions.validate_sessions(spark, heavy_dir, f"{tmp_path}/out")
    assert_write_tasks_within_limit(tmp_path / "out/sessions", N_SESSIONS)


def test_audit_splits_large_payloads_across_tasks(spark, heavy_dir, tmp_path):
    sessions.payload_audit(spark, heavy_dir, f"{tmp_path}/out")
    assert_write_tasks_within_limit(tmp_path / "out/sessions", N_SESSIONS)


def test_deduplicates_hot_key_with_large_payloads_within_task_limit(
    spark, heavy_dir, small_tasks
):
    deduplicated_df = Uploads.read(spark, heavy_dir).distinct()
    session_ids, partition_ids = zip(
        *deduplicated_df.select("session_id", spark_partition_id()).collect()
    )
    assert sorted(session_ids) == list(range(N_SESSIONS))
    assert max(Counter(partition_ids).values()) <= MAX_SESSIONS_PER_TASK


@pytest.mark.parametrize(
    ("max_broadcast_rows", "n_copies"), [(10**6, 2), (0, 2), (10**6, 300)]
)
def test_score_cleaning_is_split_across_tasks(
    spark, monkeypatch, max_broadcast_rows, n_copies
):
    """Use synthetic scores for 20 users (even IDs completed), with the first score duplicated."""
    monkeypatch.setattr(bounded, "MAX_TASK_BYTES", 1_500)
    monkeypatch.setattr(bounded, "MAX_GROUP_ROWS", 100)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = [
        (n, n % 20, 1, "Game G1x", NOON, "nc", n / 2 if n % 7 else None)
        for n in range(800)
    ]
    scores_df = table(spark, "index_scores", rows + rows[:1] * n_copies).coalesce(1)
    completed_users_df = spark.range(0, 20, 2).toDF("user_id")

    def confirm_spy(user_set, merged_df, source):
        rows_per_task.update(
            row[0] for row in merged_df.select(spark_partition_id()).collect()
        )
        return original_confirm(user_set, merged_df, source)

    rows_per_task = Counter()
    original_confirm = UserSet.confirm
    monkeypatch.setattr(UserSet, "confirm", confirm_spy)
    cleaned_df = occasions.clean_single_occasion_scores(
        scores_df, completed_users_df, table(spark, "games", [make_game(1)])
    )
    actual = sorted(cleaned_df.select("attempt_id", "score").collect())
    assert actual == [(row[0], row[-1]) for row in rows[::2]]
    assert max(rows_per_task.values()) <= MAX_SESSIONS_PER_TASK
