"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from mindgauge.operators import bounded
from mindgauge.operators.cohorts import filter_cohort
from mindgauge.operators.extracts import extract_sessions
from mindgauge.operators.outliers import flag_iqr_outliers
from mindgauge.plans.design import DEFAULT
from mindgauge.plans.scores import queries as scores
from mindgauge.plans.screening import queries as screening
from mindgauge.plans.sessions import queries as sessions
from mindgauge.plans.sessions.uploads import Uploads, deduplicate_sessions
from mindgauge.sources.tables import ParquetTables


@pytest.fixture
def operators(capsys):
    """Return a function that lists a DataFrame's physical plan operators with their details."""

    def get_operators(df, prefix=""):
        df.explain("formatted")
        nodes = re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]
        return [node for node in nodes if node.startswith(prefix)]

    return get_operators


@pytest.mark.parametrize(
    "query",
    [
        scores.score_sessions,
        scores.split_half_scores,
        sessions.validation_funnel,
        sessions.device_screen,
    ],
)
def test_payloads_are_parsed_once_in_the_jvm_and_trials_never_shuffled(
    spark, data_dir, operators, configure, query
):
    configure({"spark.sql.files.maxPartitionBytes": "512"})
    plan = operators(query(spark, data_dir))
    assert sum(node.count("from_json") for node in plan) == 1
    assert not any("Python" in node or "Arrow" in node for node in plan)
    parse_index = next(i for i, node in enumerate(plan) if "from_json" in node)
    assert sum(node.startswith("Exchange") for node in plan[:parse_index]) == 1
    downstream_shuffles = [
        node for node in plan[parse_index:] if node.startswith("Exchange")
    ]
    assert not any(
        "game_data" in node or "trials" in node for node in downstream_shuffles
    )


def test_outdated_sessions_are_filtered_before_shuffle(spark, data_dir, operators):
    plan = operators(scores.score_sessions(spark, data_dir))
    shuffle_index = next(
        i for i, node in enumerate(plan) if node.startswith("Exchange")
    )
    assert not any("latest_major" in node for node in plan[shuffle_index:])


@pytest.mark.parametrize("max_broadcast_rows", [100, 10**6])
def test_payloads_are_shuffled_once_before_write(
    spark, larger_data_dir, operators, configure, monkeypatch, max_broadcast_rows
):
    """The lower row limit allows broadcasting the games table but not the user list."""
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    extract_df = extract_sessions(
        ParquetTables(spark, larger_data_dir), DEFAULT.cohorts
    )
    assert bool(operators(extract_df, "Window")) == (max_broadcast_rows == 100)
    for output_df in (extract_df, Uploads.read(spark, larger_data_dir).routed()):
        assert (
            sum("game_data" in node for node in operators(output_df, "Exchange")) == 1
        )


def test_version_screen_prunes_payload_column(spark, data_dir, operators):
    assert not any(
        "game_data" in scan
        for scan in operators(sessions.version_screen(spark, data_dir), "Scan")
    )


def test_pairing_uses_one_shuffle_and_one_sort(spark, data_dir, operators):
    pairs_df = screening.pair_occasions(spark, data_dir)
    assert (len(operators(pairs_df, "Exchange")), len(operators(pairs_df, "Sort"))) == (
        1,
        1,
    )


def test_outliers_in_skewed_groups_are_flagged_without_shuffle(
    spark, data_dir, operators, small_tasks
):
    flagged_df = flag_iqr_outliers(
        ParquetTables(spark, data_dir)["index_scores"], ["game_id"], "score"
    )
    assert not operators(flagged_df, "Exchange") and not operators(flagged_df, "Window")


def test_cohort_filters_are_pushed_down(spark, data_dir, operators):
    users_df = filter_cohort(
        ParquetTables(spark, data_dir)["participants"], "participants", DEFAULT.cohorts
    )
    (scan,) = operators(users_df, "Scan")
    assert "In(school" in scan.partition("PushedFilters")[2]


def test_large_table_deduplication_aggregates_before_shuffle(spark, operators):
    n_partitions = 2 * spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=n_partitions).selectExpr(
        "id % 3 AS session_id", "string(id)"
    )
    node_types = [node.split()[0] for node in operators(deduplicate_sessions(df, df))]
    assert node_types.count("Exchange") == 1
    assert (
        node_types.index("HashAggregate") < node_types.index("Exchange")
        and "Sort" not in node_types
    )
