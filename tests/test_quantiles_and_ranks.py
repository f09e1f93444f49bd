import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from mindgauge.operators import bounded, ranking
from mindgauge.operators.quantiles import compute_exact_quantiles, with_quantiles
from mindgauge.operators.members import UserSet, filter_by_users
from tests.builders import make_df
from tests.compare import assert_same_rows

PROBABILITIES = [0.0, 0.25, 0.5, 0.9, 1.0]
QUANTILE_SPECS = {f"q{i}": ("x", p) for i, p in enumerate(PROBABILITIES)}


def make_grouped_df(spark, groups):
    return make_df(
        spark,
        [(g, x) for g, values in groups.items() for x in values],
        "g string, x double",
    )


def generate_edge_case_groups():
    rng = np.random.default_rng(1)
    return {
        "normal": rng.normal(size=5000).tolist(),
        "narrow": (1e9 + rng.random(5000) * 1e-4).tolist(),
        "nested": [1 + 10.0 ** -(n % 15) * rng.random() for n in range(3000)],
        "wild": [*rng.normal(size=200), 1e300, -1e300, 5e-324],
        "ties": [0.0] * 1000 + [-0.0] * 500 + [1.0] * 499 + [2.0],
        "one": [4.5],
        None: [1.0, 2.0, None, math.nan, math.inf],
    }


def expected_quantiles(groups):
    finite = {
        g: [x for x in values if x is not None and math.isfinite(x)]
        for g, values in groups.items()
    }
    return [
        (g, *np.quantile(values, PROBABILITIES).tolist())
        for g, values in finite.items()
    ]


def test_histogram_passes_compute_exact_quantiles(spark):
    actual_df = compute_exact_quantiles(
        make_grouped_df(spark, generate_edge_case_groups() | {"void": [None]}),
        ["g"],
        QUANTILE_SPECS,
    )
    assert_same_rows(
        actual_df.collect(),
        expected_quantiles(generate_edge_case_groups()),
        tolerance=1e-15,
    )


@pytest.mark.parametrize("groups_are_small", [True, False])
def test_both_strategies_add_same_quantiles_to_every_row(spark, groups_are_small):
    result_df = with_quantiles(
        make_grouped_df(spark, generate_edge_case_groups()),
        ["g"],
        QUANTILE_SPECS,
        groups_are_small,
    )
    actual = result_df.groupBy("g", *QUANTILE_SPECS).count().collect()
    expected = [
        (*row, len(generate_edge_case_groups()[row[0]]))
        for row in expected_quantiles(generate_edge_case_groups())
    ]
    assert_same_rows(actual, expected, tolerance=1e-15)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=30),
        min_size=10,
        max_size=20,
    )
)
def test_quantiles_match_numpy_for_arbitrary_groups(spark, samples):
    groups = {str(n): values for n, values in enumerate(samples)}
    actual_df = compute_exact_quantiles(
        make_grouped_df(spark, groups), ["g"], QUANTILE_SPECS
    )
    assert_same_rows(actual_df.collect(), expected_quantiles(groups), tolerance=1e-12)


def test_skewed_group_with_ties_is_numbered_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(600_000).selectExpr(
        "id", "if(id % 10 = 0, NULL, 'hot') AS g", "hash(id) % 2 AS x"
    )
    numbered_df = ranking.add_row_numbers(df, ["g"], ["x", "id"], "position", "size")
    assert len(numbered_df.inputFiles()) > 2
    checks_df = numbered_df.selectExpr(
        "position = row_number() OVER (PARTITION BY g ORDER BY x, id) AS in_order",
        "size = count(*) OVER (PARTITION BY g) AS counted",
    )
    assert checks_df.where("in_order AND counted").count() == 600_000


def test_ties_get_average_fractional_rank(spark):
    ranked_df = ranking.add_fractional_rank(
        make_grouped_df(spark, {"a": [1, 2, 2, 3, None], "b": [2]}), ["g"], "x"
    )
    expected = [
        ("a", 1, 0.25),
        ("a", 2, 0.625),
        ("a", 2, 0.625),
        ("a", 3, 1),
        ("a", None, None),
    ]
    assert_same_rows(ranked_df.collect(), [*expected, ("b", 2, 1)])


def test_ranks_variables_by_descending_value_then_name(spark):
    df = make_df(
        spark,
        [(0, "b", 1), (0, "a", 1), (0, "c", 2), (0, "d", None)],
        "g int, variable string, x int",
    )
    ranked_df = ranking.rank_variables(df, ["g"], col("x"), "place").select(
        "variable", "place"
    )
    assert dict(ranked_df.collect()) == {"c": 1, "a": 2, "b": 3, "d": None}


def test_unlisted_levels_sort_last(spark):
    df = make_grouped_df(spark, {"other": [1], "low": [2], None: [3], "high": [4]})
    ordered_df = ranking.order_by_levels(df, "g", ["high", "low"], then_by=["x"]).drop(
        "x"
    )
    assert list(map(tuple, ordered_df.collect())) == [
        ("high", 1),
        ("low", 2),
        ("other", 3),
        (None, 3),
    ]


def test_table_over_size_limit_is_computed_once_and_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 1_000)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    large_df = spark.range(50, numPartitions=5).mapInArrow(count_rows, "id bigint")
    materialized_df, is_small = bounded.materialize_and_check_size(large_df)
    assert (
        materialized_df.count(),
        row_counter.value,
        len(materialized_df.inputFiles()),
    ) == (50, 50, 5)
    assert not is_small
    cases = {"id": True, "repeat('x', 500)": False, "sequence(1, 99)": False}
    for expr, expected in cases.items():
        assert (
            bounded.materialize_and_check_size(
                spark.range(10).selectExpr(f"{expr} AS x")
            )[1]
            == expected
        )


def test_collect_distinct_levels_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="more than 5"):
        bounded.collect_distinct_levels(spark.range(6), "id", max_levels=5)


@pytest.mark.parametrize("n_wanted", [0, 3, 4])
def test_filter_by_keys_returns_same_rows_via_filter_or_join(spark, n_wanted):
    filtered_df = bounded.filter_by_keys(
        spark.range(9), spark.range(n_wanted), "id", max_listed=3
    )
    assert sorted(row["id"] for row in filtered_df.collect()) == list(range(n_wanted))


def test_shuffle_join_spreads_skewed_user_across_partitions(
    spark, configure, no_broadcasts
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr("id", "if(id < 2000, id % 2, id) AS user_id")
    filtered_df = filter_by_users(
        df, spark.range(0, 2100, 2).toDF("user_id"), source=df
    )
    assert sorted(row["id"] for row in filtered_df.collect()) == list(range(0, 2100, 2))
    assert (
        filtered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 300
    )


def test_user_set_too_large_to_broadcast_prefilters_rows_before_shuffle(
    spark, no_broadcasts
):
    user_set = UserSet(spark.range(0, 50_000, 5).toDF("user_id"))
    candidate_ids = {
        user_id
        for (user_id,) in user_set.sift(spark.range(50_000).toDF("user_id")).collect()
    }
    assert (
        not user_set.is_small
        and candidate_ids >= set(range(0, 50_000, 5))
        and len(candidate_ids) < 10_050
    )
