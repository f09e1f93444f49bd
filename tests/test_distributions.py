import math
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest

from mindgauge.functions.normal import normal_quantile, normal_upper_tail
from mindgauge.operators import distributions, outliers, transforms
from mindgauge.plans.screening import queries
from mindgauge.plans.statements import load_statement
from tests.builders import make_df, read_rows
from tests.compare import assert_same_rows, run_sql

NORMAL_INV_CDF = NormalDist().inv_cdf


def series(spark, **groups):
    return make_df(
        spark,
        [(g, x) for g, values in groups.items() for x in values],
        "g string, x double",
    )


def test_normal_functions_are_accurate_to_double_precision(spark):
    probabilities = [1e-300, 1e-12, 0.001, 0.07, 0.08, 0.5, 0.9, 0.999999]
    quantiles_df = series(spark, p=[*probabilities, 0, 1]).selectExpr(
        "x", normal_quantile("x")
    )
    expected = [(0, None), (1, None), *((p, NORMAL_INV_CDF(p)) for p in probabilities)]
    assert_same_rows(quantiles_df.collect(), expected, tolerance=1e-14)
    tails_df = series(spark, z=[0, 0.3, 1, 2.5, 6, 50]).selectExpr(
        "x", normal_upper_tail("x")
    )
    for z, tail in tails_df.collect():
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=0, abs=1e-15)


def test_moments_are_standardised_by_sample_stddev(spark):
    df = series(
        spark, skewed=[1, 2, 3, 4, 100], flat=[0.1] * 30, one=[7], none=[None, math.nan]
    )
    assert_same_rows(
        distributions.describe_indices(df.repartition(7), ["g"], "x").collect(),
        [
            ("skewed", 5, 0, 22, 43.617657, 1, 100, 1.071550, -0.922101, "highly"),
            ("flat", 30, 0, 0.1, 0, 0.1, 0.1, None, None, "acceptable"),
            ("one", 1, 0, 7, None, 7, 7, None, None, "acceptable"),
            ("none", 0, 2, None, None, None, None, None, None, "acceptable"),
        ],
        tolerance=1e-6,
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    flagged_df = outliers.flag_iqr_outliers(
        series(spark, a=[-1, 2, 3, 4, 7.1, None]), ["g"], "x"
    )
    flags = dict(flagged_df.select("x", "is_outlier").collect())
    assert flags == {-1: False, 2: False, 3: False, 4: False, 7.1: True, None: None}


def test_histogram_assigns_edge_values_to_upper_bin_and_keeps_empty_bins(spark):
    histogram_df = distributions.histogram(
        series(spark, a=[0, 0.2, 0.3, None], b=[5, 5]), ["g"], "x", bins=3
    )
    assert_same_rows(
        histogram_df.drop("bin_from", "bin_to").collect(),
        [("a", 1, 1), ("a", 2, 0), ("a", 3, 2), ("b", 1, 2), ("b", 2, 0), ("b", 3, 0)],
    )


def test_transform_skewed_reflects_by_occasion_max_and_returns_null_when_undefined(
    spark,
):
    scores = [(0, 0), (0, 3), (0, None), (0, 4), (9, 4)]
    rows = [
        (method, "nc", method, True, *pair)
        for method in ("reflect_sqrt", "log")
        for pair in scores
    ]
    rows += [("even", "nc", "log", True, x, x) for x in (1, 2, 3)]
    schema = """game_name string, index_name string, skew_fix string, reversed boolean,
        test double, retest double"""
    paired_df = make_df(spark, rows, schema)
    transformed_df = transforms.transform_skewed(
        paired_df, transforms.compute_series_shapes(paired_df)
    )
    expected_reflected = [
        (-3, -2, 3),
        (-3, -1, 3),
        (-3, None, 3),
        (-3, 0, 3),
        (0, 0, 0),
    ]
    expected_log = [(None, None, None)] * 2 + [
        (None, math.log10(x), None) for x in (3, 4)
    ]
    expected_log += [(math.log10(9), math.log10(4), -math.log10(9))]
    assert_same_rows(
        transformed_df.select("game_name", "test", "retest", "score").collect(),
        [("reflect_sqrt", *row) for row in expected_reflected]
        + [("log", *row) for row in expected_log],
    )


def test_qq_points_match_brute_force(spark, dirty_dir):
    variants = defaultdict(list)
    for row in run_sql(load_statement("pool_variants"), dirty_dir).to_pylist():
        if row["test"] is not None:
            key = row["game_name"], row["index_name"], row["index_type"]
            variants[key].append((row["test"], row["user_id"]))
    expected = []
    for key, points in variants.items():
        n = len(points)
        a = 3 / 8 if len(points) <= 10 else 1 / 2
        q1, q3 = np.quantile([x for x, _ in points], [0.25, 0.75])
        for rank, (x, user_id) in enumerate(sorted(points), 1):
            z = NORMAL_INV_CDF((rank - a) / (n + 1 - 2 * a))
            qq_line = q1 + (q3 - q1) * (z - NORMAL_INV_CDF(0.25)) / (
                NORMAL_INV_CDF(0.75) - NORMAL_INV_CDF(0.25)
            )
            expected.append((*key, rank, user_id, x, z, qq_line))
    assert_same_rows(queries.qq_points(spark, dirty_dir).collect(), expected)


def test_small_groups_use_blom_plotting_positions(spark):
    df = make_df(spark, [("a", n, n) for n in range(3)], "g string, id int, x double")
    first_point = (
        distributions.qq_points(df, ["g"], "x", "id").where("sort_no = 1").first()
    )
    assert first_point["theoretical"] == pytest.approx(NORMAL_INV_CDF(0.625 / 3.25))


@pytest.fixture(scope="module")
def archive(dirty_dir):
    scores = defaultdict(dict)
    for row in read_rows(dirty_dir, "index_scores"):
        if row["score"] is not None and math.isfinite(row["score"]):
            scores[row["game_id"], row["index_name"]][row["attempt_id"]] = row["score"]
    return {key: sorted(by_attempt.values()) for key, by_attempt in scores.items()}


def assert_near_quantile(value, sorted_values, p):
    n = len(sorted_values)
    min_rank = max(math.floor((p - 0.001) * n), 1)
    max_rank = min(math.ceil((p + 0.001) * n + 1), n)
    assert sorted_values[min_rank - 1] <= value <= sorted_values[max_rank - 1]


def test_approx_outlier_fences_reports_exact_outlier_counts(spark, dirty_dir, archive):
    rows = queries.approx_outlier_fences(spark, dirty_dir).collect()
    assert len(rows) == len(archive)
    for game_id, index_name, n, q1, q3, low, high, n_outliers in rows:
        sorted_scores = archive[game_id, index_name]
        assert_near_quantile(q1, sorted_scores, 0.25)
        assert_near_quantile(q3, sorted_scores, 0.75)
        assert (low, high) == pytest.approx((2.5 * q1 - 1.5 * q3, 2.5 * q3 - 1.5 * q1))
        assert n == len(sorted_scores)
        assert n_outliers == sum(
            not low - 1e-9 <= x <= high + 1e-9 for x in sorted_scores
        )


def test_approx_qq_grid_is_within_rank_error_bound(spark, dirty_dir, archive):
    rows = queries.approx_qq_grid(spark, dirty_dir).collect()
    assert len(rows) == 99 * len(archive)
    for game_id, index_name, pct, n, theoretical, observed in rows:
        assert n == len(archive[game_id, index_name])
        assert theoretical == pytest.approx(NORMAL_INV_CDF(pct / 100))
        assert_near_quantile(observed, archive[game_id, index_name], pct / 100)
