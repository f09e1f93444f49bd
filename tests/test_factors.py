import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from mindgauge.kernels import adequacy, clustering, factoring, iteration, scaling
from mindgauge.operators import factors
from mindgauge.operators.ability_profiles import score_factors
from mindgauge.plans.literature import queries as literature
from mindgauge.plans.statements import load_statement
from mindgauge.plans.structure import queries as structure
from tests.builders import correlations, make_df, profiles
from tests.compare import assert_same_rows, run_sql

GROUP_COLS = ["cohort"]
ONE_FACTOR_CORR = [[1, 0.56, 0.48], [0.56, 1, 0.42], [0.48, 0.42, 1]]
INDEFINITE_CORR = [[1, 0.9, -0.9], [0.9, 1, 0.9], [-0.9, 0.9, 1]]
CORR_WITH_NAN = [[1, 0.5, np.nan], [0.5, 1, 0.2], [np.nan, 0.2, 1]]
CORR_MATRICES = {
    "triad": ONE_FACTOR_CORR,
    "indefinite": INDEFINITE_CORR,
    "undefined": CORR_WITH_NAN,
}

# Three group factors with four variables each, all loading on one general factor.
PATTERN_MATRIX = np.kron(np.diag([0.8, 0.7, 0.6]), np.ones((4, 1)))
GENERAL_FACTOR_LOADINGS = np.array([0.7, 0.6, 0.5])


def with_unit_diagonal(matrix):
    return matrix - np.diag(np.diag(matrix) - 1)


FACTOR_CORR = with_unit_diagonal(
    np.outer(GENERAL_FACTOR_LOADINGS, GENERAL_FACTOR_LOADINGS)
)
MODEL_IMPLIED_CORR = with_unit_diagonal(PATTERN_MATRIX @ FACTOR_CORR @ PATTERN_MATRIX.T)


def pivot_to_matrix(pdf, index_col, pivot_col, value_col):
    return pdf.pivot(index=index_col, columns=pivot_col, values=value_col).to_numpy(
        dtype=float
    )


def assert_model_is_optimal(model, corr, name="variable"):
    """Assert that neither principal-axis iterations nor small rotations improve the model."""
    pattern = pivot_to_matrix(model, name, "factor", "loading")
    factor_corr = np.stack(model.groupby("factor")["factor_r"].first())
    common_cov = pattern @ factor_corr @ pattern.T
    k = pattern.shape[1]
    refitted = common_cov
    for _ in range(200):
        eigvals, eigvecs = np.linalg.eigh(
            corr - np.diag(np.maximum(1 - np.diag(refitted), 0.005))
        )
        refitted = (eigvecs[:, -k:] * eigvals[-k:]) @ eigvecs[:, -k:].T
    np.testing.assert_allclose(refitted, common_cov, atol=1e-5)

    def quartimin(loadings):
        return sum(np.sum(a**2 * b**2) for a, b in combinations(loadings.T, 2))

    axes = np.linalg.cholesky(factor_corr)
    for noise in np.random.default_rng(0).normal(scale=1e-3, size=(50, k, k)):
        rotated = (axes + noise) / np.linalg.norm(axes + noise, axis=1, keepdims=True)
        assert (
            quartimin(pattern @ axes @ np.linalg.inv(rotated))
            >= quartimin(pattern) - 1e-9
        )

    assert (pattern.sum(axis=0) > 0).all() and (
        np.diff((pattern**2).sum(axis=0)) <= 0
    ).all()
    per_variable = model.groupby(name).first()
    np.testing.assert_allclose(per_variable["communality"], np.diag(common_cov))
    np.testing.assert_allclose(
        per_variable["complexity"], (pattern**2).sum(1) ** 2 / (pattern**4).sum(1)
    )
    dominant = model[model["is_dominant"]].sort_values(name)["factor"]
    assert list(dominant) == list(np.abs(pattern).argmax(axis=1) + 1)


def load_selected_scores(data_dir):
    """Return selected scores as a user-by-variable table, including unreliable variables."""
    scores = (
        run_sql(load_statement("pool_variants"), data_dir)
        .to_pandas()
        .query("is_chosen")
    )
    scores["variable"] = scores["game_name"] + "." + scores["index_name"]
    return scores.dropna(subset="score").pivot(
        index="user_id", columns="variable", values="score"
    )


def naive_kmo(corr):
    precision = np.linalg.inv(corr)
    partial_ss = (
        precision**2 / np.outer(np.diag(precision), np.diag(precision))
    ).sum(axis=0) - 1
    corr_ss = (corr**2).sum() - 1
    return corr_ss / (corr_ss + partial_ss)


def naive_clustering(points):
    """Return complete-linkage subtrees in merge order and the cut with the best silhouette."""

    def distance(a, b):
        return math.dist(points[a], points[b])

    def silhouette(point, cluster, cut):
        if len(cluster) == 1:
            return 0
        intra = sum(distance(point, other) for other in cluster) / (len(cluster) - 1)
        inter = min(
            sum(distance(point, other) for other in c) / len(c)
            for c in cut
            if c != cluster
        )
        return (inter - intra) / max(intra, inter)

    cut, subtrees, scored_cuts = [(n,) for n in range(len(points))], [], []
    while len(cut) > 1:
        height, a, b = min(
            (max(distance(x, y) for x in a for y in b), a, b)
            for a, b in combinations(cut, 2)
        )
        cut = sorted([c for c in cut if c not in (a, b)] + [tuple(sorted(a + b))])
        subtrees.append((height, a + b))
        if 2 <= len(cut) <= 10:
            scored_cuts.append(
                (sum(silhouette(p, c, cut) for c in cut for p in c), -len(cut), cut)
            )
    return subtrees, max(scored_cuts)[2]


def assert_matches_naive_clustering(pdf, name, points):
    subtrees, cut = naive_clustering(points)
    names = list(pdf[name])
    leaf_order = list(pdf["leaf_order"])
    assert sorted(leaf_order) == list(range(1, len(points) + 1))
    for _, members in subtrees:
        assert np.ptp([leaf_order[member] for member in members]) == len(members) - 1
    expected_labels = {
        names[member]: names[cluster[0]] for cluster in cut for member in cluster
    }
    assert dict(zip(names, pdf["cluster_name"])) == expected_labels
    return subtrees


def test_matrix_diagnostics_and_bartlett_sphericity(spark):
    corr_df = correlations(spark, CORR_MATRICES | {"single": [[1]]})
    result_df = factors.matrix_diagnostics(corr_df, GROUP_COLS).join(
        factors.bartlett_test(corr_df, GROUP_COLS), GROUP_COLS
    )
    assert_same_rows(
        result_df.collect(),
        [
            (
                "triad",
                100,
                3,
                np.linalg.eigvalsh(ONE_FACTOR_CORR)[0],
                True,
                66.308565,
                3,
                0,
            ),
            ("indefinite", 100, 3, -0.8, False, None, 3, None),
            ("undefined", 100, 3, None, False, None, 3, None),
            ("single", 100, 1, 1, True, None, 0, None),
        ],
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    ("critical", "df"),
    [(3.841459, 1), (5.991465, 2), (11.070498, 5), (1074.679449, 1000)],
)
def test_chi_square_tail_at_five_percent_critical_values(critical, df):
    assert adequacy.chi_square_tail(critical, df) == pytest.approx(0.05, abs=1e-7)


def test_kmo_and_adequacy_screening(spark):
    corr_df = correlations(spark, CORR_MATRICES)
    kmo_df = factors.kmo(corr_df, GROUP_COLS)
    expected = [
        ("triad", f"v0{n}", msa, 0.671804)
        for n, msa in enumerate([0.638004, 0.665823, 0.731545])
    ]
    assert_same_rows(kmo_df.dropna().collect(), expected, tolerance=1e-6)
    screened_df = factors.screen_by_adequacy(corr_df, GROUP_COLS, cutoff=0.65)
    assert dict(screened_df.groupBy(GROUP_COLS).count().collect()) == {
        "triad": 4,
        "indefinite": 9,
        "undefined": 9,
    }
    assert (
        factors.screen_by_adequacy(corr_df, GROUP_COLS, cutoff=0.9)
        .where("cohort = 'triad'")
        .isEmpty()
    )


def test_one_factor_efa_of_three_variables_matches_closed_form(spark):
    model = factors.efa(
        correlations(spark, CORR_MATRICES), GROUP_COLS, [1, 2]
    ).toPandas()
    assert set(zip(model["cohort"], model["n_factors"])) == {
        ("triad", 1),
        ("indefinite", 1),
    }
    triad = model[model["cohort"] == "triad"].sort_values("variable")
    np.testing.assert_allclose(triad["loading"], [0.8, 0.7, 0.6], atol=1e-6)


def test_recovers_known_factor_structure(spark):
    corr_df = correlations(spark, {"all": MODEL_IMPLIED_CORR}, n_cases=1000)
    model = factors.efa(corr_df, GROUP_COLS, [3]).toPandas()
    np.testing.assert_allclose(
        pivot_to_matrix(model, "variable", "factor", "loading"),
        PATTERN_MATRIX,
        atol=1e-4,
    )
    np.testing.assert_allclose(
        np.stack(model.groupby("factor")["factor_r"].first()), FACTOR_CORR, atol=1e-4
    )

    criteria = {
        row["n_factors"]: row
        for row in factors.compare_factor_counts(corr_df, GROUP_COLS).collect()
    }
    assert sorted(criteria) == list(range(1, 8))
    assert criteria[3]["best_by"] == ["bic", "ebic", "map_value", "sabic"]
    perfect_fit = (
        33,
        -33 * math.log(1000),
        -33 * math.log(1002 / 24),
        -33 * math.log(1000),
    )
    assert criteria[3][2:6] == pytest.approx(perfect_fit)

    bifactor = (
        factors.bifactor_omega(corr_df, GROUP_COLS).toPandas().sort_values("variable")
    )
    np.testing.assert_allclose(
        bifactor["general_loading"], PATTERN_MATRIX @ GENERAL_FACTOR_LOADINGS, atol=1e-4
    )
    group_loadings = PATTERN_MATRIX * np.sqrt(1 - GENERAL_FACTOR_LOADINGS**2)
    np.testing.assert_allclose(
        np.stack(bifactor["group_loadings"]), group_loadings, atol=1e-4
    )
    variances = (PATTERN_MATRIX @ GENERAL_FACTOR_LOADINGS).sum() ** 2, (
        PATTERN_MATRIX @ FACTOR_CORR @ PATTERN_MATRIX.T
    ).sum()
    np.testing.assert_allclose(
        bifactor[["omega_h", "omega_total"]].iloc[0] * MODEL_IMPLIED_CORR.sum(),
        variances,
        rtol=1e-4,
    )


def test_criteria_for_misspecified_model_match_manual_calculation():
    corr = with_unit_diagonal(np.full((4, 4), 0.5))
    loadings = np.zeros((4, 1))
    criteria = adequacy.information_criteria(corr, loadings, n=101, df=2)
    chi_square = (100 - 13 / 6 - 2 / 3) * -math.log(2.5 * 0.5**3)
    assert criteria["bic"] == pytest.approx(chi_square - 2 * math.log(101))
    assert criteria["ebic"] == pytest.approx(101 * 12 * 0.25 - 2 * math.log(101))
    assert adequacy.velicer_map(corr, 1) == pytest.approx(1 / 9)


@pytest.mark.parametrize(
    "upper", [(0.7, 0.6, 0.2), (0.3, 0.2, -0.1), (-0.2, -0.3, -0.25)]
)
def test_second_order_loadings_minimize_loss_within_bounds(upper):
    def loss(a, b, c):
        return (
            (a * b - upper[0]) ** 2 + (a * c - upper[1]) ** 2 + (b * c - upper[2]) ** 2
        )

    factor_corr = np.array(
        [[1, upper[0], upper[1]], [upper[0], 1, upper[2]], [upper[1], upper[2], 1]]
    )
    loadings = factoring.second_order_loadings(factor_corr)
    assert np.abs(loadings).max() <= 1 and loadings.sum() > 0
    assert (
        loss(*loadings)
        <= loss(*np.meshgrid(*[np.linspace(-1, 1, 101)] * 3)).min() + 1e-12
    )


def test_spline_mds_recovers_distances_after_monotone_transform():
    expected = clustering.pairwise_distances(
        np.random.default_rng(3).normal(size=(15, 2))
    )
    with_spline, without_spline = (
        scaling.fit_mds(np.sqrt(expected), 2, spline) for spline in (True, False)
    )
    actual = clustering.pairwise_distances(with_spline.coordinates)
    assert np.corrcoef(actual.ravel(), expected.ravel())[0, 1] > 0.9999
    assert with_spline.stress < 0.005 < 0.1 < without_spline.stress


def test_structure_report_writes_diagnostics_and_fits_optimal_models(
    spark, larger_data_dir, tmp_path
):
    loadings = structure.factor_structure_report(
        spark, larger_data_dir, str(tmp_path)
    ).toPandas()
    pairs = run_sql(load_statement("cohort_correlations"), larger_data_dir).to_pandas()
    models = loadings.groupby(["cohort", "n_factors"])
    assert set(models.groups) == {
        (cohort, k) for cohort in ("whole", "main") for k in (3, 6, 9)
    }
    for (cohort, _), model in models:
        assert_model_is_optimal(
            model,
            pivot_to_matrix(
                pairs[pairs["cohort"] == cohort], "variable_x", "variable_y", "r"
            ),
        )
    reports = "guessing_shares outlier_counts descriptives reliability removed_indices correlations"
    for stage in [
        *reports.split(),
        "factorability",
        "sampling_adequacy",
        "factor_counts",
    ]:
        assert not spark.read.parquet(f"{tmp_path}/{stage}").isEmpty()


def test_kernels_raise_on_non_convergence(monkeypatch):
    monkeypatch.setattr(iteration, "MAX_STEPS", 1)
    corr = with_unit_diagonal(PATTERN_MATRIX @ FACTOR_CORR @ PATTERN_MATRIX.T)
    for fit in (
        lambda: factoring.fit_minres(corr, 2),
        lambda: factoring.oblimin(PATTERN_MATRIX + 0.1),
        lambda: factoring.second_order_loadings(FACTOR_CORR),
        lambda: scaling.fit_mds(np.sqrt(1 - corr), 2, spline=True),
    ):
        with pytest.raises(ArithmeticError, match="did not converge"):
            fit()


@pytest.mark.parametrize("n_cases", [4, 8])
def test_factors_beyond_matrix_rank_have_zero_loadings(n_cases):
    corr = np.corrcoef(np.random.default_rng(0).normal(size=(22, n_cases)))
    pattern, factor_corr = factoring.oblimin(factoring.fit_minres(corr, 9), starts=3)
    assert pattern.any(axis=0).sum() == n_cases - 1
    np.testing.assert_allclose(pattern @ factor_corr @ pattern.T, corr, atol=0.01)


def test_drops_variable_with_most_undefined_correlations_first(spark):
    screened = factors.screen_by_overlap(
        correlations(spark, CORR_MATRICES), GROUP_COLS
    ).toPandas()
    variables = screened.groupby("cohort")["variable_x"].agg(set)
    assert variables["undefined"] == {"v01", "v02"} and len(screened) == 9 + 9 + 4


def test_oblique_factor_summary_matches_manual_calculation(spark):
    pattern = {"b": [0.5, 0.0], "a": [0.5, 0.2], "c": [-0.8, 0.0]}
    factor_corr = [[1, 0.5], [0.5, 1]]
    rows = [
        (2, name, k + 1, row[k], factor_corr[k])
        for name, row in pattern.items()
        for k in (0, 1)
    ]
    schema = "n_factors int, variable string, factor int, loading double, factor_r array<double>"
    loadings_df = factors.dominant_loadings(make_df(spark, rows, schema), [])
    assert_same_rows(
        factors.summarize_factors(loadings_df, []).collect(),
        [
            (
                2,
                1,
                3,
                1.19,
                1.19 / 3,
                1.19 / 1.28,
                ["c", "a", "b"],
                [-0.8, 0.5, 0.5],
                3,
                False,
            ),
            (2, 2, 3, 0.09, 0.09 / 3, 0.09 / 1.28, [], [], 0, True),
        ],
    )


def test_factor_scores_match_regression_on_observed_variables(spark):
    rng = np.random.default_rng(0)
    scores = pd.DataFrame(rng.normal(5, 3, (30, 12))).mask(rng.random((30, 12)) < 0.5)
    common_cov = PATTERN_MATRIX @ FACTOR_CORR @ PATTERN_MATRIX.T
    loadings_df = factors.efa(
        correlations(spark, {"all": with_unit_diagonal(common_cov)}), GROUP_COLS, [3]
    )
    actual = score_factors(profiles(spark, scores.to_numpy()), loadings_df).toPandas()
    for user_id, z in enumerate(((scores - scores.mean()) / scores.std()).to_numpy()):
        observed = ~np.isnan(z)
        user_scores = actual[actual["user_id"] == user_id].sort_values("factor")
        weighted = np.linalg.solve(
            with_unit_diagonal(common_cov)[np.ix_(observed, observed)], z[observed]
        )
        np.testing.assert_allclose(
            user_scores["score"],
            FACTOR_CORR @ PATTERN_MATRIX[observed].T @ weighted,
            atol=1e-4,
        )
        assert set(user_scores["n_variables"]) == {observed.sum()}


def test_unscreened_report_keeps_all_adequate_variables(
    spark, larger_data_dir, tmp_path
):
    loadings = structure.unscreened_factor_report(
        spark, larger_data_dir, str(tmp_path)
    ).toPandas()
    corr = load_selected_scores(larger_data_dir).corr()
    is_adequate = naive_kmo(corr) >= 0.5
    dropped = spark.read.parquet(f"{tmp_path}/dropped_variables").toPandas()["variable"]
    assert sorted(dropped) == list(corr.index[~is_adequate])
    corr = corr.loc[is_adequate, is_adequate].to_numpy()
    assert set(loadings["n_factors"]) == {3, 7, 9}
    for _, model in loadings.groupby("n_factors"):
        assert_model_is_optimal(model, corr)

    ranking = (
        structure.one_factor_ranking(spark, larger_data_dir)
        .toPandas()
        .sort_values("variable")
    )
    loading = ranking["loading"].to_numpy()
    np.testing.assert_allclose(
        (corr - with_unit_diagonal(np.outer(loading, loading))) @ loading, 0, atol=1e-6
    )
    assert list(ranking["loading_rank"]) == list(
        ranking["loading"].rank(ascending=False)
    )


def test_loading_profile_clusters_match_brute_force(spark, data_dir):
    models = (
        structure.loading_profile_clusters(spark, data_dir)
        .toPandas()
        .groupby(["cohort", "n_factors"])
    )
    assert len(models) >= 3
    for _, clusters in models:
        clusters = clusters.sort_values("variable")
        assert_matches_naive_clustering(
            clusters, "variable", list(clusters["loadings"])
        )


@pytest.fixture(scope="module")
def map_pairs(larger_data_dir):
    return run_sql(load_statement("map_similarity_report"), larger_data_dir).to_pandas()


def test_map_clusters_match_brute_force(spark, larger_data_dir, map_pairs):
    clusters = (
        literature.map_clusters(spark, larger_data_dir)
        .toPandas()
        .sort_values("map_name")
    )
    subtrees = assert_matches_naive_clustering(
        clusters, "map_name", pivot_to_matrix(map_pairs, "map_x", "map_y", "r")
    )
    first_merge_heights = [
        next(height for height, members in subtrees if n in members)
        for n in range(len(clusters))
    ]
    np.testing.assert_allclose(clusters["merge_height"], first_merge_heights)


def test_map_factor_model_fits_rounded_correlations(spark, larger_data_dir, map_pairs):
    model = literature.map_factor_model(spark, larger_data_dir).toPandas()
    assert_model_is_optimal(
        model,
        pivot_to_matrix(map_pairs, "map_x", "map_y", "r_rounded"),
        name="map_name",
    )


def test_map_bifactor_loadings_reproduce_common_covariance(
    spark, larger_data_dir, map_pairs
):
    bifactor = (
        literature.map_bifactor_omega(spark, larger_data_dir)
        .toPandas()
        .sort_values("map_name")
    )
    corr = pivot_to_matrix(map_pairs, "map_x", "map_y", "r")
    loadings = np.column_stack(
        [bifactor["general_loading"], np.stack(bifactor["group_loadings"])]
    )
    efa_loadings = factoring.fit_minres(corr, 3, starts=30)
    np.testing.assert_allclose(
        loadings @ loadings.T, efa_loadings @ efa_loadings.T, atol=1e-5
    )
    np.testing.assert_allclose(
        bifactor["omega_h"], loadings[:, 0].sum() ** 2 / corr.sum()
    )


def test_map_layout_places_similar_maps_close_together(
    spark, larger_data_dir, map_pairs
):
    layout = (
        literature.map_layout(spark, larger_data_dir).toPandas().sort_values("map_name")
    )
    upper = np.triu_indices(len(layout), 1)
    distances = clustering.pairwise_distances(layout[["x", "y"]].to_numpy())[upper]
    assert (
        np.corrcoef(
            distances, pivot_to_matrix(map_pairs, "map_x", "map_y", "r")[upper]
        )[0, 1]
        < -0.7
    )
    assert 0 < layout["stress"].iloc[0] < 0.3
    assert layout["stress_share"].sum() == pytest.approx(1)


def test_map_factor_count_criteria_match_formulas(spark, larger_data_dir, map_pairs):
    criteria = (
        literature.map_factor_counts(spark, larger_data_dir)
        .toPandas()
        .set_index("n_factors")
    )
    corr = pivot_to_matrix(map_pairs, "map_x", "map_y", "r_rounded")
    n = map_pairs["n_voxels"].iloc[0]
    model = literature.map_factor_model(spark, larger_data_dir).toPandas()
    pattern = pivot_to_matrix(model, "map_name", "factor", "loading")
    common_cov = (
        pattern @ np.stack(model.groupby("factor")["factor_r"].first()) @ pattern.T
    )
    empirical_chi_square = n * np.sum((corr - with_unit_diagonal(common_cov)) ** 2)
    assert sorted(criteria.index) == list(range(1, 21))
    assert criteria.loc[4, "ebic"] == pytest.approx(
        empirical_chi_square - 272 * math.log(n)
    )
    assert "ebic" in criteria.loc[criteria["ebic"].idxmin(), "best_by"]


@pytest.mark.parametrize(
    ("factorability", "sampling", "keep_unreliable"),
    [
        (structure.factorability_tests, structure.sampling_adequacy, False),
        (structure.unscreened_factorability, structure.unscreened_adequacy, True),
    ],
)
def test_whole_cohort_diagnostics_match_brute_force(
    spark, larger_data_dir, factorability, sampling, keep_unreliable
):
    scores = load_selected_scores(larger_data_dir)
    if not keep_unreliable:
        reliable = run_sql(load_statement("screened_scores"), larger_data_dir)[
            "variable"
        ].unique()
        scores = scores[sorted(reliable.to_pylist())].dropna(how="all")
    (n, p), corr = scores.shape, scores.corr()
    actual = factorability(spark, larger_data_dir).where("cohort = 'whole'").first()
    chi_square = -(n - 1 - (2 * p + 5) / 6) * math.log(np.linalg.det(corr))
    expected = (
        "whole",
        n,
        p,
        np.linalg.eigvalsh(corr)[0],
        True,
        chi_square,
        p * (p - 1) // 2,
        0,
    )
    assert_same_rows([actual], [expected])

    kmo = (
        sampling(spark, larger_data_dir)
        .where("cohort = 'whole'")
        .orderBy("msa_rank")
        .toPandas()
    )
    msa = naive_kmo(corr).sort_values(ascending=False)
    assert list(kmo["variable"]) == list(msa.index)
    np.testing.assert_allclose(kmo["msa"], msa)
    assert list(kmo["adequacy"]) == list(
        np.select([msa < 0.5, msa < 0.6], ["drop", "low"], "ok")
    )
