"""Correlation matrix analysis: sampling adequacy, factor models, clustering and MDS.

The input is an already aggregated table in `correlation_matrix` format. Each combination of matrix
and factor count is one group, fitted on an executor.
"""

import math
from collections.abc import Sequence
from typing import Literal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from mindgauge.functions.formulas import total
from mindgauge.kernels import adequacy, clustering, factoring, scaling
from mindgauge.operators.correlation import (
    CorrelationMatrix,
    apply_per_group,
    apply_per_matrix,
)
from mindgauge.sources.scratch import stash

_CRITERIA = ("bic", "ebic", "map_value", "sabic")
_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing
_NUM_STARTS = 10
_SMALLEST_P_VALUE = 1e-12


def matrix_diagnostics(correlations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each matrix's size and smallest eigenvalue, and whether it is positive definite."""
    return apply_per_matrix(
        correlations,
        by,
        lambda matrix: {
            "n_cases": [matrix.n_cases],
            "n_variables": len(matrix.r),
            "min_eigenvalue": adequacy.smallest_eigenvalue(matrix.r),
            "is_positive_definite": adequacy.is_positive_definite(matrix.r),
        },
        "n_cases bigint, n_variables int, min_eigenvalue double, is_positive_definite boolean",
    )


def bartlett_test(correlations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Bartlett's test of sphericity on each matrix; null unless it is positive definite."""

    def compute_bartlett(matrix: CorrelationMatrix) -> dict:
        dof = math.comb(len(matrix.r), 2)
        chi_square = p_value = math.nan
        if dof and adequacy.is_positive_definite(matrix.r):
            chi_square = adequacy.bartlett_statistic(matrix.r, matrix.n_cases)
            p_value = adequacy.chi_square_tail(chi_square, dof)
        p_value = 0.0 if p_value < _SMALLEST_P_VALUE else p_value
        return {"chi_square": [chi_square], "df": dof, "p_value": p_value}

    return apply_per_matrix(
        correlations,
        by,
        compute_bartlett,
        "chi_square double, df bigint, p_value double",
    )


def kmo(correlations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute Kaiser-Meyer-Olkin sampling adequacy, per variable and overall.

    Both are null unless the matrix is positive definite.
    """

    def compute_kmo(matrix: CorrelationMatrix) -> dict:
        msa = overall_msa = math.nan
        if adequacy.is_positive_definite(matrix.r):
            msa, overall_msa = adequacy.sampling_adequacy(matrix.r)
        return {"variable": matrix.variables, "msa": msa, "overall_msa": overall_msa}

    return apply_per_matrix(
        correlations, by, compute_kmo, "variable string, msa double, overall_msa double"
    )


def screen_by_adequacy(
    correlations: DataFrame, by: Sequence[str], cutoff: float = 0.5
) -> DataFrame:
    """Drop variables whose sampling adequacy is defined and below `cutoff`, in a single pass."""

    def filter_variables(matrix: CorrelationMatrix) -> dict:
        keep_indices = np.arange(len(matrix.r))
        if adequacy.is_positive_definite(matrix.r):
            keep_indices = np.flatnonzero(
                ~(adequacy.sampling_adequacy(matrix.r)[0] < cutoff)
            )
        names = np.array(matrix.variables, dtype=object)[keep_indices]
        return {
            "variable_x": np.repeat(names, len(keep_indices)),
            "variable_y": np.tile(names, len(keep_indices)),
            "n_cases": matrix.n_cases,
            "r": matrix.r[np.ix_(keep_indices, keep_indices)].ravel(),
        }

    schema = "variable_x string, variable_y string, n_cases bigint, r double"
    return apply_per_matrix(correlations, by, filter_variables, schema)


def screen_by_overlap(correlations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Iteratively drop the variable with the most null correlations until no nulls remain."""

    def filter_variables(matrix: CorrelationMatrix) -> dict:
        nan_mask = np.isnan(matrix.r)
        keep_mask = np.ones(len(matrix.r), bool)
        while nan_mask.any():
            drop_index = nan_mask.sum(axis=1).argmax()
            keep_mask[drop_index] = nan_mask[drop_index] = nan_mask[:, drop_index] = (
                False
            )
        return {"variable": np.array(matrix.variables, dtype=object)[keep_mask]}

    valid_variables = stash(
        apply_per_matrix(correlations, by, filter_variables, "variable string")
    )
    for side in ("variable_x", "variable_y"):
        correlations = correlations.join(
            valid_variables.withColumnRenamed("variable", side), [*by, side]
        )
    return correlations


def factor_count_criteria(
    correlations: DataFrame, by: Sequence[str], max_factors: int = 20
) -> DataFrame:
    """Compute model selection criteria for each factor count with positive degrees of freedom.

    Lower values are better. A matrix with an undefined correlation produces no rows.
    """

    def compute_criteria(matrix: CorrelationMatrix) -> dict | None:
        p, k = len(matrix.r), int(matrix.key["n_factors"])
        dof = ((p - k) ** 2 - p - k) // 2
        if k >= p or dof <= 0 or not matrix.is_complete:
            return None
        loadings = factoring.fit_minres(matrix.r, k)
        return {
            "df": [dof],
            **adequacy.information_criteria(matrix.r, loadings, matrix.n_cases, dof),
            "map_value": adequacy.velicer_map(matrix.r, k),
        }

    return apply_per_matrix(
        _explode_factor_counts(correlations, range(1, max_factors + 1)),
        [*by, "n_factors"],
        compute_criteria,
        "df bigint, bic double, sabic double, ebic double, map_value double",
    )


def flag_best_factor_count(criteria: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `best_by`, the criteria minimised at this factor count; all tied rows are flagged."""
    group_window = Window.partitionBy(*by)
    best_criteria = [
        when(col(name) == F.min(name).over(group_window), name) for name in _CRITERIA
    ]
    return criteria.withColumn("best_by", array(*best_criteria)).withColumn(
        "best_by", array_compact("best_by")
    )


def compare_factor_counts(correlations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `factor_count_criteria` and flag the best factor count for each criterion."""
    return flag_best_factor_count(factor_count_criteria(correlations, by), by)


def efa(
    correlations: DataFrame,
    by: Sequence[str],
    factor_counts: Sequence[int],
    rotation: Literal["oblimin", "none"] = "oblimin",
) -> DataFrame:
    """Fit minimum-residual factor models, with one row per `n_factors`, `variable` and `factor`.

    `loading` is the pattern loading and `factor_r` lists the factor's correlations with all
    factors. A model is skipped if a correlation is undefined, or if there are fewer than three
    variables or fewer than two per factor. An indefinite matrix is fitted without smoothing.
    """
    if rotation not in ("oblimin", "none"):
        raise ValueError(f"rotation must be 'oblimin' or 'none', not {rotation!r}")

    def fit_model(matrix: CorrelationMatrix) -> dict | None:
        k = int(matrix.key["n_factors"])
        if not _can_fit_factors(matrix, k):
            return None
        pattern, factor_r = _fit_factors(matrix.r, k, rotate=rotation == "oblimin")
        with np.errstate(invalid="ignore"):
            complexity = (pattern**2).sum(axis=1) ** 2 / (pattern**4).sum(axis=1)
        return {
            "variable": np.repeat(matrix.variables, k),
            "factor": np.tile(np.arange(1, k + 1), len(pattern)),
            "loading": pattern.ravel(),
            "factor_r": factor_r.tolist() * len(pattern),
            "communality": np.repeat((pattern @ factor_r * pattern).sum(axis=1), k),
            "complexity": np.repeat(complexity, k),
        }

    return apply_per_matrix(
        _explode_factor_counts(correlations, factor_counts),
        [*by, "n_factors"],
        fit_model,
        """variable string, factor int, loading double, factor_r array<double>,
           communality double, complexity double""",
    )


def dominant_loadings(loadings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `is_dominant` to `efa` output, flagging each variable's top absolute loading per model."""
    loading_window = Window.partitionBy(*by, "n_factors", "variable").orderBy(
        F.abs("loading").desc(), "factor"
    )
    return loadings.withColumn("is_dominant", row_number().over(loading_window) == 1)


def summarize_factors(
    loadings: DataFrame, by: Sequence[str], min_variables: int = 3
) -> DataFrame:
    """Return each factor's explained variance and dominant variables from `dominant_loadings`.

    A model's factor variances sum to its total communality. A factor `is_trivial` if it is the
    dominant factor for fewer than `min_variables` variables.
    """
    model_keys = [*by, "n_factors"]
    variable_window = (
        Window.partitionBy(*model_keys, "variable")
        .orderBy("factor")
        .rowsBetween(*_UNBOUNDED_FRAME)
    )
    with_pattern_row = loadings.withColumn(
        "row", collect_list("loading").over(variable_window)
    )
    structure_loading = expr(
        total("zip_with(row, factor_r, (loading, r) -> loading * r)")
    )
    dominant_entry = when(
        col("is_dominant"), struct(-F.abs("loading"), "variable", "loading")
    )
    summary = with_pattern_row.groupBy(*model_keys, "factor").agg(
        count("*").cast("int").alias("n_variables"),
        F.sum(col("loading") * structure_loading).alias("variance"),
        sort_array(collect_list(dominant_entry)).alias("dominated"),
    )
    common_variance = F.sum("variance").over(Window.partitionBy(*model_keys))
    return summary.select(
        *summary.drop("dominated").columns,
        expr("variance / n_variables").alias("variance_share"),
        try_divide("variance", common_variance).alias("common_share"),
        col("dominated.variable").alias("dominant_variables"),
        col("dominated.loading").alias("dominant_loadings"),
        size("dominated").alias("n_dominant"),
        (size("dominated") < min_variables).alias("is_trivial"),
    )


def bifactor_omega(
    correlations: DataFrame, by: Sequence[str], n_factors: int = 3
) -> DataFrame:
    """Decompose oblique factors into a general factor and group factors (Schmid and Leiman, 1957).

    `omega_h` is the proportion of total score variance explained by the general factor, and
    `omega_total` the proportion explained by all factors.
    """

    def fit_bifactor(matrix: CorrelationMatrix) -> dict | None:
        if not _can_fit_factors(matrix, n_factors):
            return None
        pattern, factor_r = _fit_factors(matrix.r, n_factors, rotate=True)
        second_order = factoring.second_order_loadings(factor_r)
        general_loadings = pattern @ second_order
        group_loadings = pattern * np.sqrt(1 - second_order**2)
        communality = general_loadings**2 + (group_loadings**2).sum(axis=1)
        return {
            "variable": matrix.variables,
            "general_loading": general_loadings,
            "group_loadings": group_loadings.tolist(),
            "communality": communality,
            "omega_h": general_loadings.sum() ** 2 / matrix.r.sum(),
            "omega_total": 1 - (1 - communality).sum() / matrix.r.sum(),
        }

    return apply_per_matrix(
        correlations,
        by,
        fit_bifactor,
        """variable string, general_loading double, group_loadings array<double>,
           communality double, omega_h double, omega_total double""",
    )


def cluster_variables(
    vectors: DataFrame,
    by: Sequence[str],
    vector_col: str,
    n_clusters: int | None = None,
) -> DataFrame:
    """Cluster each group's variables by complete linkage on the array column `vector_col`.

    A cluster is named after its first variable. `leaf_order` is the dendrogram order, which keeps
    subtrees contiguous, and `merge_height` is the height of a variable's first merge. A group with
    fewer than three variables or with a null in an array produces no rows.
    """

    def cluster_group(_: dict, pdf: pd.DataFrame) -> dict | None:
        pdf = pdf.sort_values("variable")
        names = pdf["variable"].to_numpy()
        points = np.array(pdf[vector_col].to_list(), dtype=float)
        if len(points) < 3 or np.isnan(points).any():
            return None
        dendrogram = clustering.complete_linkage(points, n_clusters)
        return {
            "variable": names,
            vector_col: pdf[vector_col].to_list(),
            "merge_height": dendrogram.merge_height,
            "cluster_name": names[dendrogram.leader],
            "leaf_order": dendrogram.leaf_order,
        }

    return apply_per_group(
        vectors.select(*by, "variable", vector_col),
        by,
        cluster_group,
        f"""variable string, {vector_col} array<double>, merge_height double, cluster_name string,
            leaf_order int""",
    )


def embed_variables(
    correlations: DataFrame, by: Sequence[str], ndim: int = 2, spline: bool = True
) -> DataFrame:
    """Embed the variables in `ndim` dimensions using multidimensional scaling (MDS).

    Dissimilarity is sqrt(1 - r), so more highly correlated variables are closer together. `stress`
    measures the embedding's lack of fit and `stress_share` is each variable's contribution to it.
    """

    def fit_embedding(matrix: CorrelationMatrix) -> dict | None:
        if len(matrix.r) <= ndim or not matrix.is_complete:
            return None
        embedding = scaling.fit_mds(np.sqrt(1 - matrix.r), ndim, spline)
        return {
            "variable": matrix.variables,
            "coordinates": embedding.coordinates.tolist(),
            "stress": embedding.stress,
            "stress_share": embedding.stress_share,
        }

    schema = (
        "variable string, coordinates array<double>, stress double, stress_share double"
    )
    return apply_per_matrix(correlations, by, fit_embedding, schema)


def _explode_factor_counts(
    correlations: DataFrame, factor_counts: Sequence[int]
) -> DataFrame:
    return correlations.withColumn("n_factors", explode(lit(list(factor_counts))))


def _can_fit_factors(matrix: CorrelationMatrix, n_factors: int) -> bool:
    return matrix.is_complete and len(matrix.r) >= max(3, 2 * n_factors)


def _fit_factors(
    r: np.ndarray, n_factors: int, rotate: bool
) -> tuple[np.ndarray, np.ndarray]:
    pattern = factoring.fit_minres(r, n_factors, _NUM_STARTS)
    factor_r = np.eye(n_factors)
    if rotate:
        pattern, factor_r = factoring.oblimin(pattern, _NUM_STARTS)
    return factoring.sort_and_orient_factors(pattern, factor_r)
