import numpy as np
import pytest
from pyspark.sql.functions import expr

from mindgauge.operators import correlation
from mindgauge.operators.correlation import correlation_matrix
from tests.builders import profiles, make_variable_names
from tests.compare import assert_same_rows


def expected_pairwise_correlations(matrix):
    names = make_variable_names(matrix.shape[1])
    for i, x in enumerate(names):
        for j, y in enumerate(names):
            pairs = matrix[:, [i, j]][~np.isnan(matrix[:, [i, j]]).any(axis=1)]
            is_defined = (
                len(pairs) > 1 and (pairs - pairs[0]).std(axis=0, ddof=1).min() >= 1e-9
            )
            r = np.corrcoef((pairs - pairs[0]).T)[0, 1] if is_defined else None
            yield x, y, len(matrix), len(pairs), r


@pytest.fixture(scope="module")
def awkward():
    """Return a matrix of numerical edge cases.

    Includes missing values, a large mean, a constant column, and column pairs with little or no
    variance in their pairwise-complete rows.
    """
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(300, 1)) + rng.normal(size=(300, 8))
    matrix[:, 1] += 1e6
    matrix[:, 2] = 0.1
    matrix[::10, 3] = 1234.5
    matrix[::10, 4] = 50 + 1e-5 * rng.normal(size=30)
    matrix[np.arange(300) % 10 > 0, 5] = np.nan
    matrix[::10, 6] = np.nan
    matrix[1:, 7] = np.nan
    matrix[:, :2][rng.random((300, 2)) < 0.3] = np.nan
    return matrix


@pytest.mark.parametrize(
    ("partitions", "batch_rows"), [(1, 10_000), (1, 7), (40, 10_000)]
)
def test_pairwise_correlations_are_independent_of_partitioning_and_batch_size(
    spark, configure, awkward, partitions, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    profiles_df = profiles(spark, awkward).repartition(partitions)
    actual_df = correlation_matrix(profiles_df, [], make_variable_names(8))
    assert_same_rows(actual_df.collect(), expected_pairwise_correlations(awkward))


@pytest.mark.parametrize("pairs_held", [10**6, 100])
def test_computes_correlation_matrix_per_group(spark, monkeypatch, awkward, pairs_held):
    monkeypatch.setattr(correlation, "_MAX_PAIRS_HELD", pairs_held)
    profiles_df = profiles(spark, awkward).withColumn(
        "g", expr("nullif(user_id % 3, 0)")
    )
    actual_df = correlation_matrix(profiles_df, ["g"], make_variable_names(8))
    expected = [
        (g or None, *row)
        for g in range(3)
        for row in expected_pairwise_correlations(awkward[g::3])
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_listwise_deletion_only_considers_selected_variables(spark, awkward):
    actual_df = correlation_matrix(
        profiles(spark, awkward), [], make_variable_names(4), "complete"
    )
    selected = awkward[:, :4]
    assert_same_rows(
        actual_df.collect(),
        expected_pairwise_correlations(selected[~np.isnan(selected).any(axis=1)]),
    )


def test_empty_input_returns_all_variable_pairs(spark):
    empty_matrix = np.empty((0, 2))
    actual_df = correlation_matrix(
        profiles(spark, empty_matrix), [], make_variable_names(2)
    )
    assert_same_rows(actual_df.collect(), expected_pairwise_correlations(empty_matrix))
