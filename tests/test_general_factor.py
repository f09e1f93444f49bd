from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from mindgauge.plans.design import DEFAULT
from mindgauge.plans.general import queries
from mindgauge.sources.scratch import stash
from mindgauge.sources.tables import compute_task_count
from tests.builders import make_df, profiles

SMALL_SAMPLING_CONFIG = replace(DEFAULT, n_set_sizes=4, n_draws=10)


def make_model_plan_df(spark, *variable_sets):
    return make_df(
        spark, list(enumerate(variable_sets)), "model int, variables array<string>"
    )


def parameters(model):
    return np.array([model["intercept"], model["loading"], model["uniqueness"]])


def generate_one_factor_data(loadings, n_cases, seed=6):
    rng = np.random.default_rng(seed)
    loadings = np.array(loadings)
    errors = rng.normal(size=(n_cases, len(loadings))) * np.sqrt(1 - loadings**2)
    return rng.normal(size=(n_cases, 1)) * loadings + errors


def test_materialized_table_has_at_least_one_partition_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(100_000, numPartitions=n_cores + 1)
    assert (
        stash(df.repartition(compute_task_count(df), "id")).rdd.getNumPartitions()
        >= n_cores
    )


def pivot_latest_scores(scores, attempt_col):
    valid_scores = scores[scores["is_outlier_iqr"].eq(False)].dropna(subset="score_adj")
    sorted_scores = valid_scores.sort_values(["game_time", attempt_col])
    return (
        sorted_scores.groupby(["user_id", "game_index"])["score_adj"].last().unstack()
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("general-factor"))


@pytest.fixture(scope="module")
def run(spark, larger_data_dir, folder):
    """Return a function that runs a study query in a directory shared across the module."""
    return lambda query: query(
        spark, larger_data_dir, folder, SMALL_SAMPLING_CONFIG
    ).toPandas()
