"""Per-user factor scores for exploratory factor models, allowing for missing values."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from mindgauge.kernels.blocks import to_dense_matrix
from mindgauge.kernels.factoring import MIN_UNIQUENESS
from mindgauge.operators.general_factor import variable_scales

_SCORES_SCHEMA = (
    "n_factors int, user_id bigint, factor int, n_variables int, score double"
)


def score_factors(profiles: DataFrame, loadings: DataFrame) -> DataFrame:
    """Compute each user's regression `score` on each factor of one cohort's `efa` models.

    Missing values are not imputed, so scores shrink towards 0 for users with few observations. The
    models are bounded in size by the correlation matrix width, so they are sent to the executors
    and scoring needs no shuffle.
    """
    params_pdf = loadings.join(variable_scales(profiles), "variable").toPandas()
    models = [_Model.of(group) for _, group in params_pdf.groupby("n_factors")]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (model.score(batch) for batch in batches for model in models)

    return profiles.select("user_id", "profile").mapInArrow(
        score_batches, _SCORES_SCHEMA
    )


class _Model(NamedTuple):
    scales: pd.DataFrame
    pattern: np.ndarray
    factor_r: np.ndarray

    @classmethod
    def of(cls, params_pdf: pd.DataFrame) -> "_Model":
        return cls(
            params_pdf.groupby("variable")[["mean", "sd", "communality"]].first(),
            params_pdf.pivot(
                index="variable", columns="factor", values="loading"
            ).to_numpy(),
            np.stack(params_pdf.groupby("factor")["factor_r"].first()),
        )

    def score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Score users on k factors, solving only a k x k system each via the Woodbury identity."""
        (mean, sd, communality), k = self.scales.to_numpy().T, len(self.factor_r)
        z = (to_dense_matrix(batch["profile"], list(self.scales.index)) - mean) / sd
        is_observed = ~np.isnan(z)
        weights = self.pattern / np.maximum(1 - communality, MIN_UNIQUENESS)[:, None]
        information = np.tensordot(
            is_observed, weights[:, :, None] * self.pattern[:, None, :], axes=1
        )
        rhs = (np.where(is_observed, z, 0) @ weights @ self.factor_r)[:, :, None]
        scores = np.linalg.solve(np.eye(k) + self.factor_r @ information, rhs)
        user_idx, factor_idx = np.divmod(np.arange(scores.size, dtype=np.int32), k)
        return pa.record_batch(
            {
                "n_factors": np.full_like(factor_idx, k),
                "user_id": batch["user_id"].take(user_idx),
                "factor": factor_idx + 1,
                "n_variables": is_observed.sum(axis=1, dtype=np.int32)[user_idx],
                "score": scores.ravel(),
            }
        )
