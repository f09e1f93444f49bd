"""Screening pipeline that prepares the archived scores for factor analysis."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from mindgauge.operators import (
    engagement,
    occasions,
    outliers,
    reliability,
    selection,
    transforms,
)
from mindgauge.operators.bounded import broadcast_if_small
from mindgauge.operators.cohorts import apply_exclusions
from mindgauge.operators.distributions import describe_indices
from mindgauge.operators.occasions import OCCASIONS, SERIES_KEY
from mindgauge.operators.transforms import VARIANT_KEY
from mindgauge.plans.design import DEFAULT, StudyDesign
from mindgauge.sources.stages import StageStore
from mindgauge.sources.tables import ParquetTables, Tables


class ScreeningPipeline:
    """Builds each screening step lazily and caches it for later steps.

    The archive is scanned and shuffled only once, for `pairs`. Each later check scans a
    materialized table and produces a few aggregates per series. Stored `paired` scores, such as
    those of the test-retest study, can be screened in place of the archive.
    """

    def __init__(
        self,
        tables: Tables,
        store: StageStore,
        design: StudyDesign = DEFAULT,
        paired: DataFrame | None = None,
    ):
        self.tables = tables
        self.store = store
        self.design = design
        self._paired = paired

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
    ) -> Self:
        """Create a pipeline over the tables in `data_dir` that writes stages to scratch space."""
        return cls(
            ParquetTables(spark, data_dir, design.rules_dir), StageStore(spark), design
        )

    @cached_property
    def rules(self) -> DataFrame:
        """The index rule for each selected series."""
        rules = self.tables["index_rules"]
        return broadcast_if_small(
            selection.select_retest_rules(rules, self.design.selected_results)
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Each user's test and retest scores in the selected series, joined with their rules."""
        paired = self.store.stage("selected_pairs", lambda: self._pair(self.rules))
        return selection.select_indices(paired, self.rules)

    @cached_property
    def flagged(self) -> DataFrame:
        """The pairs with an `is_outlier` flag based on the test score only."""
        return outliers.flag_iqr_outliers(self.pairs, SERIES_KEY, "test")

    def flagged_or_empty(self) -> DataFrame:
        """Return the flagged pairs, plus a row with a null user for each rule that has no data."""
        unmatched_rules = selection.find_unmatched_rules(self.rules, self.pairs)
        return self.flagged.unionByName(unmatched_rules, allowMissingColumns=True)

    def inliers(self) -> DataFrame:
        """Return the pairs whose `is_outlier` flag is false, dropping those where it is null."""
        return self.flagged.where("NOT is_outlier").drop("is_outlier")

    @cached_property
    def pooled(self) -> DataFrame:
        """The original inlier scores, plus a transformed variant for each skewed series."""
        columns = [
            *VARIANT_KEY,
            "user_id",
            "need_trans",
            "is_chosen",
            *OCCASIONS,
            "score",
        ]
        return self.store.stage(
            "pooled_variants",
            lambda: transforms.pool_variants(self.inliers()).select(columns),
        )

    @cached_property
    def reliability(self) -> DataFrame:
        """The test-retest reliability of each variant."""
        return self.store.stage(
            "reliability",
            lambda: reliability.compute_retest_reliability(
                self.pooled, [*VARIANT_KEY, "is_chosen"]
            ),
        )

    def unreliable(self) -> DataFrame:
        """Return the series that fail the minimum ICC threshold."""
        return reliability.find_unreliable_indices(
            self.reliability, self.design.min_icc
        )

    def cells(self, reliable_only: bool = True) -> DataFrame:
        """Return one sign-aligned `score` per user and `variable`, using the chosen variants."""
        chosen_scores = transforms.choose_variant(self.pooled).where(
            "score IS NOT NULL"
        )
        filtered_scores = apply_exclusions(
            chosen_scores, series=self.unreliable() if reliable_only else None
        )
        # A user has at most one row per series here, so partitioning by user causes no data skew.
        # Downstream per-user aggregations and joins reuse the same partitioning.
        return (
            selection.label_variables(filtered_scores, always_suffix=True)
            .repartition("user_id")
            .groupBy("user_id", "variable")
            .agg(avg("score").alias("score"))
        )

    def chance_check(self) -> DataFrame:
        """Check the pairs of all calibrated series, selected or not, against chance thresholds."""
        thresholds = broadcast_if_small(
            engagement.chance_thresholds(self.tables["index_rules"])
        )
        return engagement.check_chance(self._pair(thresholds), thresholds)

    def outlier_counts(self) -> DataFrame:
        """Count the test scores and outliers per series, and the outliers per game."""
        return outliers.outlier_counts(self.flagged_or_empty(), SERIES_KEY).withColumn(
            "n_game_outliers", expr("sum(n_outliers) OVER (PARTITION BY game_name)")
        )

    def descriptives(self) -> DataFrame:
        """Compute the moments and range of each variant's test scores."""
        return describe_indices(self.pooled, VARIANT_KEY, "test").drop("n_missing")

    def _pair(self, series: DataFrame) -> DataFrame:
        if self._paired is not None:
            return self._paired.join(series, SERIES_KEY, "left_semi")
        archive = self.tables["index_scores"]
        games = self.tables["games"]
        return occasions.pair_occasions(archive, games, series=series)
