"""Build per-cohort correlation matrices and factor models from screened scores."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, get, isnull, lit, when

from mindgauge.operators import factors
from mindgauge.operators.cohorts import attach_cohorts, attach_school_group
from mindgauge.operators.correlation import (
    correlation_matrix,
    collect_profile_variables,
)
from mindgauge.operators.engagement import motivation_summary
from mindgauge.operators.occasions import SERIES_KEY
from mindgauge.operators.ranking import rank_variables
from mindgauge.operators.reliability import is_unreliable
from mindgauge.operators.reshape import nest_rows, pack_profiles
from mindgauge.operators.selection import label_variables
from mindgauge.operators.transforms import choose_variant
from mindgauge.plans.screening.steps import ScreeningPipeline

COHORT_KEY = ["cohort"]
FACTOR_COUNTS = [3, 6, 9]
_MODELLED_COHORTS = ["whole", "main"]
# Kaiser's sampling adequacy thresholds: below 0.5 is unacceptable and below 0.6 is poor.
MIN_ADEQUACY = 0.5
_LOW_ADEQUACY_THRESHOLD = 0.6


class StructurePipeline:
    """Builds user profiles from screened scores, then computes correlations and factor models.

    With `drop_sparse`, variables that cause undefined correlations are excluded from the models.
    Otherwise, they prevent any model from being fitted for their cohort.
    """

    def __init__(
        self,
        screening: ScreeningPipeline,
        reliable_only: bool = True,
        drop_sparse: bool = False,
    ):
        self._screening = screening
        self._reliable_only = reliable_only
        self._drop_sparse = drop_sparse

    @cached_property
    def profiles(self) -> DataFrame:
        """One row per user with their scores and `school_group`."""
        screening = self._screening

        def build_profiles() -> DataFrame:
            scores = screening.cells(self._reliable_only)
            return attach_school_group(
                pack_profiles(scores, ["user_id"], "variable", "score"),
                screening.tables["participants"],
                screening.design.main_schools,
            )

        return screening.store.stage("profiles", build_profiles)

    @cached_property
    def variables(self) -> list[str]:
        """The variables present in at least one user profile."""
        return collect_profile_variables(self.profiles)

    def members(self) -> DataFrame:
        """Return one profile row for each cohort a user belongs to."""
        return attach_cohorts(self.profiles)

    @cached_property
    def correlations(self) -> DataFrame:
        """The pairwise-complete correlations for each cohort."""
        return self._screening.store.stage(
            "correlations",
            lambda: correlation_matrix(self.members(), COHORT_KEY, self.variables),
        )

    @cached_property
    def usable(self) -> DataFrame:
        """The correlations to analyse, excluding sparse variables if `drop_sparse` is set."""
        if not self._drop_sparse:
            return self.correlations
        return self._screening.store.stage(
            "usable_correlations",
            lambda: factors.screen_by_overlap(self.correlations, COHORT_KEY),
        )

    def modelled(self) -> DataFrame:
        """Return the correlations for the cohorts used in factor analysis."""
        return self.usable.where(F.col("cohort").isin(_MODELLED_COHORTS))

    def loadings(self) -> DataFrame:
        """Fit oblique factor models per modelled cohort and flag each variable's dominant loading."""

        def fit_models() -> DataFrame:
            models = factors.efa(self.modelled(), COHORT_KEY, FACTOR_COUNTS)
            return factors.dominant_loadings(models, COHORT_KEY)

        return self._screening.store.stage("loadings", fit_models)

    def report(self) -> DataFrame:
        """Materialize the loadings and their diagnostic tables, and return the loadings."""
        screening = self._screening
        store = self._screening.store
        with store.alongside(
            guessing_shares=lambda: motivation_summary(screening.chance_check())
        ):
            correlations = self.modelled()
        with store.alongside(
            outlier_counts=screening.outlier_counts,
            descriptives=screening.descriptives,
            removed_indices=self.removed,
            factorability=self.factorability,
            sampling_adequacy=self.adequacy,
            factor_counts=lambda: factors.compare_factor_counts(
                correlations, COHORT_KEY
            ),
        ):
            return self.loadings()

    def removed(self) -> DataFrame:
        """Return the series excluded from each modelled cohort, with the `reason`."""
        excluded = self._series_by_cohort().where("reason IS NOT NULL")
        return excluded.select(*COHORT_KEY, *SERIES_KEY, "icc", "reason")

    def fates(self) -> DataFrame:
        """Return each screened series' `status` per model, with its `loadings` if fitted."""
        join_key = [*COHORT_KEY, "variable", "n_factors"]
        loadings = self.loadings().select(*join_key, "factor", "loading", "communality")
        status = coalesce("reason", when(isnull("row"), "skipped").otherwise("fitted"))
        metrics = {
            "min_pair_n": F.col("min_pair_n"),
            "loadings": F.col("row.loading"),
            "communality": get("row.communality", 0),
        }
        metric_cols = [
            when(status == "fitted", col).alias(name) for name, col in metrics.items()
        ]
        return (
            self._series_by_cohort()
            .withColumn("n_factors", explode(lit(FACTOR_COUNTS)))
            .join(nest_rows(loadings, join_key, "factor", "row"), join_key, "left")
            .select(
                *COHORT_KEY,
                "n_factors",
                *SERIES_KEY,
                "icc",
                status.alias("status"),
                *metric_cols
            )
        )

    def factorability(self) -> DataFrame:
        """Return matrix definiteness diagnostics and Bartlett's test of sphericity per cohort."""
        diagnostics = factors.matrix_diagnostics(self.usable, COHORT_KEY)
        sphericity = factors.bartlett_test(self.usable, COHORT_KEY)
        return diagnostics.join(sphericity, COHORT_KEY).withColumnRenamed(
            "n_cases", "n_users"
        )

    def adequacy(self) -> DataFrame:
        """Rank and grade KMO sampling adequacy for each modelled cohort and variable."""
        msa = F.col("msa")
        grade = (
            when(msa < MIN_ADEQUACY, "drop")
            .when(msa < _LOW_ADEQUACY_THRESHOLD, "low")
            .when(msa.isNotNull(), "ok")
        )
        kmo_scores = factors.kmo(self.modelled(), COHORT_KEY)
        ranked = rank_variables(kmo_scores, COHORT_KEY, F.round(msa, 9), "msa_rank")
        return ranked.withColumn("adequacy", grade)

    def _series_by_cohort(self) -> DataFrame:
        screening = self._screening
        series = label_variables(
            choose_variant(screening.reliability), always_suffix=True
        )
        by_variable = self.modelled().groupBy(
            *COHORT_KEY, F.col("variable_x").alias("variable")
        )
        reason = when(is_unreliable(screening.design.min_icc), "unreliable")
        return (
            series.withColumn("cohort", explode(lit(_MODELLED_COHORTS)))
            .join(
                by_variable.agg(F.min("n").alias("min_pair_n")),
                [*COHORT_KEY, "variable"],
                "left",
            )
            .withColumn("reason", reason.when(isnull("min_pair_n"), "sparse"))
        )


def unscreened_correlations(screening: ScreeningPipeline) -> DataFrame:
    """Compute pairwise-complete correlations across all users, including unreliable series."""
    profiles = screening.store.stage(
        "unscreened_profiles",
        lambda: pack_profiles(
            screening.cells(reliable_only=False), ["user_id"], "variable", "score"
        ),
    )
    return screening.store.stage(
        "unscreened_correlations",
        lambda: correlation_matrix(profiles, [], collect_profile_variables(profiles)),
    )
