"""Queries that analyse the factor structure of the screened scores.

Cohort 'whole' contains all users, 'main' the users of the main schools and 'other' those of any
other known school. Factor models are fitted to the first two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mindgauge.operators import distributions, factors
from mindgauge.operators.ability_profiles import score_factors
from mindgauge.operators.correlation import correlation_matrix
from mindgauge.operators.occasions import OCCASIONS, PAIR_KEY
from mindgauge.operators.ranking import rank_variables
from mindgauge.operators.reshape import nest_rows
from mindgauge.plans.design import DEFAULT, StudyDesign
from mindgauge.plans.screening.steps import ScreeningPipeline
from mindgauge.plans.structure.steps import (
    COHORT_KEY,
    FACTOR_COUNTS,
    MIN_ADEQUACY,
    StructurePipeline,
    unscreened_correlations,
)
from mindgauge.plans.studies.queries import retest_study
from mindgauge.sources.stages import StageStore
from mindgauge.sources.tables import ParquetTables

_UNSCREENED_FACTOR_COUNTS = (3, 7, 9)


def missingness(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Report each cohort's missing scores per variable and its number of complete cases."""
    structure = StructurePipeline(ScreeningPipeline.read(spark, data_dir, design))
    return distributions.missingness(
        structure.members(), COHORT_KEY, structure.variables
    )


def cohort_correlations(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Correlate all pairs of variables per cohort, on pairwise-complete and on complete cases."""
    structure = StructurePipeline(ScreeningPipeline.read(spark, data_dir, design))
    join_keys = [*COHORT_KEY, "variable_x", "variable_y"]
    listwise = correlation_matrix(
        structure.members(), COHORT_KEY, structure.variables, "complete"
    )
    listwise = listwise.selectExpr(*join_keys, "n AS n_complete", "r AS r_complete")
    pairwise = structure.correlations.select(*join_keys, "n", "r")
    return pairwise.join(listwise, join_keys, "left").fillna({"n_complete": 0})


def factorability_tests(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Test each cohort's correlation matrix for positive definiteness and sphericity."""
    return StructurePipeline(
        ScreeningPipeline.read(spark, data_dir, design)
    ).factorability()


def sampling_adequacy(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Rank the variables by sampling adequacy, and flag those unsuitable for factor analysis."""
    return StructurePipeline(ScreeningPipeline.read(spark, data_dir, design)).adequacy()


def factor_count_criteria(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Compare factor counts on four criteria and report the best count for each."""
    correlations = StructurePipeline(
        ScreeningPipeline.read(spark, data_dir, design)
    ).modelled()
    return factors.compare_factor_counts(correlations, COHORT_KEY)


def factor_structure_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEFAULT,
) -> DataFrame:
    """Screen the archived scores and fit oblique models with 3, 6 and 9 factors.

    Writes all supporting tables and returns the loadings.
    """
    return _build_structure_pipeline(spark, data_dir, out_dir, design).report()


def factor_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEFAULT,
) -> DataFrame:
    """Report each factor's explained variance and dominant variables, and flag trivial factors.

    Reuses the stored models if `out_dir` is the output directory of `factor_structure_report`.
    """
    loadings = _build_structure_pipeline(spark, data_dir, out_dir, design).loadings()
    return factors.summarize_factors(loadings, COHORT_KEY)


def factor_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEFAULT,
) -> DataFrame:
    """Compute each user's ability profile: a score on each factor of the 'whole' cohort's models.

    Reuses the stored models if `out_dir` is the output directory of `factor_structure_report`.
    """
    structure = _build_structure_pipeline(spark, data_dir, out_dir, design)
    return score_factors(
        structure.profiles, structure.loadings().where("cohort = 'whole'")
    )


def uploads_factor_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEFAULT,
) -> DataFrame:
    """Run screening and factor analysis from raw uploads, and report each index's final status.

    The status is 'unreliable', 'sparse' (too little data to correlate), 'skipped' (its model had
    too few variables) or 'fitted'. Reuses the stored pairs if `out_dir` is the output directory of
    `retest_study`.
    """
    paired = retest_study(spark, data_dir, out_dir, design).where("trial_set = 'whole'")
    store = StageStore(spark, out_dir and f"{out_dir}/factor_report", design=design)
    tables = ParquetTables(spark, data_dir, design.rules_dir)
    screening = ScreeningPipeline(
        tables, store, design, paired.select(*PAIR_KEY, *OCCASIONS)
    )
    structure = StructurePipeline(screening, drop_sparse=True)
    structure.report()
    return store.stage("index_fates", structure.fates)


def unscreened_factor_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEFAULT,
) -> DataFrame:
    """Fit 3, 7 and 9 factors including unreliable indices, to show the effect of removing them.

    Only variables below the sampling adequacy threshold are dropped.
    """
    store = StageStore(
        spark, out_dir, job="unscreened_factor_report", data=data_dir, design=design
    )
    tables = ParquetTables(spark, data_dir, design.rules_dir)
    correlations = unscreened_correlations(ScreeningPipeline(tables, store, design))
    adequate_correlations = store.stage(
        "adequate_correlations",
        lambda: factors.screen_by_adequacy(correlations, [], MIN_ADEQUACY),
    )
    with store.alongside(
        dropped_variables=lambda: factors.kmo(correlations, []).where(
            col("msa") < MIN_ADEQUACY
        ),
        factor_counts=lambda: factors.compare_factor_counts(adequate_correlations, []),
    ):
        models = factors.efa(adequate_correlations, [], _UNSCREENED_FACTOR_COUNTS)
        return store.stage("loadings", lambda: factors.dominant_loadings(models, []))


def unscreened_factorability(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Test positive definiteness and sphericity with the unreliable indices included."""
    return StructurePipeline(
        ScreeningPipeline.read(spark, data_dir, design), reliable_only=False
    ).factorability()


def unscreened_adequacy(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Rank all variables by sampling adequacy, to see if the unreliable ones fail the threshold."""
    return StructurePipeline(
        ScreeningPipeline.read(spark, data_dir, design), reliable_only=False
    ).adequacy()


def one_factor_ranking(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Rank the adequate variables, reliable or not, by their loading on one common factor."""
    correlations = unscreened_correlations(
        ScreeningPipeline.read(spark, data_dir, design)
    )
    model = factors.efa(
        factors.screen_by_adequacy(correlations, [], MIN_ADEQUACY), [], [1]
    )
    ranked = rank_variables(model, ["n_factors"], col("loading"), "loading_rank")
    return ranked.select("variable", "loading", "loading_rank")


def loading_profile_clusters(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Cluster and order the variables of each factor model by loading similarity."""
    correlations = StructurePipeline(
        ScreeningPipeline.read(spark, data_dir, design)
    ).modelled()
    model_key = [*COHORT_KEY, "n_factors"]
    loadings = factors.efa(correlations, COHORT_KEY, FACTOR_COUNTS)
    nested_loadings = nest_rows(loadings, [*model_key, "variable"], "factor", "row")
    profiles = nested_loadings.withColumn("loadings", col("row.loading"))
    return factors.cluster_variables(profiles, model_key, "loadings").drop(
        "merge_height"
    )


def _build_structure_pipeline(
    spark: SparkSession, data_dir: str, out_dir: str | None, design: StudyDesign
) -> StructurePipeline:
    store = StageStore(
        spark, out_dir, job="factor_structure_report", data=data_dir, design=design
    )
    return StructurePipeline(
        ScreeningPipeline(
            ParquetTables(spark, data_dir, design.rules_dir), store, design
        )
    )
