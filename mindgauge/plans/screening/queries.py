"""Queries for each step of pairing and screening the archived scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, when

from mindgauge.functions.formulas import string_array
from mindgauge.functions.numeric import finite_or_null
from mindgauge.operators import (
    distributions,
    engagement,
    occasions,
    outliers,
    reliability,
    transforms,
)
from mindgauge.operators.bounded import broadcast_if_small, collect_distinct_levels
from mindgauge.operators.cohorts import apply_exclusions, attach_school_group
from mindgauge.operators.occasions import OCCASIONS, PAIR_KEY, SERIES_KEY
from mindgauge.operators.ranking import order_by_levels
from mindgauge.operators.reshape import (
    pack_profiles,
    quoted,
    disambiguate_column_names,
    to_wide,
    union_tagged,
)
from mindgauge.operators.selection import label_variables
from mindgauge.operators.transforms import VARIANT_KEY, choose_variant
from mindgauge.plans.design import DEFAULT, StudyDesign
from mindgauge.plans.screening.steps import ScreeningPipeline
from mindgauge.plans.sessions.uploads import Uploads
from mindgauge.sources.scratch import stash
from mindgauge.sources.stages import StageStore
from mindgauge.sources.tables import ParquetTables


def pair_occasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each user's test and retest score per index, merging a game's parallel forms."""
    tables = ParquetTables(spark, data_dir)
    return occasions.pair_occasions(tables["index_scores"], tables["games"])


def chance_check(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Flag whether each user's test score is better than chance."""
    checked = ScreeningPipeline.read(spark, data_dir, design).chance_check()
    return checked.select(*PAIR_KEY, "test", "threshold", "is_motivated")


def motivation_summary(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Count the chance-level and the motivated users per game."""
    return engagement.motivation_summary(
        ScreeningPipeline.read(spark, data_dir, design).chance_check()
    )


def select_indices(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Return the selected paired indices, sign-aligned and outlier-flagged, in dimension order."""
    selected = ScreeningPipeline.read(spark, data_dir, design).flagged_or_empty()
    key_columns = [*SERIES_KEY, "user_id"]
    return order_by_levels(
        selected, "dimension", design.dimensions, then_by=key_columns
    ).select(
        *key_columns,
        "game_name_abbr",
        "dimension",
        "dimension_rank",
        *OCCASIONS,
        "score",
        "is_outlier"
    )


def outlier_counts(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Count the scores removed as outliers, per index and per game."""
    return ScreeningPipeline.read(spark, data_dir, design).outlier_counts()


def pool_variants(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Transform skewed indices, combine them with the originals and flag the variant to analyse."""
    return ScreeningPipeline.read(spark, data_dir, design).pooled


def describe_indices(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Compute descriptive statistics for every selected index, before and after transformation."""
    return ScreeningPipeline.read(spark, data_dir, design).descriptives()


def skewed_series(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Return the scores and skewness of every skewed index, before and after transformation."""
    screening = ScreeningPipeline.read(spark, data_dir, design)
    stats = distributions.describe_indices(
        screening.pooled, [*VARIANT_KEY, "need_trans"], "test"
    )
    test_scores = screening.pooled.select(*VARIANT_KEY, "user_id", "test")
    skewed = transforms.filter_skewed_series(
        test_scores, broadcast_if_small(stats), VARIANT_KEY
    )
    return skewed.select(*test_scores.columns, "n", "skew", "skew_status")


def score_histograms(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Compute a 30-bin histogram of every selected index, original and transformed."""
    return distributions.histogram(
        ScreeningPipeline.read(spark, data_dir, design).pooled, VARIANT_KEY, "test"
    )


def qq_points(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Compute a normal Q-Q plot point for every score of every selected index."""
    pooled = ScreeningPipeline.read(spark, data_dir, design).pooled
    return distributions.qq_points(pooled, VARIANT_KEY, "test", tie_break="user_id")


def robust_pair_outliers(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Flag the test-retest pairs that are bivariate outliers within their index."""
    complete_pairs = ScreeningPipeline.read(spark, data_dir, design).pooled.dropna(
        subset=OCCASIONS
    )
    return outliers.flag_robust_outliers(
        complete_pairs.select(*VARIANT_KEY, "user_id", *OCCASIONS), VARIANT_KEY
    )


def retest_reliability(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Estimate the test-retest reliability of every selected index and variant."""
    return ScreeningPipeline.read(spark, data_dir, design).reliability.drop("is_chosen")


def reliability_screen(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Compare reliability before and after transformation, and flag the unreliable indices."""
    screening = ScreeningPipeline.read(spark, data_dir, design)
    reliability_wide = to_wide(
        screening.reliability,
        SERIES_KEY,
        "index_type",
        ["origin", "trans"],
        ["n_obs", "icc", "r"],
    )
    unreliable = screening.unreliable().select(
        *SERIES_KEY, lit(True).alias("is_unreliable")
    )
    return (
        screening.rules.select(*SERIES_KEY, "dimension")
        .join(reliability_wide, SERIES_KEY)
        .join(unreliable, SERIES_KEY, "left")
        .fillna({"is_unreliable": False})
    )


def low_reliability_fits(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Check whether careless responders or outliers explain the unreliable indices.

    Regresses retest on test three times: on all pairs, excluding careless responders, and also
    excluding the outliers among the remaining pairs.
    """
    screening = ScreeningPipeline.read(spark, data_dir, design)
    game_filter = engagement.is_self_paced() & (
        col("game_name_abbr") == design.careless_game
    )
    fast_responders = engagement.fast_responders(
        Uploads.read(spark, data_dir, game_filter).parsed(["rt"])
    )
    careless_users = fast_responders.select(
        "user_id", lit(True).alias("is_careless")
    ).distinct()
    unreliable_scores = apply_exclusions(
        choose_variant(screening.pooled),
        series=screening.unreliable(),
        keep_series=True,
    )
    pairs = stash(
        unreliable_scores.select(*SERIES_KEY, *OCCASIONS, "user_id").join(
            careless_users, "user_id", "left"
        )
    )

    # Nulling the test score excludes a pair from the fit but keeps its series in the report.
    def nullify_flagged(df: DataFrame, flag_column: str) -> DataFrame:
        return df.withColumn(
            "test", when(col(flag_column), None).otherwise(col("test"))
        )

    attentive_pairs = nullify_flagged(pairs, "is_careless")
    stages = {
        "all": pairs,
        "no_careless": attentive_pairs,
        "no_outliers": nullify_flagged(
            outliers.flag_robust_outliers(attentive_pairs, SERIES_KEY), "is_outlier"
        ),
    }
    return reliability.fit_linear_regression(
        union_tagged(stages, "stage"), [*SERIES_KEY, "stage"], *OCCASIONS
    )


def icc_pearson_fit(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Regress Pearson's r on the ICC across indices and return the fit and residuals."""
    estimates = retest_reliability(spark, data_dir, design).dropna(subset=["icc", "r"])
    fit = reliability.fit_linear_regression(estimates, [], "icc", "r").first()
    fit_stats = {
        "slope": fit["slope"],
        "intercept": fit["intercept"],
        "agreement": fit["r"],
    }
    return (
        estimates.drop("n_obs")
        .withColumns(
            {name: lit(value).cast("double") for name, value in fit_stats.items()}
        )
        .withColumn("residual", expr("r - (intercept + slope * icc)"))
    )


def wide_score_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEFAULT,
) -> DataFrame:
    """Export the selected test scores, outliers removed, as one row per user.

    The stored table `wide_scores` has one named column per series. The returned DataFrame has the
    same values in a `scores` array, and the names of the non-null ones in `filled_columns`.
    """
    store = StageStore(
        spark, out_dir, job="wide_score_table", data=data_dir, design=design
    )
    inliers = ScreeningPipeline(
        ParquetTables(spark, data_dir, design.rules_dir), store, design
    ).inliers()
    test_scores = store.stage(
        "tests", lambda: inliers.select("user_id", *SERIES_KEY, "test")
    )
    labelled = label_variables(
        broadcast_if_small(test_scores.select(SERIES_KEY).distinct())
    )
    series_rows = collect_distinct_levels(
        labelled.select(struct(*SERIES_KEY, "variable").alias("one")), "one"
    )
    variable_names = [row["variable"] for row in series_rows]
    columns = disambiguate_column_names(variable_names, taken=["user_id"])

    def pivot_scores() -> DataFrame:
        keyed = test_scores.withColumn("series", array(*SERIES_KEY))
        score_exprs = [
            col("profile")[lit([row[key] for key in SERIES_KEY])] for row in series_rows
        ]
        profiles = pack_profiles(keyed, ["user_id"], "series", "test")
        return profiles.select("user_id", *score_exprs).toDF("user_id", *columns)

    score_array = array(*[quoted(name) for name in columns]).cast("array<double>")
    user_scores = store.stage("wide_scores", pivot_scores).select(
        "user_id", score_array.alias("scores")
    )
    non_null_names = F.filter(
        string_array(variable_names), lambda _, i: col("scores")[i].isNotNull()
    )
    return user_scores.withColumn("filled_columns", non_null_names)


def screened_scores(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Build analysis-ready scores: drop outliers and unreliable indices, transform skewed ones."""
    screening = ScreeningPipeline.read(spark, data_dir, design)
    users = screening.tables["participants"]
    return attach_school_group(screening.cells(), users, design.main_schools)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences for every series in the archive from approximate quartiles."""
    scores = stash(_read_archived_scores(spark, data_dir))
    return outliers.compute_approx_fences(scores, ["game_id", "index_name"], "score")


def approx_qq_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the normality of every series in the archive using 99 approximate percentiles."""
    scores = _read_archived_scores(spark, data_dir)
    return distributions.approx_qq_grid(scores, ["game_id", "index_name"], "score")


def _read_archived_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = ParquetTables(spark, data_dir)["index_scores"].where(
        finite_or_null("score").isNotNull()
    )
    deduplicated = archive.select(
        "attempt_id", "game_id", "index_name", "score"
    ).distinct()
    return deduplicated.drop("attempt_id")
