"""User engagement checks: above-chance scores and response times long enough to read the items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, expr, size, when

from mindgauge.functions.formulas import total
from mindgauge.functions.numeric import TOLERANCE, strict_sum
from mindgauge.operators.occasions import OCCASIONS, SERIES_KEY
from mindgauge.operators.selection import deduplicate_rules


def chance_thresholds(rules: DataFrame, level: float = 0.95) -> DataFrame:
    """Compute the `level` quantile of each calibrated series' score under random guessing.

    A series is calibrated if its test-retest rule gives `num_trials` and the `chance` of a correct
    guess. The threshold is a count if the index name starts with 'nc', otherwise a proportion.
    """
    calibrated_rules = deduplicate_rules(
        rules.where("study = 'retest' AND num_trials > 0 AND chance > 0 AND chance < 1")
    )
    # Compute the binomial PMF from the ratios of consecutive terms. Counts more than
    # `tail_cutoff` from the mean have negligible probability at double precision.
    tail_cutoff = "(12 * sqrt(num_trials * chance * (1 - chance)) + 40)"
    hit_range = expr(f"""sequence(
        greatest(floor(num_trials * chance - {tail_cutoff}), 0),
        least(ceil(num_trials * chance + {tail_cutoff}), num_trials))""")
    log_ratio = expr(
        "if(hits = 0, 0, ln((num_trials - hits + 1) / hits * chance / (1 - chance)))"
    )
    series_window = Window.partitionBy(SERIES_KEY)
    cumulative_window = series_window.orderBy("hits")
    score = expr("if(startswith(index_name, 'nc'), hits, hits / num_trials)")
    return (
        calibrated_rules.withColumn("hits", explode(hit_range))
        .withColumn("log_weight", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "weight", exp(col("log_weight") - F.max("log_weight").over(series_window))
        )
        .withColumn(
            "cumulative",
            F.sum("weight").over(cumulative_window)
            / F.sum("weight").over(series_window),
        )
        .where(col("cumulative") >= level - 1e-12)
        .groupBy(SERIES_KEY)
        .agg(F.min(score).alias("threshold"))
    )


def flag_motivation(
    paired_scores: DataFrame, thresholds: DataFrame, require_retest: bool = True
) -> DataFrame:
    """Add `threshold` and `is_motivated` (null if the threshold or a required score is missing)."""
    required_occasions = OCCASIONS if require_retest else ["test"]
    has_scores = expr(
        " AND ".join(f"{occasion} IS NOT NULL" for occasion in required_occasions)
    )
    above_chance = col("test") - col("threshold") > TOLERANCE
    return paired_scores.join(thresholds, SERIES_KEY, "left").withColumn(
        "is_motivated", when(has_scores, above_chance)
    )


def check_chance(
    paired_scores: DataFrame, thresholds: DataFrame, require_retest: bool = True
) -> DataFrame:
    """Flag whether each pair's test score is above chance, dropping pairs that can't be checked."""
    return flag_motivation(paired_scores, thresholds, require_retest).where(
        "is_motivated IS NOT NULL"
    )


def motivation_summary(checked_pairs: DataFrame) -> DataFrame:
    """Count the checked pairs per game and `is_motivated`, with their share of the game's total."""
    counts = checked_pairs.groupBy("game_name", "is_motivated").agg(
        count("*").alias("n")
    )
    return counts.withColumn("share", expr("n / sum(n) OVER (PARTITION BY game_name)"))


def is_self_paced() -> Column:
    """Return a predicate for catalog games that are untimed and scored by accuracy alone."""
    return col("scorer") == "accuracy"


def fast_responders(sessions: DataFrame, threshold_ms: float = 2000) -> DataFrame:
    """Return users whose mean `rt` over all trials of a game is below `threshold_ms`.

    A user is not flagged for a game if any of their trials in it has a null `rt`.
    """
    session_totals = sessions.select(
        "user_id",
        "game_id",
        size("trials").alias("n_trials"),
        expr(total("trials.rt")).alias("time_taken"),
    )
    return (
        session_totals.groupBy("user_id", "game_id")
        .agg(
            F.sum("n_trials").alias("n_trials"),
            (strict_sum("time_taken") / F.sum("n_trials")).alias("mean_rt"),
        )
        .where(col("mean_rt") < threshold_ms)
    )
