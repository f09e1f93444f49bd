"""Queries that compute indices from raw uploads and estimate their reliability.

Queries for a single scorer family use all parseable sessions as uploaded, so that a scorer can be
examined independently of validation. The other queries use validated, corrected sessions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mindgauge.functions.numeric import TOLERANCE
from mindgauge.operators import reliability, scoring
from mindgauge.operators.bounded import find_skewed_groups
from mindgauge.operators.occasions import pair_occasions
from mindgauge.operators.outliers import flag_iqr_outliers
from mindgauge.operators.parsing import split_half
from mindgauge.operators.selection import RULE_KEY
from mindgauge.plans.design import DEFAULT, StudyDesign
from mindgauge.plans.sessions.uploads import Uploads
from mindgauge.sources.scratch import stash


def score_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid session with its game's scorer and return the indices in long format."""
    return scoring.score_sessions(Uploads.read(spark, data_dir).valid())


def split_half_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the odd and even trials of every valid session separately."""
    return _score_halves(Uploads.read(spark, data_dir))


def split_half_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the internal consistency of each index from its odd and even trials."""
    uploads = Uploads.read(spark, data_dir, only=col("consistency") == "prophecy")
    estimates = reliability.compute_split_half_reliability(
        _score_halves(uploads), ["game_id", "index_name"], "session_id"
    )
    return estimates.withColumnRenamed("n", "n_sessions")


def cronbach_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the internal consistency of item-based tests and questionnaires."""
    uploads = Uploads.read(spark, data_dir, only=col("consistency") == "alpha")
    sessions = uploads.valid(["acc", "item", "points"])
    item_scores = stash(scoring.score_items(sessions, keep=["game_id"]))
    return reliability.compute_cronbach_alpha(
        item_scores, ["game_id"]
    ).withColumnRenamed("n", "n_sessions")


def session_retest_reliability(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Compute each index's test-retest ICC from raw uploads and flag the reliable indices."""
    uploads = Uploads.read(spark, data_dir)
    attempts = scoring.score_sessions(uploads.valid()).withColumnRenamed(
        "session_id", "attempt_id"
    )
    skewed_user_keys = find_skewed_groups(uploads.sessions, ["user_id"])
    paired = stash(pair_occasions(attempts, uploads.games, busy_users=skewed_user_keys))
    flagged = flag_iqr_outliers(paired, RULE_KEY, "test")
    return reliability.icc(flagged, RULE_KEY, usable=~col("is_outlier")).withColumn(
        "is_reliable", col("icc") >= design.min_icc - TOLERANCE
    )


def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the correct answers in each session, in total and per test section."""
    return _score_family(spark, data_dir, "accuracy")


def score_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variability of each session's response times on correct trials."""
    return _score_family(spark, data_dir, "rt")


def score_speed_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each session's speed and accuracy into three integrated scores."""
    return _score_family(spark, data_dir, "speed_accuracy")


def score_congruency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's congruency effect (the cost of conflicting stimuli)."""
    return _score_family(spark, data_dir, "congruency")


def score_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's task-switching cost."""
    return _score_family(spark, data_dir, "switching")


def score_cueing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's alerting and orienting effects relative to uncued trials."""
    return _score_family(spark, data_dir, "cueing")


def score_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensitivity, false alarms and misses for each session of a detection task."""
    return _score_family(spark, data_dir, "detection")


def score_dual_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session of a two-channel memory task, per channel and combined."""
    return _score_family(spark, data_dir, "dual_stream")


def score_stop_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each session's stop-signal reaction time."""
    return _score_family(spark, data_dir, "stop_signal")


def score_false_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure true and false recognition, with response bias, in each session."""
    return _score_family(spark, data_dir, "false_memory")


def score_pattern_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the discrimination of similar items from old and new ones in each session."""
    return _score_family(spark, data_dir, "pattern_separation")


def score_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session's memory span by longest sequence, partial and all-or-nothing credit."""
    return _score_family(spark, data_dir, "span")


def score_staircase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each session's perceptual threshold from its adaptive staircase."""
    return _score_family(spark, data_dir, "staircase")


def score_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's mean linear, circular or planar distance from the target."""
    return _score_family(spark, data_dir, "error")


def score_weber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each session's Weber fraction for magnitude comparison."""
    return _score_family(spark, data_dir, "weber")


def score_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each session's visual memory capacity, per set size and on average."""
    return _score_family(spark, data_dir, "capacity")


def score_corrected_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of correct minus incorrect answers in each session."""
    return _score_family(spark, data_dir, "corrected_count")


def score_selection_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure learning from rewards and from losses in each session of a choice task."""
    return _score_family(spark, data_dir, "selection_learning")


def score_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's proportion of perfectly solved puzzles and its planning time."""
    return _score_family(spark, data_dir, "planning")


def score_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum or average each session's points in multitasking games and questionnaires."""
    return _score_family(spark, data_dir, "points")


def _score_family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    sessions = Uploads.read(spark, data_dir, only=col("scorer") == family).parsed()
    return scoring.score_sessions(
        sessions,
        keep=["user_id", "game_id"],
        scorers=scoring.get_scorers_by_name(family),
    )


def _score_halves(uploads: Uploads) -> DataFrame:
    halves = split_half(uploads.valid())
    return scoring.score_sessions(
        halves, ["session_id", "trial_set"], ["user_id", "game_id"]
    )
