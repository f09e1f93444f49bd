"""Queries that extract users, sessions and related data for the two study cohorts."""

from pyspark.sql import DataFrame, SparkSession

from mindgauge.operators import extracts
from mindgauge.plans.design import DEFAULT, StudyDesign
from mindgauge.sources.stages import StageStore
from mindgauge.sources.tables import ParquetTables


def extract_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEFAULT,
) -> DataFrame:
    """Extract each cohort's distinct sessions, partitioned by study and game."""
    tables = ParquetTables(spark, data_dir)
    partition_cols = ["study", "game_id"]
    store = StageStore(
        spark, out_dir, job="extract_sessions", data=data_dir, design=design
    )
    return store.stage(
        "sessions",
        lambda: extracts.extract_sessions(tables, design.cohorts),
        partition_by=partition_cols,
    )


def extract_users(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """List the demographics of each cohort's users who are enrolled in a course with a game."""
    users = extracts.extract_users(ParquetTables(spark, data_dir), design.cohorts)
    return users.select("user_id", "study", *users.drop("user_id", "study").columns)


def extract_games(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """List the games assigned to each cohort, including unplayed games."""
    return extracts.extract_games(ParquetTables(spark, data_dir), design.cohorts)


def extract_progress(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """List the progress of every enrolment in the single-occasion cohort."""
    return extracts.extract_progress(
        ParquetTables(spark, data_dir), [design.single]
    ).drop("study")


def extract_platform_scores(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Extract each cohort's distinct platform-computed ability scores."""
    return extracts.extract_scores(ParquetTables(spark, data_dir), design.cohorts)


def extract_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ability taxonomy used by the platform's scores."""
    return extracts.extract_abilities(ParquetTables(spark, data_dir))


def completed_users(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT
) -> DataFrame:
    """Find the users who completed every project in the battery."""
    return extracts.extract_finishers(
        ParquetTables(spark, data_dir), design.battery_projects
    )
