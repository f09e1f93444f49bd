"""Entry points that run each study on a data directory, defaulting to its cohort in the design."""

from pyspark.sql import DataFrame, SparkSession

from mindgauge.operators.cohorts import Cohort
from mindgauge.plans.design import DEFAULT, StudyDesign
from mindgauge.plans.studies.jobs import run_retest, run_single_occasion
from mindgauge.sources.stages import StageStore
from mindgauge.sources.tables import ParquetTables


def single_occasion_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEFAULT,
    cohort: Cohort | None = None,
) -> DataFrame:
    """Compute selected, oriented, outlier-flagged indices for users who completed the battery."""
    cohort = cohort or design.single
    battery = design.battery_projects
    settings = {
        "data": data_dir,
        "cohort": cohort,
        "battery": battery,
        "rules": design.rules_dir,
    }
    store = StageStore(spark, out_dir, job="single_occasion_study", **settings)
    tables = ParquetTables(spark, data_dir, design.rules_dir)
    return run_single_occasion(tables, cohort, battery, store)


def retest_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEFAULT,
    cohort: Cohort | None = None,
) -> DataFrame:
    """Compute paired whole-session and split-half scores from raw uploads and flag guessing."""
    cohort = cohort or design.retest
    settings = {"data": data_dir, "cohort": cohort, "rules": design.rules_dir}
    store = StageStore(spark, out_dir, job="retest_study", **settings)
    return run_retest(ParquetTables(spark, data_dir, design.rules_dir), cohort, store)
