"""General factor analysis of the single-occasion scores.

Jobs that run on the archive reuse each other's stages when they share an output directory. For
example, the validity study reuses the models fitted by the stability study.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from mindgauge.operators.distributions import describe_indices
from mindgauge.operators.reshape import union_runs, union_tagged
from mindgauge.plans.design import DEFAULT, StudyDesign
from mindgauge.plans.studies.queries import single_occasion_study
from mindgauge.sources.stages import StageStore
from mindgauge.sources.tables import ParquetTables

SEEDS = (1, 2, 3)
