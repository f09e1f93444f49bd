"""Streaming jobs for enrolment records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mindgauge.operators.cohorts import battery_progress
from mindgauge.operators.extracts import extract_progress
from mindgauge.streaming.job import UpsertJob


class BatteryCompletion(UpsertJob):
    """Tracks each user's battery progress. An extra enrolment can revert a user to incomplete."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        projects: DataFrame,
        battery: Sequence[str],
    ):
        super().__init__(spark, folder, "completion", ["user_id"])
        self._projects = projects
        self._battery = battery

    def prepare(self, stream: DataFrame) -> DataFrame:
        progress = extract_progress({"enrolments": stream, "projects": self._projects})
        return battery_progress(progress, self._battery)
