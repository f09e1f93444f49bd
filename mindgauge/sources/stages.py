"""Materialized stages for resuming interrupted jobs and sharing tables with downstream jobs."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, is_dataclass
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mindgauge.sources import files
from mindgauge.sources.scratch import create_scratch_dir

_SCHEMA_FILE = "_schema.json"
_SETTINGS_FILE = "_settings.json"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _make_staging_path(path: str) -> str:
    """Return a unique sibling of `path`, prefixed with an underscore so Spark readers skip it."""
    parent, sep, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{sep}_pending-{uuid4().hex}"


def materialize(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    metadata_files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `df` as a new Parquet table at `path` and read it back.

    The table is written to a staging path and committed with an atomic rename. Existing data is
    never overwritten. `metadata_files` maps the names of small sidecar files to their contents.
    """
    spark = df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    staging_path = _make_staging_path(path)
    df.write.partitionBy(*partition_by).parquet(staging_path)
    for name, text in {
        _SCHEMA_FILE: df.schema.json(),
        **(metadata_files or {}),
    }.items():
        files.write_text(spark, f"{staging_path}/{name}", text)
    files.rename(spark, staging_path, path)
    return _read(spark, path, df.schema)


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 40) -> Iterator[None]:
    """Temporarily enable concurrent file writers so partitioned writes skip the per-task sort.

    Use this when the input table has the same partitioning as the output. Each task then writes
    only a few partitions (at most 32 by default), while its rows can expand to 100 times their
    on-disk size. Spark falls back to sorting the remaining rows beyond `open_files` partitions.
    """
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), open_files))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def read_materialized_schema(spark: SparkSession, path: str) -> StructType:
    """Read a table's saved schema, which is exact even for partition columns and empty tables."""
    return StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/{_SCHEMA_FILE}"))
    )


def read_materialized(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `materialize`."""
    return _read(spark, path, read_materialized_schema(spark, path))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


class StageStore:
    """Manages a job's output directory, with one Parquet table per completed stage.

    If `folder` is omitted, stages go to a scratch directory that is deleted on application exit.
    `settings` are the parameters the stages depend on, such as a cohort or a seed. They are saved
    with the stages, and a rerun with different settings fails instead of reading stale tables.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, **settings: Any):
        self.spark = spark
        self.folder = folder or create_scratch_dir(spark, "stages")
        self._opened: dict[str, DataFrame] = {}
        if folder:
            self._pin(
                json.dumps(
                    settings, indent=2, sort_keys=True, default=_serialize_setting
                )
            )

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the stage `name`, calling `build` only if it has not been materialized yet."""
        path = f"{self.folder}/{name}"
        if name not in self._opened and not files.exists(self.spark, path):
            self._opened[name] = materialize(build(), path, partition_by)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a completed stage."""
        if name not in self._opened:
            self._opened[name] = read_materialized(self.spark, f"{self.folder}/{name}")
        return self._opened[name]

    @contextmanager
    def alongside(self, **builders: Callable[[], DataFrame]) -> Iterator[None]:
        """Build the given stages concurrently with the `with` block and wait for them on exit.

        Use this for reports that no other stage depends on, so they run on idle cores without
        blocking the job. Their upstream stages must already be complete.
        """
        with ThreadPoolExecutor(len(builders)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.stage), name, build
                )
                for name, build in builders.items()
            ]
            yield
            for future in futures:
                future.result()

    def _pin(self, settings_json: str) -> None:
        path = f"{self.folder}/{_SETTINGS_FILE}"
        if not files.exists(self.spark, path):
            staging_path = _make_staging_path(path)
            files.write_text(self.spark, staging_path, settings_json)
            files.rename(self.spark, staging_path, path)
        elif files.read_text(self.spark, path) != settings_json:
            raise ValueError(
                f"{self.folder} holds a run with other settings; use a new folder"
            )


def _serialize_setting(setting: Any) -> Any:
    return asdict(setting) if is_dataclass(setting) else str(setting)
