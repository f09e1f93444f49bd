"""Read the platform's tables from a directory of Parquet data."""

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from mindgauge.operators.bounded import (
    broadcast_if_small,
    broadcast_materialized_if_small,
)
from mindgauge.sources.rule_sheets import read_rules
from mindgauge.sources.schemas import LOOKUP_TABLES, SCHEMAS

# Jobs accept any mapping from table name to DataFrame, so tables can also come from a catalog or
# a JDBC source.
Tables = Mapping[str, DataFrame]


class ParquetTables(Tables):
    """Lazily reads `<folder>/<name>.parquet` with its declared schema.

    Lookup tables get a broadcast hint if they pass a size check, because shuffling on their keys
    would be skewed by the most played game or the most frequent term. If `rules_dir` is set,
    `index_rules` is read from the CSV files in that directory instead.
    """

    def __init__(self, spark: SparkSession, folder: str, rules_dir: str | None = None):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}
        if rules_dir:
            self._opened["index_rules"] = broadcast_if_small(
                read_rules(spark, rules_dir)
            )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(SCHEMAS[name])
            df = reader.parquet(f"{self._folder}/{name}.parquet")
            is_lookup = name in LOOKUP_TABLES
            self._opened[name] = (
                broadcast_materialized_if_small(df) if is_lookup else df
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read `table` as a stream of Parquet files from a landing directory."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def compute_task_count(df: DataFrame) -> int:
    """Return a table scan's partition count, rounded up to a multiple of the core count.

    Use this to size compute-heavy stages. With one more file than there are cores, Spark would
    otherwise read two files per task and leave half the cores idle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(df.rdd.getNumPartitions() / num_cores))
