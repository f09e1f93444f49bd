"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, is computed only once, and allows column pruning in
downstream reads.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mindgauge.sources import files


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mindgauge-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory that is shared by all executors and deleted on application exit."""
    return files.create_temp_dir(
        spark, f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"
    )


def stash(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a scratch table and read it back to truncate its lineage."""
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "stash")
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)
