"""Utilities for reading, sampling, deduplicating and joining corpus tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from mindgauge.llm.blocks import temp_column_name
from mindgauge.operators.bounded import broadcast_if_small, find_skewed_groups
from mindgauge.sources.scratch import stash

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<directory>/<name>.parquet`."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few partitions to use every core."""
    docs = read_table(spark, directory, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism)
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training, by `doc_id` hash."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return coalesce(bucket == 0, lit(True))


def bounded_sample(
    df: DataFrame, max_rows: int, *keys: str, seed: int = 0
) -> DataFrame:
    """Sample the `max_rows` rows with the smallest hashes of `keys`, regardless of partitioning.

    The row count sets a hash threshold so that only about `2 * max_rows` rows reach the final sort.
    """
    uniform_hash = shiftrightunsigned(xxhash64(*keys, lit(seed)), 11) / 2**53
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(uniform_hash < fraction).orderBy(uniform_hash, *keys).limit(max_rows)
    )


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep one row per `key`, choosing the greatest `order_col`. All null-key rows are kept.

    Duplicates are detected on the key column alone, so only duplicate rows are shuffled in full.
    """
    key_counts = df.select(key).dropna().groupBy(key).count()
    duplicate_keys = stash(key_counts.where("count > 1").select(key))
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys)
    max_row = max_by(struct("*"), struct(order_col)).alias("chosen")
    deduped_df = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("chosen.*")
    )
    return exclude_keys(df, duplicate_keys, key).union(deduped_df)


def exclude_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti-join `df` on `key` against the single-column `keys_df`, preserving column order."""
    right_key = temp_column_name()
    return df.join(keys_df.toDF(right_key), col(key) == col(right_key), "left_anti")


def salted_join(
    materialized_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a materialized table to a lookup table with one row per join key.

    Keys are counted first to detect skew. Rows with a skewed key are salted across as many tasks
    as needed, and the matching lookup row is replicated for each salt value.
    """
    keys = list(keys)
    tasks_col = temp_column_name()
    salt_col = temp_column_name()
    skewed_keys = find_skewed_groups(materialized_df, keys).toDF(*keys, tasks_col)
    n_salts = coalesce(tasks_col, lit(1))
    row_salt = pmod(xxhash64(*materialized_df.columns), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_df = materialized_df.join(skewed_keys, keys, "left").withColumn(
        salt_col, row_salt
    )
    replicated_df = lookup_df.join(skewed_keys, keys, "left").withColumn(
        salt_col, all_salts
    )
    return (
        salted_df.drop(tasks_col)
        .join(replicated_df.drop(tasks_col), [*keys, salt_col], how)
        .drop(salt_col)
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` with `stash` and have Spark delete the job's shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stash(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
