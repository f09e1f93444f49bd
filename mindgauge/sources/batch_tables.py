"""Append and upsert Parquet tables for incremental and streaming jobs.

Each batch is committed atomically as a `batch=<id>` directory. Writes are idempotent: an existing
batch ID is skipped, so replaying a batch after a restart does not create duplicates.
"""

import json
import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from mindgauge.sources import files
from mindgauge.sources.stages import (
    materialize,
    read_materialized,
    read_materialized_schema,
)

_BATCH_PREFIX = "batch="
_MANIFEST_FILE = "_earlier.json"


class AppendTable:
    """A table appended to in batches, optionally partitioned by the column `by`.

    Partition values must be integers or path-safe strings. A batch can also overwrite partitions.
    Its manifest lists the earlier batches still active for each partition, so readers skip
    superseded files and a retention policy can clean them up.
    """

    def __init__(self, spark: SparkSession, folder: str, by: str | None = None):
        self._spark = spark
        self._folder = folder
        self._by = by

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, self._values(self._folder, _BATCH_PREFIX)))

    def append(self, df: DataFrame, batch_id: int, replace: Collection = ()) -> None:
        """Append `df` as batch `batch_id`, overwriting the partitions listed in `replace`."""
        if not files.exists(self._spark, self._path(batch_id)):
            active = self._live()
            manifest = {
                part: active[part] for part in active.keys() - map(str, replace)
            }
            metadata_files = {_MANIFEST_FILE: json.dumps(manifest)}
            materialize(
                df, self._path(batch_id), [self._by] if self._by else [], metadata_files
            )

    def read(
        self, as_of: int | None = None, parts: Collection | None = None
    ) -> DataFrame:
        """Read rows with their `batch`, optionally as of batch `as_of` or for partitions `parts`."""
        committed = self._finished(as_of)
        if not committed:
            raise FileNotFoundError(f"{self._folder} has no finished batch yet")
        paths = [
            self._path(batch_id) + (f"/{self._by}={part}" if self._by else "")
            for part, batch_ids in self._live(as_of).items()
            if parts is None or part in map(str, parts)
            for batch_id in batch_ids
        ]
        schema = read_materialized_schema(self._spark, self._path(committed[-1])).add(
            "batch", "long"
        )
        if not paths:
            return self._spark.createDataFrame([], schema.toNullable())
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._folder)
            .parquet(*paths)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return read_materialized(self._spark, self._path(batch_id))

    def scattered(self, min_batches: int) -> set[int]:
        """Return the integer partitions fragmented across at least `min_batches` batches."""
        return {
            int(part) for part, ids in self._live().items() if len(ids) >= min_batches
        }

    def _live(self, as_of: int | None = None) -> dict[str, list[int]]:
        if not (committed := self._finished(as_of)):
            return {}
        path = self._path(committed[-1])
        active = json.loads(files.read_text(self._spark, f"{path}/{_MANIFEST_FILE}"))
        for part in self._values(path, f"{self._by}=") if self._by else [""]:
            active.setdefault(part, []).append(committed[-1])
        return active

    def _finished(self, as_of: int | None) -> list[int]:
        return [
            batch_id
            for batch_id in self.batches()
            if as_of is None or batch_id <= as_of
        ]

    def _values(self, folder: str, prefix: str) -> list[str]:
        names = files.list_names(self._spark, folder)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/{_BATCH_PREFIX}{batch_id}"


class UpsertTable:
    """A merge-on-read table with one current row per key, hash-bucketed on the first key column.

    The number of `buckets` is fixed. Each batch stores only changed rows, and reads return the
    latest row per key. A bucket is compacted once it spans `snapshot_every` batches, which bounds
    the number of batches a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        buckets: int = 1,
        snapshot_every: int = 16,
    ):
        self._log = AppendTable(spark, f"{folder}/buckets={buckets}", by="bucket")
        self._keys = list(keys)
        self._buckets = buckets
        self._snapshot_every = snapshot_every
        if set(files.list_names(spark, folder)) - {f"buckets={buckets}"}:
            raise ValueError(f"{folder} holds a table with another number of buckets")

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._log.batches()

    def slices(self, min_slices: int) -> tuple[Column, int]:
        """Split the buckets evenly into at least `min_slices` slices in total.

        Return the slice ID expression and the number of slices.
        """
        num_slices = self._buckets * math.ceil(min_slices / self._buckets)
        return pmod(xxhash64(self._keys[0]), lit(num_slices)).cast("int"), num_slices

    def upsert(self, changes: DataFrame, batch_id: int, sliced: bool = False) -> None:
        """Upsert `changes`, which must have one row per key.

        Set `sliced` if each task already holds a single slice (see `slices`). This skips the
        rebalance unless a compaction is due.
        """
        if to_compact := self._log.scattered(self._snapshot_every):
            versioned = changes.withColumn("batch", lit(batch_id))
            changes = self._newest(
                self._log.read(parts=to_compact).drop("bucket").unionByName(versioned)
            )
        bucketed = changes.withColumn("bucket", self._bucket())
        skip_rebalance = self._buckets == 1 or (sliced and not to_compact)
        partitioned = (
            bucketed if skip_rebalance else bucketed.hint("rebalance", "bucket")
        )
        self._log.append(partitioned, batch_id, replace=to_compact)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._log.read().drop("bucket"))

    def versions(self, near: DataFrame) -> DataFrame:
        """Read the buckets that the keys in `near` hash to, including uncompacted old versions."""
        bucket_ids = [
            bucket for (bucket,) in near.select(self._bucket()).distinct().collect()
        ]
        return self._log.read(parts=bucket_ids).drop("bucket")

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._keys[0]), lit(self._buckets))

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(self._keys).orderBy(desc("batch"))
        )
        return df.withColumn("_age", row_num).where("_age = 1").drop("_age", "batch")


def get_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct `incoming` rows that have no match in `existing` on `keys`.

    Map-side deduplication runs first to avoid key skew. The first key column roughly increases
    with arrival time, so filtering on its range lets the scan skip most existing files.
    """
    min_key, max_key = incoming.agg(F.min(keys[0]), F.max(keys[0])).first()
    existing_keys = existing.where(col(keys[0]).between(min_key, max_key)).select(*keys)
    return incoming.distinct().join(existing_keys, list(keys), "left_anti")
