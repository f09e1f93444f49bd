"""Base classes that manage checkpoints, output tables and execution for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mindgauge.sources.batch_tables import UpsertTable


class StreamJob(ABC):
    """Incrementally updates an output table under `folder` from a stream.

    Spark replays interrupted batches from its checkpoint and the tables skip committed batches,
    so a job restarted with the same `folder` writes each row exactly once. Records can arrive
    arbitrarily late, so deduplication relies on the stored tables instead of a watermark.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_once)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the output table."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each resulting micro-batch is passed to `store`."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output table."""

    @abstractmethod
    def batches(self) -> list[int]:
        """Return the IDs of the batches committed to the output table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.batches():
            # The batch is already committed, but Spark must recompute it to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into the table `name`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        keys: Sequence[str],
        buckets: int = 1,
    ):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/{name}", keys, buckets)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def batches(self) -> list[int]:
        return self.table.batches()

    def read(self) -> DataFrame:
        return self.table.read()
