"""Base classes for streaming jobs: file source, checkpointing and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lexmast import schemas
from lexmast.session import settings
from lexmast.sources.batches import BatchLog, Combine, MergedTable


class StreamJob(ABC):
    """Merges a stream into tables stored alongside its checkpoint in a shared ``state_dir``.

    Aggregates live in these tables instead of Spark's state store, so no watermark is needed to
    bound state and late rows are still counted. On restart, Spark replays the unfinished
    micro-batch with the same batch ID, and tables that already committed it skip it.
    """

    schema: ClassVar[StructType]
    stream_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.folder = spark, state_dir
        self._rejects = BatchLog(spark, f"{state_dir}/rejects")
        self._tables: list[MergedTable] = []

    def watch(
        self,
        input_path: str,
        *,
        files_per_batch: int | None = None,
        available_now: bool = False,
    ) -> StreamingQuery:
        """Start a streaming query over Parquet files arriving in ``input_path``."""
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self.start(reader.parquet(input_path), available_now=available_now)

    def start(
        self, stream_df: DataFrame, *, available_now: bool = False
    ) -> StreamingQuery:
        """Start or resume the query on any streaming DataFrame that matches ``schema``.

        With ``available_now``, process all available data, compact the tables, and then return.
        """
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.handle)
        if available_now:
            writer = writer.trigger(availableNow=True)
        # A streaming query captures the session configuration when it starts.
        with settings(stream_df.sparkSession, self.stream_settings):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        if available_now:
            query.awaitTermination()
            self.compact()
        return query

    def compact(self) -> None:
        """Compact every table to one stored row per key. Call only while no batch is running."""
        for table in self._tables:
            table.compact()

    def table(
        self, name: str, schema: str, key: Sequence[str], combine: Combine
    ) -> MergedTable:
        """Open one of the job's tables and register it for compaction."""
        self._tables.append(
            MergedTable(self.spark, f"{self.folder}/{name}", schema, key, combine)
        )
        return self._tables[-1]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before ``foreachBatch``."""
        return stream_df

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch as the ``foreachBatch`` callback."""
        self.apply(batch_df, batch_id)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result table as of the latest batch."""

    def rejects(self) -> DataFrame:
        """Return all rejected rows."""
        return self._rejects.read("rows", self.schema)

    def screen(self, batch_df: DataFrame, batch_id: int, is_valid: Column) -> DataFrame:
        """Write a batch's invalid rows to the rejects log and return the valid rows."""
        self._rejects.append(
            str(batch_id), rows=batch_df.where(~is_valid.eqNullSafe(True))
        )
        return batch_df.where(is_valid)


class FeedJob(StreamJob):
    """A streaming job that deduplicates the at-least-once tower change feed by ``update_id``.

    Duplicates can arrive at any time, so deduplication state never expires. It is stored on disk
    in RocksDB, regardless of the session's state store provider.
    """

    schema = schemas.TOWER_UPDATE
    stream_settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["update_id"])

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # The state store needs every partition evaluated exactly once, even for a skipped batch.
        batch_df.persist().count()
        try:
            self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()
