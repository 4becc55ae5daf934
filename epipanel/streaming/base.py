"""Base class for streaming jobs: output directory, checkpointing and exactly-once micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epipanel.sources.store import StoredTable

# Sort columns that define the arrival order of reports.
ARRIVAL_ORDER = ("received_at", "row_id")


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory on shared storage.

    On restart, Spark replays the last incomplete batch with the same batch ID. Every table records
    the last batch it committed, so each batch is applied to each table exactly once.

    State uses the session's state store provider. ``build_session`` configures RocksDB to keep it
    off-heap; set ``spark.sql.streaming.stateStore.providerClass`` the same way in other sessions.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or with ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.foreachBatch(self.process).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def table(self, name: str) -> StoredTable:
        """Return the job's stored table with the given name."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the single stream to process from the inputs, keeping only the required columns."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""


def rebuild_state(batch_df: DataFrame) -> None:
    """Evaluate an already stored batch on replay, since Spark commits its state only if it runs."""
    batch_df.write.format("noop").mode("append").save()
