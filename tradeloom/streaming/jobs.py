"""Base classes for streaming jobs, providing an output and checkpoint directory and two trigger modes."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that incrementally updates an output table.

    Progress is checkpointed under ``path``. A stopped or failed job resumes from the checkpoint on its next run,
    with exactly-once semantics.
    """

    spark: SparkSession
    path: str

    @abstractmethod
    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer from ``source_df`` to the output table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def catch_up(self, source_df: DataFrame) -> Self:
        """Process all available input, then stop."""
        self._start(source_df, availableNow=True).awaitTermination()
        return self

    def start(self, source_df: DataFrame, every: str = "30 seconds") -> StreamingQuery:
        """Start the query in the background, with ``every`` as the processing-time trigger interval."""
        return self._start(source_df, processingTime=every)

    def _start(self, source_df: DataFrame, **trigger) -> StreamingQuery:
        return (
            self.writer(source_df)
            .option("checkpointLocation", f"{self.path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class MicroBatchJob(StreamJob):
    """A job that writes each micro-batch as a load keyed by batch ID. After a failure, Spark replays the same batch."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self.process)
