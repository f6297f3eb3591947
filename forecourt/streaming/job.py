"""Base class for streaming jobs: checkpointing, triggers and micro-batch handling."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@contextmanager
def held(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for repeated reads. Lost partitions are recomputed from the source."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


class StreamJob(ABC):
    """Runs ``stream`` and stores its checkpoint under ``root``, alongside the job's output."""

    def __init__(self, stream: DataFrame, root: str, output_mode: str = "append"):
        self._stream = stream
        self._checkpoint = f"{root}/checkpoint"
        self._output_mode = output_mode

    @abstractmethod
    def add_batch(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch. After a failure, it is replayed with the same ``batch`` ID."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one.

        With a trigger interval such as ``"60 minutes"``, the job runs until it is stopped.
        Without one, it processes all available data and terminates.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._stream.writeStream.outputMode(self._output_mode)
            .foreachBatch(self.add_batch)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> Self:
        """Process all available data and block until the query terminates."""
        self.start().awaitTermination()
        return self
