"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadledger.sources.store import MeterStore
from loadledger.workspace import cached


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into the tables of a store.

    Spark checkpoints its progress in the store and replays the in-flight batch after a restart, so
    :meth:`apply` must be idempotent.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, store: MeterStore):
        self.store = store

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of the transformed stream into the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output from the stored tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"5 minutes"``).

        Without an interval, the query processes all available input and then stops.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/checkpoints/{self.name}")
            .foreachBatch(self._apply_cached)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.apply(batch_df, batch_id)
