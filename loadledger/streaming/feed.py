"""Streaming ingestion of gateway files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnotnull

from loadledger.functions import clock
from loadledger.functions.exact import exact_sum
from loadledger.operators.anomalies import is_labelled_anomaly
from loadledger.operators.prepare import enrich_readings
from loadledger.plans.compaction import compact
from loadledger.sources.deliveries import (
    filter_valid_lines,
    parse_deliveries,
    rejected_lines,
)
from loadledger.sources.store import MeterStore, with_month
from loadledger.streaming.job import StreamJob


class FeedIngest(StreamJob):
    """Append valid lines from incoming files to the readings table and quarantine invalid ones.

    Each table records its last committed batch id, so replaying a batch is idempotent. Small files
    in the readings table are compacted every ``compact_every`` batches.
    """

    name = "feed_ingest"

    def __init__(self, store: MeterStore, compact_every: int = 100):
        super().__init__(store)
        self.compact_every = compact_every
        self.rejected = store.table(
            "streamed_rejects",
            "file_id bigint, file_name string, line string, reason string",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_deliveries(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.store.with_new_ids(
            with_month(enrich_readings(filter_valid_lines(batch_df)))
        ) as readings_df:
            self.store.readings.append(readings_df, batch=(self.name, batch_id))
        self.rejected.append(rejected_lines(batch_df), batch=(self.name, batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            compact(self.store.readings)

    def result(self) -> DataFrame:
        """Return reading count, anomaly count and energy per meter and date for ingested files."""
        return (
            self.store.readings.read()
            .filter(isnotnull("file_id"))
            .groupBy("device_id", clock.reading_date("timestamp").alias("date"))
            .agg(
                count("*").alias("reading_count"),
                count_if(is_labelled_anomaly()).alias("anomaly_count"),
                exact_sum("kwh").alias("total_kwh"),
            )
        )
