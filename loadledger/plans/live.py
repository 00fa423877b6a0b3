"""Sync one store from the batch load, streamed files, corrections and register updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnotnull

from loadledger.plans.corrections import merge_late_readings
from loadledger.plans.loading import report_load_summary, rebuild_tables
from loadledger.plans.register import merge_updates
from loadledger.sources.dataset import Dataset
from loadledger.sources.store import MeterStore
from loadledger.streaming.feed import FeedIngest


def sync_store(store: MeterStore, data: Dataset) -> None:
    """Incrementally ingest new input from ``data`` into the store and report a load summary.

    The batch load runs only once, the stream resumes from its checkpoint, and merging corrections
    or updates is idempotent. It is therefore safe to rerun after a failure or for new input.
    """
    batch_loaded_marker = store.readings.note("batch_loaded")
    if not batch_loaded_marker.read_text():
        rebuild_tables(store, *map(data.table, ["readings", "tariff_rates", "devices"]))
        batch_loaded_marker.write_text("true")
    FeedIngest(store).start(data.stream("feed_files")).awaitTermination()
    merge_late_readings(store, data.table("late_readings"))
    merge_updates(store, data.table("device_updates"))
    report_load_summary(store)


def count_rows_by_origin(store: MeterStore) -> DataFrame:
    """Count each meter's stored readings by source: batch load, streamed file or correction."""
    is_late = isnotnull("delivery_id")
    is_streamed = isnotnull("file_id")
    return (
        store.readings.read()
        .groupBy("device_id")
        .agg(
            count_if(~is_late & ~is_streamed).alias("batch_rows"),
            count_if(is_streamed).alias("streamed_rows"),
            count_if(is_late).alias("late_rows"),
        )
    )
