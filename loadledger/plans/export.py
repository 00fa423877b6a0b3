"""Export readings to downstream systems."""

from pyspark.sql import DataFrame

from loadledger.operators.prepare import merge_feeds, sort_readings
from loadledger.operators.profiling import profile_readings
from loadledger.sources.csv_feed import (
    normalize_for_export,
    read_export,
    write_readings_csv,
)
from loadledger.sources.store import MeterStore


def export_readings_csv(store: MeterStore, *feeds: DataFrame) -> DataFrame:
    """Merge the feeds into CSV files, globally sorted by time and meter in file name order.

    Overwrites the store's ``export`` directory and writes a data profile to ``export_profile``.
    Returns the rows read back from the exported files.
    """
    export_dir = f"{store.root}/export"
    # Normalize before sorting so that the sort order holds for the values as they are read back.
    merged = normalize_for_export(merge_feeds(*feeds))
    write_readings_csv(sort_readings(merged), export_dir, mode="overwrite")
    store.report("export_profile", profile_readings(merged))
    return read_export(store.spark, export_dir)
