"""Load gateway files so that the latest delivery of each file name replaces earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, explode, max_by, struct

from loadledger.functions.exact import exact_sum
from loadledger.operators.corrections import READING_KEY
from loadledger.operators.ordering import get_latest_per_key
from loadledger.operators.prepare import enrich_readings
from loadledger.operators.skew import lookup_join
from loadledger.sources.deliveries import filter_valid_lines, parse_deliveries
from loadledger.sources.store import MONTH_COLUMN, MeterStore, with_month
from loadledger.workspace import materialize

_FILE_KEY = ["file_id"]
_DELIVERY_ORDER = ["delivered_at", "file_id"]


def load_latest_deliveries(store: MeterStore, files: DataFrame) -> None:
    """Load the valid lines of new files and delete the rows of the deliveries they supersede.

    The load is idempotent and files may arrive in any order. A file is logged only after its rows
    are written, so an interrupted load is safe to rerun. Previously merged corrections take
    precedence over rows from the files.
    """
    file_log = store.loaded_files
    new_files = files.join(file_log.read_for_update(), _FILE_KEY, "left_anti")
    parsed = with_month(
        enrich_readings(filter_valid_lines(parse_deliveries(new_files)))
    )
    with store.with_new_ids(parsed) as new_rows:
        months_by_file = new_rows.groupBy(_FILE_KEY).agg(
            collect_set(MONTH_COLUMN).alias("months")
        )
        new_entries = materialize(
            new_files.drop("content").join(months_by_file, _FILE_KEY, "left")
        )
        if new_entries.isEmpty():
            return
        file_versions = (
            file_log.read()
            .join(new_entries, "file_name", "left_semi")
            .unionByName(new_entries)
        )
        latest_ids = materialize(
            get_latest_per_key(file_versions, ["file_name"], _DELIVERY_ORDER).select(
                _FILE_KEY
            )
        )
        # Include the new files' own ids, since an interrupted load may have left their rows behind.
        stale_ids = (
            file_versions.select(_FILE_KEY)
            .subtract(latest_ids)
            .union(new_entries.select(_FILE_KEY))
        )

        months = store.readings.partitions_of(
            file_versions.select(explode("months").alias(MONTH_COLUMN))
        )
        existing_rows = store.readings.read_for_update(months)
        corrected_keys = existing_rows.filter(col("delivery_id").isNotNull()).select(
            READING_KEY
        )
        rows_to_insert = lookup_join(
            lookup_join(new_rows, latest_ids, _FILE_KEY, "left_semi"),
            corrected_keys,
            READING_KEY,
            "left_anti",
        )
        retained_rows = lookup_join(existing_rows, stale_ids, _FILE_KEY, "left_anti")
        store.readings.rewrite(
            retained_rows.unionByName(rows_to_insert, allowMissingColumns=True), months
        )
    file_log.append(new_entries)


def summarize_stored_files(store: MeterStore) -> DataFrame:
    """Return each file name's latest delivery, delivery count, stored row count and total kWh."""
    delivery_stats = (
        store.loaded_files.read()
        .groupBy("file_name")
        .agg(
            max_by("file_id", struct(*_DELIVERY_ORDER)).alias("file_id"),
            count("*").alias("deliveries"),
        )
    )
    reading_totals = (
        store.readings.read()
        .groupBy("file_name")
        .agg(count("*").alias("stored_rows"), exact_sum("kwh").alias("total_kwh"))
    )
    return delivery_stats.join(reading_totals, "file_name", "left").fillna(
        0, ["stored_rows", "total_kwh"]
    )
