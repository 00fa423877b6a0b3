"""Incrementally update stored tables with backfills and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64

from loadledger.functions.clock import month_label
from loadledger.operators.consumption import compute_cumulative_energy
from loadledger.operators.corrections import (
    apply_corrections,
    get_corrected_days,
    filter_by_meter_days,
    recompute_daily_energy,
    get_latest_corrections,
)
from loadledger.operators.ordering import get_latest_per_key
from loadledger.operators.prepare import filter_incomplete_readings
from loadledger.schemas import INPUT_SCHEMAS
from loadledger.sources.store import MeterStore, filter_by_months, with_month
from loadledger.sources.stored_table import StoredTable
from loadledger.workspace import materialize

PARTITION_COLUMN = "part"


def merge_late_readings(store: MeterStore, late_feed: DataFrame) -> None:
    """Upsert late-arriving rows into the stored readings, rewriting only the affected months.

    Incomplete rows are quarantined in ``rejected_late_readings``, once per delivery.
    """
    rejected_table = store.table(
        "rejected_late_readings", INPUT_SCHEMAS["late_readings"]
    )
    incomplete = filter_incomplete_readings(late_feed)
    rejected_table.append(
        incomplete.join(rejected_table.read_for_update(), "delivery_id", "left_anti")
    )
    with store.with_new_ids(
        with_month(get_latest_corrections(late_feed))
    ) as corrections:
        months = store.readings.partitions_of(corrections)
        merged = apply_corrections(store.readings.read_for_update(months), corrections)
        store.readings.rewrite(merged, months)


def get_daily_energy_table(store: MeterStore) -> StoredTable:
    """Return the table of daily energy, running total and correction flag per meter and day.

    It is partitioned by meter hash bucket and month, e.g. ``5_2021-01``. A correction also affects
    its meter's later months, but never another bucket.
    """
    schema = "device_id string, date date, daily_kwh double, cum_kwh double, corrected boolean"
    return store.table(
        "daily_energy",
        f"{schema}, {PARTITION_COLUMN} string",
        partition_by=(PARTITION_COLUMN,),
    )


def _with_partition_column(df: DataFrame, num_buckets: int) -> DataFrame:
    bucket = pmod(xxhash64("device_id"), num_buckets)
    return df.withColumn(PARTITION_COLUMN, concat_ws("_", bucket, month_label("date")))


def build_daily_energy(
    store: MeterStore, readings: DataFrame, num_buckets: int = 8
) -> None:
    """Fully rebuild the daily energy table, hashing meters into ``num_buckets`` buckets."""
    table = get_daily_energy_table(store)
    daily_energy = compute_cumulative_energy(readings).withColumn(
        "corrected", lit(False)
    )
    table.overwrite(
        _with_partition_column(daily_energy, num_buckets).hint(
            "rebalance", PARTITION_COLUMN
        )
    )
    table.note("groups").write_text(str(num_buckets))


def refresh_daily_energy(
    store: MeterStore, readings: DataFrame, late_feed: DataFrame
) -> None:
    """Incrementally apply ``late_feed`` to the daily energy table, matching a full rebuild.

    ``readings`` must include all earlier corrections, and may include those in ``late_feed``. Only
    the corrected meter-days and those meters' subsequent running totals are recomputed. Each
    affected bucket is rewritten from its first corrected month onward; other files are untouched.
    """
    table = get_daily_energy_table(store)
    num_buckets = int(table.note("groups").read_text())
    corrections = get_latest_corrections(late_feed)
    corrected_days = get_corrected_days(corrections)
    bucket_months = [
        partition.split("_")
        for partition in table.partitions_of(
            _with_partition_column(corrected_days, num_buckets)
        )
    ]
    first_month_by_bucket = dict(reversed(bucket_months))
    if not first_month_by_bucket:
        return
    table.recover()
    prior_partitions, stale_partitions = [], []
    for partition in table.partitions():
        bucket, month = partition.split("_")
        if bucket in first_month_by_bucket:
            (
                prior_partitions
                if month < first_month_by_bucket[bucket]
                else stale_partitions
            ).append(partition)

    def read_corrected_meters(partitions: list[str]) -> DataFrame:
        return table.read(partitions).join(corrected_days, "device_id", "left_semi")

    affected_readings = materialize(
        filter_by_meter_days(
            filter_by_months(readings, {month for _, month in bucket_months}),
            corrected_days,
        )
    )
    opening_totals = get_latest_per_key(
        read_corrected_meters(prior_partitions), ["device_id"], ["date"]
    )
    recomputed = recompute_daily_energy(
        read_corrected_meters(stale_partitions).unionByName(opening_totals),
        apply_corrections(affected_readings, corrections),
        corrected_days,
    )
    unchanged = table.read(stale_partitions).join(
        corrected_days, "device_id", "left_anti"
    )
    merged = (
        _with_partition_column(recomputed, num_buckets)
        .filter(~col(PARTITION_COLUMN).isin(prior_partitions))
        .unionByName(unchanged)
    )
    table.rewrite(merged.hint("rebalance", PARTITION_COLUMN), stale_partitions)
