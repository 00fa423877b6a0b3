"""Data retention: roll up old hourly readings into daily totals and anonymise removed meters."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from loadledger.functions import clock
from loadledger.functions.exact import exact_sum
from loadledger.operators.anomalies import is_labelled_anomaly
from loadledger.operators.ordering import get_latest_per_key
from loadledger.operators.skew import lookup_join
from loadledger.sources.store import MeterStore, with_month
from loadledger.sources.stored_table import StoredTable
from loadledger.workspace import materialize

_TOTALS_SCHEMA = "reading_count bigint, anomaly_count bigint, clean_kwh double"


def get_archive_table(store: MeterStore) -> StoredTable:
    """Return the table of deleted readings' daily totals by meter (null id for removed meters)."""
    return store.monthly_table(
        "archive", f"date date, device_id string, {_TOTALS_SCHEMA}"
    )


def get_removed_meters(updates: DataFrame) -> DataFrame:
    """Return the meters whose latest entry in the register's change log is a removal."""
    latest_updates = get_latest_per_key(
        updates, ["device_id"], ["changed_at", "update_id"]
    )
    return latest_updates.filter(col("op") == "remove").select("device_id")


def apply_retention(store: MeterStore, cutoff: date, removed_meters: DataFrame) -> None:
    """Move readings before ``cutoff``, and all readings of ``removed_meters``, into the archive.

    Existing archive rows of removed meters are anonymised too. Only affected month partitions are
    rewritten. Both tables are committed together, so a rerun after a failure neither loses nor
    double-counts data.
    """
    readings = store.readings
    archive = get_archive_table(store)
    removal_flags = materialize(
        removed_meters.select("device_id", lit(True).alias("removed")).distinct()
    )
    is_removed = isnotnull("removed")
    is_expired = is_removed | (col("timestamp") < clock.midnight_literal(cutoff))

    def read_flagged(table: StoredTable, months: list[str] | None = None) -> DataFrame:
        return lookup_join(
            table.read_for_update(months), removal_flags, ["device_id"], "left"
        )

    months = readings.partitions_of(read_flagged(readings).filter(is_expired))
    archive_months = sorted(
        {*months, *archive.partitions_of(read_flagged(archive).filter(is_removed))}
    )
    if not archive_months:
        return
    hourly = read_flagged(readings, months)
    archive_rows = _with_total_columns(hourly.filter(is_expired)).unionByName(
        read_flagged(archive, archive_months), allowMissingColumns=True
    )
    totals = with_month(
        _aggregate_totals(archive_rows, when(~is_removed, col("device_id"))), "date"
    )
    with readings.staged(hourly.filter(~is_expired)) as staged_readings, archive.staged(
        totals
    ) as staged_archive:
        readings.replace_partitions_by(
            staged_readings.path, months, (archive, staged_archive.path, archive_months)
        )


def compute_retained_energy(store: MeterStore) -> DataFrame:
    """Total current and archived readings by date and meter; ``kept_as`` is the retention tier."""
    hourly = _aggregate_totals(
        _with_total_columns(store.readings.read()), col("device_id")
    )
    archive_tier = when(isnull("device_id"), "anonymous").otherwise("daily")
    hourly, archived = (
        df.select("date", "device_id", tier.alias("kept_as"), *hourly.columns[2:])
        for df, tier in [
            (hourly, lit("hourly")),
            (get_archive_table(store).read(), archive_tier),
        ]
    )
    return hourly.union(archived)


def _with_total_columns(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {
            "date": clock.reading_date("timestamp"),
            "reading_count": lit(1),
            "anomaly_count": is_labelled_anomaly().cast("int"),
            "clean_kwh": when(col("is_anomaly") == 0, col("kwh")).otherwise(0.0),
        }
    )


def _aggregate_totals(totals: DataFrame, device_key: Column) -> DataFrame:
    return totals.groupBy("date", device_key.alias("device_id")).agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("anomaly_count").alias("anomaly_count"),
        exact_sum("clean_kwh").alias("clean_kwh"),
    )
