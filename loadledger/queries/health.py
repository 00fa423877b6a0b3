"""Queries for meter health, power quality and data completeness."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import coverage, health, messages
from loadledger.sources.dataset import Dataset
from loadledger.sources.payloads import extract_valid_samples
from loadledger.sources.store import MONTH_COLUMN, create_store, with_month


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's gaps of consecutive hours with no readings."""
    return coverage.find_reading_gaps(Dataset(spark, data_dir).readings())


def estimate_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a regular hourly series per meter, with short gaps imputed, and read it back."""
    series = coverage.estimate_missing_hours(Dataset(spark, data_dir).readings())
    store = create_store(spark, "hourly-series")
    return store.save(
        "hourly_series", with_month(series, "hour_start"), (MONTH_COLUMN,)
    ).drop(MONTH_COLUMN)


def daily_collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's expected meter count, reporting meter count and data completeness."""
    return coverage.daily_collection_rate(Dataset(spark, data_dir).readings())


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active and anomalous meters per day, week and month from stored daily sketches."""
    sketches = coverage.build_daily_meter_sketches(Dataset(spark, data_dir).readings())
    return coverage.active_meters(
        create_store(spark, "sketches").save("daily_sketches", sketches)
    )


def stuck_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a meter repeatedly reported an identical power value."""
    return health.detect_stuck_meters(Dataset(spark, data_dir).readings())


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a meter's supply voltage was outside the 207 to 253 V range."""
    return health.voltage_excursions(Dataset(spark, data_dir).readings())


def power_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect meters whose reported power is inconsistent with voltage times current."""
    return health.power_mismatch(Dataset(spark, data_dir).readings())


def consumption_step_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date of the strongest step change in each meter's consumption."""
    return health.detect_consumption_step_change(Dataset(spark, data_dir).readings())


def outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of meters with simultaneous outages, which suggest a shared supply."""
    data = Dataset(spark, data_dir)
    return health.outage_groups(data.readings(), data.table("devices"))


def message_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency and out-of-order statistics for each meter's live messages."""
    return messages.message_delays(Dataset(spark, data_dir).table("meter_messages"))


def reconcile_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hourly feed against the live samples for the same meter and hour."""
    data = Dataset(spark, data_dir)
    samples = extract_valid_samples(data.table("meter_messages"))
    return messages.reconcile_messages(samples, data.readings())
