"""Streaming queries, each of which runs until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.sources.dataset import Dataset
from loadledger.sources.store import create_store
from loadledger.streaming.alerts import HighConsumptionAlerts, SilentMeters
from loadledger.streaming.feed import FeedIngest
from loadledger.streaming.messages import (
    AreaLoad,
    HourlyReadings,
    LatestMeterState,
    MessageIngest,
)
from loadledger.streaming.totals import RunningCost, WeeklyAnomalyRates


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest gateway files as they arrive and summarise the stored data per meter and date."""
    job = FeedIngest(create_store(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("feed_files"))


def stream_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live messages, store valid ones as typed samples and quarantine the rest."""
    job = MessageIngest(create_store(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("meter_messages"))


def stream_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live samples that arrive within two hours into hourly readings per meter."""
    job = HourlyReadings(create_store(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("meter_messages"))


def stream_latest_meter_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest live sample for each meter."""
    job = LatestMeterState(create_store(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("meter_messages"))


def stream_silent_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when meters stop reporting for over an hour and when they resume."""
    job = SilentMeters(create_store(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("meter_messages"))


def stream_area_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate power per area over one-hour windows that slide every 15 minutes."""
    dataset = Dataset(spark, data_dir)
    job = AreaLoad(create_store(spark, "stream"), dataset.table("devices"))
    return job.catch_up(dataset.stream("meter_messages"))


def stream_high_consumption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each episode in which a meter stays above 800 W for three hours."""
    job = HighConsumptionAlerts(create_store(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("readings"))


def stream_anomaly_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the anomaly rate per ISO week as readings arrive."""
    job = WeeklyAnomalyRates(create_store(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("readings"))


def stream_running_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly energy and cost per registered meter as readings arrive."""
    dataset = Dataset(spark, data_dir)
    job = RunningCost(
        create_store(spark, "stream"),
        dataset.table("tariff_rates"),
        dataset.table("devices"),
    )
    return job.catch_up(dataset.stream("readings"))
