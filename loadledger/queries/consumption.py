"""Queries for energy consumption by meter, property type and time period."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import consumption, peers, runs, sampling
from loadledger.operators.runs import MIN_HOURS, THRESHOLD_W
from loadledger.sources.dataset import Dataset


def peak_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and peak power by hour of day."""
    return consumption.peak_by_hour(Dataset(spark, data_dir).readings())


def load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean power by hour of day, separately for weekdays and weekends."""
    return consumption.load_curve(Dataset(spark, data_dir).readings())


def approx_wattage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentile bands for the load curve, within a 0.1 percent rank error."""
    return consumption.compute_load_curve_bands(Dataset(spark, data_dir).readings())


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's daily energy, sorted by date and meter."""
    daily_totals = consumption.daily_energy(Dataset(spark, data_dir).readings())
    return daily_totals.orderBy("date", "device_id")


def cumulative_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's daily energy and its running total."""
    return consumption.compute_cumulative_energy(Dataset(spark, data_dir).readings())


def rolling_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's rolling seven-day energy alongside that of the previous seven days."""
    return consumption.rolling_energy(Dataset(spark, data_dir).readings())


def meter_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's hourly load profile for weekdays and weekends."""
    return consumption.meter_load_profiles(Dataset(spark, data_dir).readings())


def meter_baseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's baseload, typical load and high load as exact percentiles."""
    return consumption.meter_baseload(Dataset(spark, data_dir).readings())


def high_consumption(
    spark: SparkSession,
    data_dir: str,
    watts: float = THRESHOLD_W,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Return the 20 longest runs of at least ``min_hours`` readings above ``watts``."""
    return runs.high_consumption(Dataset(spark, data_dir).readings(), watts, min_hours)


def flag_over_threshold(
    spark: SparkSession, data_dir: str, watts: float = THRESHOLD_W
) -> DataFrame:
    """Return every non-anomalous reading, flagged if it exceeds ``watts``."""
    return runs.flag_over_threshold(Dataset(spark, data_dir).readings(), watts)


def label_runs(
    spark: SparkSession, data_dir: str, watts: float = THRESHOLD_W
) -> DataFrame:
    """Return every non-anomalous reading with its run number, flagged if it exceeds ``watts``."""
    return runs.label_runs(flag_over_threshold(spark, data_dir, watts))


def summarize_runs(
    spark: SparkSession,
    data_dir: str,
    watts: float = THRESHOLD_W,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Summarise all runs of at least ``min_hours`` readings above ``watts``."""
    return runs.summarize_runs(flag_over_threshold(spark, data_dir, watts), min_hours)


def strict_high_consumption(
    spark: SparkSession,
    data_dir: str,
    watts: float = THRESHOLD_W,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Return all runs of at least ``min_hours`` consecutive clock hours above ``watts``."""
    return runs.find_strict_runs(Dataset(spark, data_dir).readings(), watts, min_hours)


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten consumers per property type and month."""
    data = Dataset(spark, data_dir)
    return peers.top_consumers(data.readings(), data.table("devices"))


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's mean power with peers of the same property type and occupant count."""
    data = Dataset(spark, data_dir)
    return peers.peer_benchmark(data.readings(), data.table("devices"))


def weekend_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday consumption for each property type."""
    data = Dataset(spark, data_dir)
    return peers.weekend_uplift(data.readings(), data.table("devices"))


def load_research_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 10 percent sample of meters, stratified by property type."""
    data = Dataset(spark, data_dir)
    return sampling.sample_load_research_panel(data.readings(), data.table("devices"))
