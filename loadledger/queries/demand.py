"""Peak demand queries for network capacity planning and cost allocation."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import demand
from loadledger.sources.dataset import Dataset


def fleet_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of each day with the highest fleet-wide demand."""
    return demand.fleet_daily_peak(Dataset(spark, data_dir).readings())


def peak_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's share of the monthly fleet peak."""
    return demand.peak_contribution(Dataset(spark, data_dir).readings())


def monthly_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's monthly maximum demand and load factor."""
    return demand.compute_monthly_load_factor(Dataset(spark, data_dir).readings())


def area_peak_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's monthly coincident peak with the sum of its meters' individual peaks."""
    data = Dataset(spark, data_dir)
    return demand.area_peak_diversity(data.readings(), data.table("devices"))


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of time meters spend at or above each power level, per property type."""
    data = Dataset(spark, data_dir)
    return demand.load_duration_curve(data.readings(), data.table("devices"))


def fleet_power_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest per-meter power caps that cut the fleet peak by 5, 10 and 20 percent."""
    return demand.compute_fleet_power_cap(Dataset(spark, data_dir).readings())
