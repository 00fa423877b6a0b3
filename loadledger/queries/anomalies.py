"""Queries for the distribution of labelled anomalies, and baselines that need no labels."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import anomalies, baselines
from loadledger.sources.dataset import Dataset


def anomaly_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly rate for each ISO week."""
    return anomalies.anomaly_by_week(Dataset(spark, data_dir).readings())


def anomalies_by_device_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per meter and ISO week, in long format."""
    return anomalies.anomalies_by_device_week(Dataset(spark, data_dir).readings())


def anomaly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot anomaly counts into a meter by ISO week matrix for a heat map."""
    return anomalies.anomaly_matrix(Dataset(spark, data_dir).readings())


def anomaly_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each anomaly as a spike or dropout against the meter's baseline for that hour."""
    return anomalies.anomaly_kinds(Dataset(spark, data_dir).readings())


def anomaly_prone_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify meters with more anomalies than expected from the fleet-wide rate."""
    return anomalies.anomaly_prone_meters(Dataset(spark, data_dir).readings())


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property type's weekly anomaly rate and four-week trailing rate."""
    data = Dataset(spark, data_dir)
    return anomalies.anomaly_trend(data.readings(), data.table("devices"))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's normal range by hour of day, after removing outliers."""
    return baselines.compute_clipped_baselines(Dataset(spark, data_dir).readings())
