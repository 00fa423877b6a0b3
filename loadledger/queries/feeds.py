"""Queries that validate, clean and transform the feeds."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import prepare, profiling, sampling
from loadledger.operators.validation import audit_required_values
from loadledger.plans.export import export_readings_csv
from loadledger.plans.loading import quarantine_lines
from loadledger.schemas import FEED_TYPES, TARIFF_TYPES
from loadledger.sources.dataset import Dataset
from loadledger.sources.deliveries import filter_valid_lines, parse_deliveries
from loadledger.sources.store import create_store


def read_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all gateway files as typed readings, regardless of column order."""
    files = Dataset(spark, data_dir).table("feed_files")
    return filter_valid_lines(parse_deliveries(files)).drop("file_name")


def feed_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid line of the gateway files, with its rejection reason."""
    files = Dataset(spark, data_dir).table("feed_files")
    return quarantine_lines(create_store(spark, "quarantine"), files)


def required_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and non-finite values in each required column of both feeds and the tariff."""
    data = Dataset(spark, data_dir)
    required_types = {
        "readings": FEED_TYPES,
        "late_readings": FEED_TYPES,
        "tariff_rates": TARIFF_TYPES,
    }
    audits = {
        name: audit_required_values(data.table(name), types)
        for name, types in required_types.items()
    }
    return profiling.union_with_label(audits, "table_name")


def profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed in one row: size, time range, anomaly rate, mean and peak power."""
    return profiling.profile_readings(Dataset(spark, data_dir).table("readings"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings, tariff bands and meters that a load would store."""
    return profiling.count_table_rows(Dataset(spark, data_dir).meter_tables()._asdict())


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every complete reading with derived calendar and energy columns."""
    return prepare.with_full_calendar(Dataset(spark, data_dir).readings())


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, non-anomalous readings, which are those counted as consumption."""
    feed = Dataset(spark, data_dir).table("readings")
    return prepare.clean_readings(prepare.filter_complete_readings(feed))


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the hourly and late feeds without filtering or deduplicating."""
    data = Dataset(spark, data_dir)
    return prepare.merge_feeds(data.table("readings"), data.table("late_readings"))


def sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the raw feed by timestamp and meter, with nulls last."""
    return prepare.sort_readings(Dataset(spark, data_dir).table("readings"))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids from 1 to the complete readings, ordered by timestamp and meter."""
    feed = Dataset(spark, data_dir).table("readings")
    return prepare.assign_row_ids(prepare.filter_complete_readings(feed))


def derive_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing electric current values in the raw feed so those rows are not rejected."""
    return prepare.fill_current(Dataset(spark, data_dir).table("readings"))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by meter and timestamp, reporting duplicates and conflicting values."""
    return prepare.dedupe_readings(Dataset(spark, data_dir).readings())


def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample three complete readings for a spot check."""
    return sampling.sample_readings(Dataset(spark, data_dir).readings())


def export_merged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the union of the hourly and late feeds as sorted CSV files, and read them back."""
    data = Dataset(spark, data_dir)
    store = create_store(spark, "export")
    return export_readings_csv(
        store, data.table("readings"), data.table("late_readings")
    )
