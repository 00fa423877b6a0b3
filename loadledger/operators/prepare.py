"""Transform a raw feed into the complete, enriched readings used by all reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from loadledger.functions import clock
from loadledger.functions.columns import is_finite
from loadledger.functions.electrical import derive_current, energy_kwh
from loadledger.operators.ordering import with_row_number
from loadledger.operators.skew import balanced_sort
from loadledger.operators.validation import has_required_values
from loadledger.schemas import FEED_COLUMNS, FEED_TYPES


def with_default_label(feed: DataFrame) -> DataFrame:
    """Label all rows as normal if the feed has no ``is_anomaly`` column."""
    return (
        feed if "is_anomaly" in feed.columns else feed.withColumn("is_anomaly", lit(0))
    )


def filter_complete_readings(feed: DataFrame) -> DataFrame:
    """Return the rows whose six required values are all present and finite."""
    return with_default_label(feed).filter(has_required_values(FEED_TYPES))


def filter_incomplete_readings(feed: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`filter_complete_readings`."""
    return with_default_label(feed).filter(~has_required_values(FEED_TYPES))


def enrich_readings(feed: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, ``day_of_week``, ``iso_week`` and ``kwh``. Each row covers one hour."""
    return feed.withColumns(
        {
            "hour_of_day": clock.hour_of_day("timestamp"),
            "day_of_week": clock.day_of_week("timestamp"),
            "iso_week": clock.iso_week("timestamp"),
            "kwh": energy_kwh("wattage"),
        }
    )


def prepare_readings(feed: DataFrame) -> DataFrame:
    """Filter a feed to complete rows and enrich them. Also supports streaming DataFrames."""
    return enrich_readings(filter_complete_readings(feed))


def with_full_calendar(readings: DataFrame) -> DataFrame:
    """Return readings with all calendar columns, for downstream tools that can't derive them."""
    return readings.select(
        *FEED_COLUMNS,
        "hour_of_day",
        "day_of_week",
        clock.day_type("day_of_week").alias("day_type"),
        "iso_week",
        clock.iso_year("timestamp").alias("iso_year"),
        clock.reading_date("timestamp").alias("reading_date"),
        clock.format_timestamp("timestamp").alias("timestamp_text"),
        "kwh",
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Return the readings labelled normal. Only these count as consumption."""
    return readings.filter(col("is_anomaly") == 0)


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, keeping duplicates and dropping columns not in the feed schema."""
    aligned = [with_default_label(feed).select(*FEED_COLUMNS) for feed in feeds]
    return reduce(DataFrame.unionByName, aligned)


def sort_readings(feed: DataFrame) -> DataFrame:
    """Sort by timestamp, then device ID, with nulls last."""
    return balanced_sort(feed, ["timestamp", "device_id"])


def assign_row_ids(df: DataFrame, order_by: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Add a consecutive 1-based ``id``, ordered by timestamp, device ID and values by default."""
    return with_row_number(balanced_sort(df, order_by), "id")


def fill_current(feed: DataFrame) -> DataFrame:
    """Impute missing current from wattage and voltage, and flag those rows as ``derived``.

    The ``current`` column may be absent. Finite values are kept even if they are inconsistent.
    """
    if "current" not in feed.columns:
        feed = feed.withColumn("current", lit(None).cast("double"))
    measured = when(is_finite("current"), col("current"))
    computed = derive_current("wattage", "voltage")
    return feed.withColumns(
        {
            "current": coalesce(measured, computed),
            "derived": measured.isNull() & computed.isNotNull(),
        }
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by meter and timestamp, counting total ``copies`` and distinct ``variants``.

    Conflicts are resolved by preferring normal over anomalous readings, then the lowest wattage.
    """
    precedence = struct("is_anomaly", "wattage", "voltage", "current")
    return (
        readings.groupBy(*FEED_COLUMNS)
        .count()
        .groupBy("timestamp", "device_id")
        .agg(
            F.min(precedence).alias("kept"),
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
        )
        .select("*", "kept.*")
        .select(*FEED_COLUMNS, "copies", "variants")
    )
