"""Data profiling summaries for feeds and loaded tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from loadledger.functions.columns import is_finite
from loadledger.functions.exact import exact_mean, percent_of, round_report


def profile_readings(feed: DataFrame) -> DataFrame:
    """Summarize a feed in one row: row count, time range, anomaly rate, and mean and peak power."""
    wattage = when(is_finite("wattage"), col("wattage"))
    anomaly_count = coalesce(F.sum("is_anomaly"), lit(0))
    return feed.agg(
        count("*").alias("row_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        anomaly_count.alias("anomaly_count"),
        percent_of(anomaly_count, count("*")).alias("anomaly_pct"),
        round_report(exact_mean(wattage), 1).alias("avg_wattage_w"),
        round_report(F.max(wattage), 1).alias("peak_wattage_w"),
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending each one's name as ``label_col``."""
    labelled = [df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()]
    return reduce(DataFrame.unionByName, labelled)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    counts = {
        name: table.agg(count("*").alias("row_count")) for name, table in tables.items()
    }
    return union_with_label(counts, "table_name")
