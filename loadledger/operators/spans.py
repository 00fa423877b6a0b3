"""Merge rows into contiguous time intervals (gaps and islands).

Both functions use one window partition per key. They expect input pre-aggregated to about one row
per key and hour, so partition size is bounded by the time range rather than the number of readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number


def consecutive_hours(
    hourly: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge rows with consecutive ``clock_hour`` values; requires one row per key and hour.

    Returns the keys, ``first_hour``, ``last_hour``, ``hours`` and the given ``aggregates``.
    """
    window = Window.partitionBy(*keys).orderBy("clock_hour")
    return (
        hourly.withColumn("_stretch", col("clock_hour") - row_number().over(window))
        .groupBy(*keys, "_stretch")
        .agg(
            F.min("clock_hour").alias("first_hour"),
            F.max("clock_hour").alias("last_hour"),
            count("*").alias("hours"),
            *aggregates,
        )
        .drop("_stretch")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: Column, *aggregates: Column
) -> DataFrame:
    """Merge intervals (``span_start`` to ``span_end``) that overlap or are within ``max_gap``.

    Merging the same interval again is idempotent, so a stream can safely replay a batch.
    """
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    previous_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", col("span_start") > previous_max_end + max_gap)
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *aggregates,
        )
        .drop("_span")
    )
