"""Late-arriving backfills and corrections to meter readings.

For each meter and timestamp, the most recently delivered complete correction replaces all other
rows (last write wins).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, last, lit, when

from loadledger.functions import clock
from loadledger.functions.electrical import total_cost
from loadledger.functions.exact import MILLION, exact_sum, millionths, round_report
from loadledger.operators.billing import (
    RATE_COLUMN,
    attach_tariff,
    filter_registered_devices,
)
from loadledger.operators.consumption import daily_energy
from loadledger.operators.exclusion import bloom_anti_join
from loadledger.operators.ordering import get_latest_per_key
from loadledger.operators.prepare import (
    clean_readings,
    filter_complete_readings,
    enrich_readings,
)
from loadledger.operators.skew import lookup_join
from loadledger.workspace import materialize

READING_KEY = ["device_id", "timestamp"]
DELIVERY_ORDER = ["delivered_at", "delivery_id"]
METER_DAY_KEY = ["device_id", "date"]


def get_latest_corrections(late_feed: DataFrame) -> DataFrame:
    """Deduplicate to the last delivered complete row per meter and timestamp, then enrich it."""
    latest_corrections = get_latest_per_key(
        filter_complete_readings(late_feed), READING_KEY, DELIVERY_ORDER
    )
    return enrich_readings(materialize(latest_corrections))


def apply_corrections(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_corrections` into ``readings``.

    Corrected rows keep their delivery columns and are only overwritten by a later delivery, so
    applying corrections is idempotent and order-independent.
    """
    originals, upserts = readings, corrections
    if "delivery_id" in readings.columns:
        is_corrected = col("delivery_id").isNotNull()
        existing_corrections = readings.filter(is_corrected).withColumn(
            "stored", lit(True)
        )
        candidates = existing_corrections.unionByName(
            corrections, allowMissingColumns=True
        )
        originals = readings.filter(~is_corrected)
        upserts = get_latest_per_key(
            candidates, READING_KEY, [*DELIVERY_ORDER, "stored"]
        ).drop("stored")
    unchanged = bloom_anti_join(originals, corrections, READING_KEY)
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def rebill_corrections(
    readings: DataFrame, corrections: DataFrame, tariffs: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute the original cost, revised cost and adjustment per corrected meter and month."""
    kwh = col("kwh")
    correction_keys = corrections.select(*READING_KEY, lit(True).alias("replaced"))
    original_rows = lookup_join(
        clean_readings(readings), correction_keys, READING_KEY, "left"
    ).withColumns({"before": kwh, "after": when(col("replaced").isNull(), kwh)})
    correction_rows = corrections.withColumns(
        {"after": when(col("is_anomaly") == 0, kwh), "is_late": lit(True)}
    )
    combined = original_rows.unionByName(correction_rows, allowMissingColumns=True)
    costs = (
        attach_tariff(combined, tariffs, keep_uncovered=True)
        .groupBy(
            "device_id", clock.month_start("timestamp").alias("month"), RATE_COLUMN
        )
        .agg(
            exact_sum("before").alias("before"),
            exact_sum("after").alias("after"),
            bool_or("is_late").alias("corrected"),
        )
        .groupBy("device_id", "month")
        .agg(
            round_report(total_cost("before", RATE_COLUMN), 2).alias("cost_before_gbp"),
            round_report(total_cost("after", RATE_COLUMN), 2).alias("cost_after_gbp"),
            bool_or("corrected").alias("corrected"),
        )
    )
    return filter_registered_devices(costs.filter("corrected"), devices).select(
        "device_id",
        clock.month_label("month").alias("month"),
        "cost_before_gbp",
        "cost_after_gbp",
        round_report(col("cost_after_gbp") - col("cost_before_gbp"), 2).alias(
            "adjustment_gbp"
        ),
    )


def get_corrected_days(corrections: DataFrame) -> DataFrame:
    """Return the distinct (meter, date) pairs that have a correction."""
    meter_days = corrections.select(
        "device_id", clock.reading_date("timestamp").alias("date")
    )
    return materialize(meter_days.distinct())


def filter_by_meter_days(readings: DataFrame, meter_days: DataFrame) -> DataFrame:
    """Filter readings to the (meter, date) pairs in ``meter_days``."""
    with_date = readings.withColumn("date", clock.reading_date("timestamp"))
    return lookup_join(with_date, meter_days, METER_DAY_KEY, "left_semi").drop("date")


def recompute_daily_energy(
    existing_daily: DataFrame, readings: DataFrame, corrected_days: DataFrame
) -> DataFrame:
    """Recompute ``corrected_days`` from corrected ``readings`` and update later running totals.

    ``existing_daily`` must contain all rows from each meter's first corrected day onward, plus the
    preceding row if there is one. Days left without normal readings are dropped.
    """
    recomputed = corrected_days.join(
        daily_energy(readings), METER_DAY_KEY, "left"
    ).withColumns({"corrected": lit(True), "revised": lit(True)})

    cumulative_window = Window.partitionBy("device_id").orderBy("date")
    is_stale = col("stale")
    last_valid_total = last(
        when(~is_stale, millionths("cum_kwh")), ignorenulls=True
    ).over(cumulative_window)
    increment = F.sum(when(is_stale, millionths("daily_kwh"))).over(cumulative_window)
    new_total = (coalesce(last_valid_total, lit(0.0)) + increment) / MILLION
    return (
        existing_daily.join(corrected_days, METER_DAY_KEY, "left_anti")
        .unionByName(recomputed, allowMissingColumns=True)
        .withColumn("stale", count("revised").over(cumulative_window) > 0)
        .withColumn("cum_kwh", when(is_stale, new_total).otherwise(col("cum_kwh")))
        .filter(col("daily_kwh").isNotNull())
        .select(*METER_DAY_KEY, "daily_kwh", "cum_kwh", "corrected")
    )
