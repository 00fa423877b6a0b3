"""Peak demand metrics at fleet, area and meter level, used for network capacity planning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from loadledger.functions import clock
from loadledger.functions.columns import ratio_if_positive
from loadledger.functions.exact import MILLION, exact_mean, exact_sum, millionths
from loadledger.operators.consumption import compute_hourly_loads
from loadledger.operators.prepare import clean_readings
from loadledger.operators.register import extract_meter_areas, normalize_property_types
from loadledger.workspace import materialize


def _month_of_hour() -> Column:
    return clock.month_start(clock.hour_start("clock_hour")).alias("month")


def _value_at_peak(value_col: str, load_col: str) -> Column:
    """Return ``value_col`` at the hour with the highest ``load_col``, the earliest on ties."""
    return max_by(value_col, struct(load_col, -col("clock_hour")))


def compute_fleet_loads(readings: DataFrame) -> DataFrame:
    """Compute the total load (``fleet_w``) and meter count (``meters``) per ``clock_hour``."""
    return (
        compute_hourly_loads(readings)
        .groupBy("clock_hour")
        .agg(exact_sum("load_w").alias("fleet_w"), count("*").alias("meters"))
    )


def fleet_daily_peak(readings: DataFrame) -> DataFrame:
    """Compute the fleet's peak hour, peak load and mean load for each date."""
    hour_start = clock.hour_start("clock_hour")
    return (
        compute_fleet_loads(readings)
        .withColumn("hour_of_day", clock.hour_of_day(hour_start))
        .groupBy(clock.reading_date(hour_start).alias("date"))
        .agg(
            _value_at_peak("hour_of_day", "fleet_w").alias("peak_hour"),
            F.max("fleet_w").alias("peak_w"),
            _value_at_peak("meters", "fleet_w").alias("peak_meters"),
            exact_mean("fleet_w").alias("mean_w"),
        )
    )


def peak_contribution(readings: DataFrame) -> DataFrame:
    """Compute each meter's load and share at the monthly fleet peak, for capacity charges."""
    monthly_peaks = (
        compute_fleet_loads(readings)
        .groupBy(_month_of_hour())
        .agg(
            _value_at_peak("clock_hour", "fleet_w").alias("peak_hour"),
            F.max("fleet_w").alias("peak_w"),
        )
    )
    peak_wattage = when(
        clock.epoch_hour("timestamp") == col("peak_hour"), col("wattage")
    )
    return (
        clean_readings(readings)
        .withColumn("month", clock.month_start("timestamp"))
        # Safe to broadcast: one row per month, regardless of fleet size.
        .join(broadcast(monthly_peaks), "month")
        .groupBy("month", "device_id", "peak_hour", "peak_w")
        .agg(coalesce(exact_mean(peak_wattage), lit(0.0)).alias("load_w"))
        .select(
            clock.month_label("month").alias("month"),
            "device_id",
            clock.hour_start("peak_hour").alias("peak_at"),
            "load_w",
            try_divide("load_w", "peak_w").alias("peak_share"),
        )
    )


def compute_monthly_load_factor(readings: DataFrame) -> DataFrame:
    """Compute each meter's monthly peak demand, peak time and load factor (mean / peak)."""
    return (
        compute_hourly_loads(readings)
        .groupBy("device_id", _month_of_hour())
        .agg(
            count("*").alias("hours"),
            exact_mean("load_w").alias("mean_w"),
            F.max("load_w").alias("peak_w"),
            clock.hour_start(_value_at_peak("clock_hour", "load_w")).alias("peak_at"),
        )
        .withColumn("month", clock.month_label("month"))
        .withColumn("load_factor", ratio_if_positive("mean_w", "peak_w"))
    )


def area_peak_diversity(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compare each area's monthly coincident peak with the sum of its meters' individual peaks.

    The lower their ratio, ``coincidence``, the less the meters peak at the same time.
    """
    group_keys = ["area", "month"]
    load_aggregates = (
        compute_hourly_loads(readings)
        .join(extract_meter_areas(devices), "device_id")
        .select("*", _month_of_hour())
        .groupingSets(
            [[*group_keys, "clock_hour"], [*group_keys, "device_id"]],
            *group_keys,
            "clock_hour",
            "device_id",
        )
        .agg(exact_sum("load_w").alias("sum_w"), F.max("load_w").alias("max_w"))
    )
    is_meter_row = col("device_id").isNotNull()
    return (
        load_aggregates.groupBy(*group_keys)
        .agg(
            count("device_id").alias("meters"),
            F.max(when(~is_meter_row, col("sum_w"))).alias("joint_peak_w"),
            exact_sum(when(is_meter_row, col("max_w"))).alias("own_peaks_w"),
        )
        .withColumn("month", clock.month_label("month"))
        .withColumn("coincidence", ratio_if_positive("joint_peak_w", "own_peaks_w"))
    )


def load_duration_curve(
    readings: DataFrame, devices: DataFrame, step_w: float = 100.0
) -> DataFrame:
    """Compute the share of readings at or above each power level, per property type."""
    level = floor(col("wattage") / step_w) * float(step_w)
    type_window = Window.partitionBy("property_type")
    count_sum = F.sum("reading_count")
    share = count_sum.over(type_window.orderBy(desc("level_w"))) / count_sum.over(
        type_window
    )
    return (
        clean_readings(readings)
        .groupBy("device_id", level.alias("level_w"))
        .count()
        .join(normalize_property_types(devices), "device_id")
        .groupBy("property_type", "level_w")
        .agg(F.sum("count").alias("reading_count"))
        .withColumn("share_at_or_above", share)
    )


def compute_fleet_power_cap(
    readings: DataFrame, reductions: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Find the highest whole-watt cap per meter that reduces the fleet peak by each percentage.

    A single pass over the loads yields each meter's peak and an hourly histogram with 1 W bins.
    The histogram doesn't grow with the fleet, and the caps are derived from it without a search.
    """
    summary = materialize(
        compute_hourly_loads(readings)
        .withColumn("level", greatest(ceil("load_w"), lit(0)))
        .groupingSets(
            [["clock_hour", "level"], ["device_id"]], "clock_hour", "level", "device_id"
        )
        .agg(
            count("*").alias("loads"),
            F.sum(millionths("load_w")).alias("microwatts"),
            F.max("load_w").alias("max_w"),
        )
    )
    histogram = summary.filter(col("device_id").isNull())
    caps = materialize(_compute_caps_from_histogram(histogram, reductions))

    cap = col("cap_w")
    capped_load = when(col("level") <= cap, col("microwatts")).when(
        col("level") > cap, col("loads") * (cap * MILLION)
    )
    is_affected = col("device_id").isNotNull() & (col("max_w") > cap)
    return (
        summary.withColumn("limits", caps.agg(collect_list(struct("*"))).scalar())
        .select("*", inline("limits"))
        .groupBy(*caps.columns, "clock_hour")
        .agg(
            F.sum(capped_load).alias("capped"), count_if(is_affected).alias("affected")
        )
        .groupBy(*caps.columns)
        .agg(
            (F.max("capped") / MILLION).alias("capped_peak_w"),
            F.sum("affected").alias("meters_affected"),
        )
    )


def _compute_caps_from_histogram(
    histogram: DataFrame, reductions: Sequence[int]
) -> DataFrame:
    """Derive ``reduction_pct``, ``cap_w`` and ``peak_w`` from the hourly histograms.

    Setting all loads at or above a given level to the cap gives a total that is linear in the cap.
    That total is an upper bound on the true capped total and is exact for the right level.
    An hour's cap is therefore the maximum over levels, and the fleet's is the minimum over hours.
    """
    hour_window = Window.partitionBy("clock_hour")
    level_desc_window = hour_window.orderBy(desc("level"))
    hourly_totals = histogram.groupBy("clock_hour").agg(
        F.sum("microwatts").alias("total")
    )
    levels = histogram.withColumns(
        {
            "total": F.sum("microwatts").over(hour_window),
            "upper_total": F.sum("microwatts").over(level_desc_window),
            "upper_loads": F.sum("loads").over(level_desc_window),
        }
    ).withColumn("peak", hourly_totals.agg(F.max("total")).scalar())

    # Scale both sides by 100 so that a cap that meets the target exactly is accepted.
    target = col("peak") * (100 - col("reduction_pct"))
    headroom = target - 100 * (col("total") - col("upper_total"))
    return (
        levels.withColumn("reduction_pct", explode(lit(list(reductions))))
        .filter((col("peak") > 0) & (100 * col("total") > target))
        .groupBy("reduction_pct", "peak", "clock_hour")
        .agg(
            F.max(floor(headroom / (100 * MILLION * col("upper_loads")))).alias(
                "allowed"
            )
        )
        .groupBy("reduction_pct")
        .agg(F.min("allowed").alias("cap_w"), (F.max("peak") / MILLION).alias("peak_w"))
    )
