"""Detection of meter and power supply faults."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    isnan,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from loadledger.functions import clock
from loadledger.functions.exact import exact_mean, exact_sum, millionths
from loadledger.operators.graph import find_connected_components
from loadledger.operators.prepare import clean_readings
from loadledger.operators.register import extract_meter_areas
from loadledger.operators.skew import lookup_join
from loadledger.operators.spans import consecutive_hours
from loadledger.workspace import materialize

# Allowed supply voltage range: 230 V plus or minus 10 percent.
MIN_VOLTAGE = 207.0
MAX_VOLTAGE = 253.0

# Relative tolerance for treating two floating-point results as equal.
_FLOAT_TOLERANCE = 1e-12


def detect_stuck_meters(readings: DataFrame, min_length: int = 6) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive timestamps with the same wattage per meter.

    A timestamp with conflicting values ends a run; missing hours don't. Runs are first found
    within each day, so only segments that touch a day boundary go through the per-meter window.
    """
    if min_length < 2:
        raise ValueError("a spell has at least two times")
    segments = _find_constant_segments(readings).filter(
        col("at_edge") | (col("timestamp_count") >= min_length)
    )
    partition_keys = ["device_id", "lane"]
    window = Window.partitionBy(*partition_keys).orderBy("spell_start")
    continues_run = (lag("wattage").over(window) == col("wattage")) & (
        lag("date").over(window) != col("date")
    )
    return (
        segments.withColumn("lane", when(~col("at_edge"), col("date")))
        .withColumn("opens", ~coalesce(continues_run, lit(False)))
        .withColumn("spell", count_if("opens").over(window))
        .groupBy(*partition_keys, "spell", "wattage")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("timestamp_count").alias("timestamp_count"),
        )
        .filter(col("wattage").isNotNull() & (col("timestamp_count") >= min_length))
        .select("device_id", "spell_start", "spell_end", "timestamp_count", "wattage")
    )


def _find_constant_segments(readings: DataFrame) -> DataFrame:
    """Find constant-wattage segments per meter and day. Conflicting rows yield a null wattage.

    Timestamps that differ from both neighbours, as nearly all do, are filtered out early.
    """
    partition_keys = ["device_id", "date"]
    window = Window.partitionBy(*partition_keys).orderBy("timestamp")
    wattage = col("wattage")
    # NaN never occurs in readings, so it serves as a sentinel for day boundaries.
    prev_w, next_w = (shift(wattage, 1, math.nan).over(window) for shift in (lag, lead))
    return (
        readings.groupBy("device_id", "timestamp")
        .agg(when(F.min(wattage) == F.max(wattage), F.min(wattage)).alias("wattage"))
        .withColumn("date", clock.reading_date("timestamp"))
        .withColumns({"before": prev_w, "after": next_w})
        .withColumn("at_edge", isnan("before") | isnan("after"))
        .withColumn("opens", coalesce(col("before") != wattage, lit(True)))
        .filter(col("at_edge") | ~col("opens") | (col("after") == wattage))
        .withColumn("piece", count_if("opens").over(window))
        .groupBy(*partition_keys, "piece", "wattage")
        .agg(
            F.min("timestamp").alias("spell_start"),
            F.max("timestamp").alias("spell_end"),
            count("*").alias("timestamp_count"),
            bool_or("at_edge").alias("at_edge"),
        )
    )


def voltage_excursions(
    readings: DataFrame,
    min_voltage: float = MIN_VOLTAGE,
    max_voltage: float = MAX_VOLTAGE,
) -> DataFrame:
    """Find each meter's ``outage``, ``sag`` and ``swell`` episodes, merging consecutive hours."""
    voltage = col("voltage")
    kind = (
        when(voltage <= 0, "outage")
        .when(voltage < min_voltage, "sag")
        .otherwise("swell")
    )
    hourly_excursions = (
        readings.filter((voltage < min_voltage) | (voltage > max_voltage))
        .groupBy(
            "device_id",
            kind.alias("kind"),
            clock.epoch_hour("timestamp").alias("clock_hour"),
        )
        .agg(F.min(voltage).alias("min_voltage"), F.max(voltage).alias("max_voltage"))
    )
    episodes = consecutive_hours(
        hourly_excursions,
        ["device_id", "kind"],
        F.min("min_voltage").alias("min_voltage"),
        F.max("max_voltage").alias("max_voltage"),
    )
    return episodes.select(
        "device_id",
        "kind",
        clock.hour_start("first_hour").alias("episode_start"),
        clock.hour_start("last_hour").alias("episode_end"),
        "hours",
        "min_voltage",
        "max_voltage",
    )


def is_power_mismatch() -> Column:
    """Return whether voltage times current differs from wattage by more than both 1 W and 5%.

    Uses floating point, falling back to decimal arithmetic for values close to the threshold.
    """

    def excess_error(voltage: Column, current: Column, wattage: Column) -> Column:
        return F.abs(voltage * current - wattage) * 20 - greatest(
            F.abs(wattage), lit(20)
        )

    values = [col("voltage"), col("current"), col("wattage")]
    float_excess = excess_error(*values)
    decimal_excess = excess_error(
        *(value.try_cast("decimal(16,8)") for value in values)
    )
    return coalesce(
        when(F.abs(float_excess) < 1e-6, decimal_excess > 0), float_excess > 0
    )


def power_mismatch(readings: DataFrame) -> DataFrame:
    """Return meters with power mismatches, with the count, share and time range of mismatches."""
    return (
        readings.withColumn("mismatch_at", when(is_power_mismatch(), col("timestamp")))
        .groupBy("device_id")
        .agg(
            count("*").alias("reading_count"),
            count("mismatch_at").alias("mismatch_count"),
            (count("mismatch_at") / count("*")).alias("mismatch_share"),
            F.min("mismatch_at").alias("first_mismatch"),
            F.max("mismatch_at").alias("last_mismatch"),
        )
        .filter(col("mismatch_count") > 0)
    )


def detect_consumption_step_change(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Find the best single change point in each meter's daily means, the earliest on ties.

    Both segments must have at least ``min_days`` days. Maximizing the explained sum of squares
    is equivalent to minimizing the residual squared error.
    """
    meter_window = Window.partitionBy("device_id")
    daily_means = (
        clean_readings(readings)
        .groupBy("device_id", clock.reading_date("timestamp").alias("date"))
        .agg(exact_mean("wattage").alias("mean_w"))
    )
    return (
        _score_candidate_splits(daily_means, min_days)
        .withColumn("most", F.max("explained").over(meter_window))
        .filter(col("explained") >= col("most") * (1 - _FLOAT_TOLERANCE))
        .withColumn("turn", row_number().over(meter_window.orderBy("change_date")))
        .filter(col("turn") == 1)
        .drop("explained", "most", "turn")
    )


def _score_candidate_splits(daily_means: DataFrame, min_days: int) -> DataFrame:
    """Score all splits using running sums; ``explained`` is proportional to the error reduction."""
    date_window = Window.partitionBy("device_id").orderBy("date")
    prior_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_before = col("days_before")
    days_after = col("days_after")
    # Subtract the first day's mean so that a constant series is exactly zero and all splits tie.
    delta = millionths("mean_w") - first(millionths("mean_w")).over(full_window)
    contrast = (
        col("rise_before") * (days_before + days_after)
        - col("rise_total") * days_before
    )
    return (
        daily_means.withColumn("rise", delta)
        .withColumns(
            {
                "days_before": count("*").over(prior_window),
                "days_after": count("*").over(full_window)
                - count("*").over(prior_window),
                "rise_before": F.sum("rise").over(prior_window),
                "rise_total": F.sum("rise").over(full_window),
                "sum_before": exact_sum("mean_w", over=prior_window),
                "sum_total": exact_sum("mean_w", over=full_window),
            }
        )
        .filter((days_before >= min_days) & (days_after >= min_days))
        .select(
            "device_id",
            col("date").alias("change_date"),
            days_before.cast("int"),
            days_after.cast("int"),
            (col("sum_before") / days_before).alias("mean_before_w"),
            ((col("sum_total") - col("sum_before")) / days_after).alias("mean_after_w"),
            (contrast * contrast / (days_before * days_after)).alias("explained"),
        )
    )


def outage_groups(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Group the meters in an area that are connected, even transitively, by shared outage hours.

    Such a group probably shares a supply. Each meter is linked only to the smallest device ID in
    the outage, which yields the same connected components as linking all pairs.
    """
    outages = materialize(
        readings.filter(col("wattage") == 0)
        .select("device_id", clock.epoch_hour("timestamp").alias("clock_hour"))
        .distinct()
        .join(extract_meter_areas(devices), "device_id")
    )
    first_meters = outages.groupBy("area", "clock_hour").agg(
        F.min("device_id").alias("first_meter")
    )
    edges = lookup_join(outages, first_meters, ["area", "clock_hour"])
    components = find_connected_components(edges.select("device_id", "first_meter"))
    members = materialize(
        outages.groupBy("device_id", "area")
        .agg(count("*").alias("cut_hours"))
        .join(components.toDF("device_id", "group_id"), "device_id", "left")
        .withColumn("group_id", coalesce("group_id", "device_id"))
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["group_id"]).select(
        "device_id", "area", "group_id", "group_size", "cut_hours"
    )
