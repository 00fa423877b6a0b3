"""Consumption aggregates: load curves, meter load profiles and daily energy."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, unix_date

from loadledger.functions import clock
from loadledger.functions.columns import ratio_if_positive
from loadledger.functions.exact import Tally, exact_mean, exact_sum, round_report
from loadledger.operators.prepare import clean_readings
from loadledger.operators.quantiles import compute_exact_quantiles
from loadledger.operators.skew import estimate_task_count

LOAD_BAND_QUANTILES = {"p05_w": 0.05, "p50_w": 0.50, "p95_w": 0.95, "p99_w": 0.99}
METER_LOAD_QUANTILES = {"baseload_w": 0.10, "median_w": 0.50, "p95_w": 0.95}


def _clean_with_day_type(readings: DataFrame) -> DataFrame:
    return clean_readings(readings).withColumn(
        "day_type", clock.day_type("day_of_week")
    )


class _Measures(NamedTuple):
    """Aggregate expressions shared by the hourly reports."""

    count: Column
    peak_w: Column
    watts: Tally
    kwh: Tally

    @classmethod
    def of_readings(cls) -> "_Measures":
        return cls(F.count("*"), F.max("wattage"), Tally.of("wattage"), Tally.of("kwh"))

    @classmethod
    def of_totals(cls) -> "_Measures":
        return cls(
            F.sum("reading_count"),
            F.max("peak_w"),
            *map(Tally.merged, ["watts", "kwh"])
        )


def aggregate_hourly_totals(readings: DataFrame) -> DataFrame:
    """Aggregate normal readings across all meters by hour of day and day type.

    Several reports can be derived from the result, so they can share a single scan.
    """
    count, peak_w, watts, kwh = _Measures.of_readings()
    simple_aggs = count.alias("reading_count"), peak_w.alias("peak_w")
    return (
        _clean_with_day_type(readings)
        .groupBy("hour_of_day", "day_type")
        .agg(*simple_aggs, watts.stored("watts"), kwh.stored("kwh"))
    )


def peak_by_hour(readings: DataFrame) -> DataFrame:
    """Compute mean and peak power per hour of day across all meters, sorted by hour.

    Despite its name, ``avg_kwh`` is in watt-hours: it is the mean kWh per reading times 1000.
    """
    return _aggregate_peaks(clean_readings(readings), _Measures.of_readings())


def compute_peaks_from_totals(totals: DataFrame) -> DataFrame:
    """Build the :func:`peak_by_hour` report from :func:`aggregate_hourly_totals` output."""
    return _aggregate_peaks(totals, _Measures.of_totals())


def _aggregate_peaks(df: DataFrame, measures: _Measures) -> DataFrame:
    mean_kwh = round_report(measures.kwh.value(per=measures.count), 7)
    hourly_stats = df.groupBy(col("hour_of_day").alias("hour")).agg(
        round_report(measures.watts.value(per=measures.count), 1).alias(
            "avg_wattage_w"
        ),
        round_report(measures.peak_w, 1).alias("peak_wattage_w"),
        round_report(mean_kwh * 1000, 4).alias("avg_kwh"),
        measures.count.alias("reading_count"),
    )
    return hourly_stats.orderBy("hour")


def load_curve(readings: DataFrame) -> DataFrame:
    """Compute mean power by hour of day, separately for weekdays and weekends."""
    return _aggregate_load_curve(
        _clean_with_day_type(readings), _Measures.of_readings()
    )


def compute_load_curve_from_totals(totals: DataFrame) -> DataFrame:
    """Build the :func:`load_curve` report from :func:`aggregate_hourly_totals` output."""
    return _aggregate_load_curve(totals, _Measures.of_totals())


def _aggregate_load_curve(df: DataFrame, measures: _Measures) -> DataFrame:
    avg_wattage = measures.watts.value(per=measures.count).alias("avg_wattage")
    return (
        df.groupBy("hour_of_day", "day_type")
        .agg(avg_wattage)
        .orderBy("hour_of_day", "day_type")
    )


def compute_load_curve_bands(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the load curve's percentile bands to within a relative ``rank_error``.

    Only small quantile sketches are shuffled, not the readings. The sketches use twice the
    required accuracy to allow for the error introduced by merging them.
    """
    bands = percentile_approx(
        "wattage", list(LOAD_BAND_QUANTILES.values()), round(2 / rank_error)
    )
    return (
        _clean_with_day_type(readings)
        .groupBy("hour_of_day", "day_type")
        .agg(F.count("*").alias("reading_count"), bands.alias("bands"))
        .withColumns(
            {
                name: col("bands")[index]
                for index, name in enumerate(LOAD_BAND_QUANTILES)
            }
        )
        .drop("bands")
    )


def meter_load_profiles(readings: DataFrame) -> DataFrame:
    """Compute mean power and its share of the daily total per meter, day type and hour."""
    daily_total = exact_sum(
        "avg_wattage", over=Window.partitionBy("device_id", "day_type")
    )
    return (
        _clean_with_day_type(readings)
        .groupBy("device_id", "day_type", "hour_of_day")
        .agg(
            F.count("*").alias("reading_count"),
            exact_mean("wattage").alias("avg_wattage"),
        )
        .withColumn("day_share", ratio_if_positive("avg_wattage", daily_total))
    )


def meter_baseload(readings: DataFrame) -> DataFrame:
    """Compute each meter's baseload, median and high load as the exact p10, p50 and p95."""
    quantiles = compute_exact_quantiles(
        clean_readings(readings), ["device_id"], "wattage", METER_LOAD_QUANTILES
    )
    return quantiles.withColumnRenamed("value_count", "reading_count")


def compute_hourly_loads(readings: DataFrame) -> DataFrame:
    """Compute mean power (``load_w``) per meter and ``clock_hour``.

    Averaging avoids double-counting multiple readings in the same hour.
    """
    return (
        clean_readings(readings)
        .select(
            "device_id", clock.epoch_hour("timestamp").alias("clock_hour"), "wattage"
        )
        # Repartition first: most groups have one row, so map-side aggregation only wastes memory.
        .repartition(estimate_task_count(readings), "device_id", "clock_hour")
        .groupBy("device_id", "clock_hour")
        .agg(exact_mean("wattage").alias("load_w"))
    )


def daily_energy(readings: DataFrame) -> DataFrame:
    """Compute ``daily_kwh`` per date and meter. Days without normal readings are omitted."""
    return (
        clean_readings(readings)
        .groupBy(clock.reading_date("timestamp").alias("date"), "device_id")
        .agg(exact_sum("kwh").alias("daily_kwh"))
    )


def compute_cumulative_energy(readings: DataFrame) -> DataFrame:
    """Return :func:`daily_energy` output with each meter's running total, ``cum_kwh``."""
    return with_cumulative_energy(daily_energy(readings))


def with_cumulative_energy(daily_energy: DataFrame) -> DataFrame:
    """Add ``cum_kwh``, the running total of ``daily_kwh``. Expects one row per meter and date."""
    cumulative_window = Window.partitionBy("device_id").orderBy("date")
    return daily_energy.withColumn(
        "cum_kwh", exact_sum("daily_kwh", over=cumulative_window)
    )


def rolling_energy(readings: DataFrame) -> DataFrame:
    """Compute each meter's rolling energy for the last seven calendar days and the prior seven."""
    meter_window = Window.partitionBy("device_id").orderBy("day_number")
    current_week = meter_window.rangeBetween(-6, 0)
    previous_week = meter_window.rangeBetween(-13, -7)
    return (
        daily_energy(readings)
        .withColumn("day_number", unix_date("date"))
        .select(
            "device_id",
            "date",
            "daily_kwh",
            exact_sum("daily_kwh", over=current_week).alias("week_kwh"),
            F.count("*").over(current_week).cast("int").alias("week_days"),
            exact_sum("daily_kwh", over=previous_week).alias("previous_week_kwh"),
            F.count("*").over(previous_week).cast("int").alias("previous_week_days"),
        )
    )
