"""Energy cost calculations under a time-of-use tariff.

A tariff band covers the half-open interval [``start_hour``, ``end_hour``). Bands are applied as
given: overlapping bands charge a reading twice, uncovered hours aren't charged, and a band that
wraps past midnight matches no hours. Anomalous readings and unregistered meters aren't billed.

Energy is pre-aggregated by meter and rate, so the decimal cost arithmetic and the join to the
device register process only a few rows per meter. Spark broadcasts the tariff table automatically
based on its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from loadledger.functions import clock
from loadledger.functions.columns import ColumnOrName, is_finite
from loadledger.functions.electrical import energy_cost, total_cost
from loadledger.functions.exact import MILLION, exact_sum, millionths, round_report
from loadledger.functions.labels import UNKNOWN, device_label
from loadledger.operators.prepare import clean_readings, enrich_readings
from loadledger.operators.register import normalize_property_types
from loadledger.operators.skew import lookup_join
from loadledger.operators.validation import has_required_values
from loadledger.schemas import FEED_TYPES

RATE_COLUMN = "rate_pence_per_kwh"


def explode_tariff_hours(tariffs: DataFrame) -> DataFrame:
    """Explode each band into one row per ``hour_of_day``, turning a range join into an equi-join."""
    covered_hours = F.filter(
        sequence(lit(0), lit(clock.HOURS_PER_DAY - 1)),
        lambda hour: (col("start_hour") <= hour) & (hour < col("end_hour")),
    )
    return tariffs.withColumn("hour_of_day", explode(covered_hours)).drop(
        "start_hour", "end_hour"
    )


def attach_tariff(
    df: DataFrame, tariffs: DataFrame, keep_uncovered: bool = False
) -> DataFrame:
    """Join each row to every tariff band that covers its ``hour_of_day``."""
    return df.join(
        explode_tariff_hours(tariffs),
        "hour_of_day",
        "left" if keep_uncovered else "inner",
    )


def attach_device(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Join individual readings to the device register, dropping those from unregistered meters."""
    return lookup_join(readings, devices, ["device_id"])


def filter_registered_devices(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Filter per-meter aggregates to meters in the device register."""
    return df.join(devices, "device_id", "left_semi")


def aggregate_energy_by_rate(
    readings: DataFrame, tariffs: DataFrame, *keys: ColumnOrName
) -> DataFrame:
    """Aggregate billable ``kwh`` and ``reading_count`` by meter, additional ``keys`` and rate."""
    return (
        attach_tariff(clean_readings(readings), tariffs)
        .groupBy("device_id", *keys, RATE_COLUMN)
        .agg(exact_sum("kwh").alias("kwh"), count("*").alias("reading_count"))
    )


def aggregate_monthly_energy_by_rate(
    readings: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Run :func:`aggregate_energy_by_rate` with ``month`` and ``tier_name`` as additional keys."""
    month = clock.month_start("timestamp").alias("month")
    energy = aggregate_energy_by_rate(readings, tariffs, month, "tier_name")
    return energy.withColumn("month", clock.month_label("month"))


def aggregate_usage_by_hour(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Sum ``kwh`` by registered meter and hour of day, which is enough to apply any tariff.

    The result is partitioned by ``device_id``, so downstream per-meter operations need no shuffle.
    """
    usage = (
        clean_readings(readings)
        .groupBy("device_id", "hour_of_day")
        .agg(exact_sum("kwh").alias("kwh"))
    )
    return filter_registered_devices(usage.repartition("device_id"), devices)


def priced_readings(
    readings: DataFrame, tariffs: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return every billable reading with its tariff band and unrounded cost."""
    property_types = devices.select("device_id", "property_type")
    registered_readings = attach_device(clean_readings(readings), property_types)
    return attach_tariff(registered_readings, tariffs).select(
        "timestamp",
        "device_id",
        "property_type",
        "tier_name",
        RATE_COLUMN,
        "kwh",
        energy_cost("kwh", RATE_COLUMN).alias("cost_gbp"),
    )


def compute_device_totals(energy_by_rate: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute unrounded energy, cost and mean rate for each registered meter.

    ``energy_by_rate`` is the output of :func:`aggregate_energy_by_rate`.
    """
    weight = col("reading_count")
    totals = energy_by_rate.groupBy("device_id").agg(
        exact_sum("kwh").alias("kwh"),
        total_cost("kwh", RATE_COLUMN).alias("cost"),
        (F.sum(millionths(RATE_COLUMN) * weight) / (F.sum(weight) * MILLION)).alias(
            "mean_rate"
        ),
    )
    return totals.join(devices, "device_id")


def cost_by_device(
    readings: DataFrame, tariffs: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute energy and cost per meter, sorted by cost descending.

    The mean rate is weighted by reading count, not by kWh.
    """
    return compute_costs_from_totals(
        compute_device_totals(aggregate_energy_by_rate(readings, tariffs), devices)
    )


def compute_costs_from_totals(totals: DataFrame) -> DataFrame:
    """Build the :func:`cost_by_device` report from :func:`compute_device_totals` output."""
    return totals.select(
        "device_id",
        "property_type",
        round_report("kwh", 2).alias("total_kwh"),
        round_report("cost", 2).alias("total_cost_gbp"),
        round_report("mean_rate", 2).alias("avg_rate_p_per_kwh"),
    ).orderBy(desc("total_cost_gbp"), "device_id")


def device_comparison(
    readings: DataFrame, tariffs: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return energy, cost and a chart label per meter, sorted by energy descending."""
    return compare_devices_from_totals(
        compute_device_totals(aggregate_energy_by_rate(readings, tariffs), devices)
    )


def compare_devices_from_totals(totals: DataFrame) -> DataFrame:
    """Build the :func:`device_comparison` report from :func:`compute_device_totals` output."""
    return totals.select(
        "device_id",
        "property_type",
        round_report("kwh", 1).alias("total_kwh"),
        round_report("cost", 2).alias("total_cost_gbp"),
        device_label("device_id", "property_type").alias("label"),
    ).orderBy(desc("total_kwh"), "device_id")


def monthly_bills(
    readings: DataFrame, tariffs: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute one line item per meter, month and tier.

    The bill total is rounded once, rather than summed from the rounded line items.
    """
    bill_window = Window.partitionBy("device_id", "month")
    return (
        filter_registered_devices(
            aggregate_monthly_energy_by_rate(readings, tariffs), devices
        )
        .withColumn("bill_total", total_cost("kwh", RATE_COLUMN, over=bill_window))
        .groupBy("device_id", "month", "tier_name")
        .agg(
            round_report(exact_sum("kwh"), 3).alias("kwh"),
            round_report(total_cost("kwh", RATE_COLUMN), 2).alias("cost_gbp"),
            round_report(F.max("bill_total"), 2).alias("bill_total_gbp"),
        )
    )


def cost_cube(readings: DataFrame, tariffs: DataFrame, devices: DataFrame) -> DataFrame:
    """Build a cube of meter count, energy and revenue by month, property type and tier.

    A null dimension marks a subtotal over all values of that dimension.
    """
    return (
        aggregate_monthly_energy_by_rate(readings, tariffs)
        .join(normalize_property_types(devices), "device_id")
        .cube("month", "property_type", "tier_name")
        .agg(
            count_distinct("device_id").alias("meters"),
            exact_sum("kwh").alias("total_kwh"),
            total_cost("kwh", RATE_COLUMN).alias("cost_gbp"),
        )
    )


def unbilled_energy(
    feed: DataFrame, tariffs: DataFrame, devices: DataFrame
) -> DataFrame:
    """Reconcile a raw feed by aggregating reading count and energy by month and billing outcome.

    Every row is counted, either as ``billed`` or under the reason it was excluded.
    """
    covered_hours = (
        explode_tariff_hours(tariffs)
        .select("hour_of_day", lit(True).alias("covered"))
        .distinct()
    )
    registered_devices = devices.select("device_id", lit(True).alias("registered"))
    defect = when(~has_required_values(FEED_TYPES), "incomplete").when(
        col("is_anomaly") != 0, "anomaly"
    )
    meter_totals = (
        enrich_readings(feed)
        .join(covered_hours, "hour_of_day", "left")
        .groupBy(
            "device_id",
            clock.month_start("timestamp").alias("month"),
            defect.alias("defect"),
            "covered",
        )
        .agg(
            count("*").alias("reading_count"),
            exact_sum(when(is_finite("wattage"), col("kwh")).otherwise(0.0)).alias(
                "kwh"
            ),
        )
    )
    outcome = (
        when(col("defect").isNotNull(), col("defect"))
        .when(col("registered").isNull(), "unknown_device")
        .when(col("covered").isNull(), "no_tariff")
        .otherwise("billed")
    )
    month = coalesce(clock.month_label("month"), lit(UNKNOWN))
    return (
        meter_totals.join(registered_devices, "device_id", "left")
        .groupBy(month.alias("month"), outcome.alias("outcome"))
        .agg(
            F.sum("reading_count").alias("reading_count"),
            exact_sum("kwh").alias("total_kwh"),
        )
    )
