"""Peer group rankings and benchmarks for registered meters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, row_number, struct, when

from loadledger.functions import clock
from loadledger.functions.columns import ratio_if_positive
from loadledger.functions.exact import exact_mean, exact_sum, round_report
from loadledger.operators.ordering import with_running_total
from loadledger.operators.prepare import clean_readings
from loadledger.operators.quantiles import compute_exact_quantiles, value_bin
from loadledger.operators.register import normalize_property_types
from loadledger.workspace import materialize

# One property type can cover most of the fleet, so it needs finer bins than a single meter does.
_PEER_BIN_WIDTH = 0.0002


def top_consumers(
    readings: DataFrame, devices: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` consumers per property type and month.

    Spark applies the limit in each task before the shuffle, so no task ranks a whole property type.
    """
    window = Window.partitionBy("month", "property_type").orderBy(
        desc("total_kwh"), "device_id"
    )
    return (
        clean_readings(readings)
        .groupBy("device_id", clock.month_start("timestamp").alias("month"))
        .agg(round_report(exact_sum("kwh"), 2).alias("total_kwh"))
        .join(normalize_property_types(devices), "device_id")
        .withColumn("position", row_number().over(window))
        .filter(col("position") <= count)
        .withColumn("month", clock.month_label("month"))
        .select("month", "property_type", "position", "device_id", "total_kwh")
    )


def with_peer_group(meters: DataFrame, devices: DataFrame) -> DataFrame:
    """Filter to registered meters and add ``peers``, a struct of property type and occupants.

    Using a struct makes the join key null-safe when the number of occupants is unknown.
    """
    peer_key = struct("property_type", "occupants").alias("peers")
    return meters.join(
        normalize_property_types(devices).select("device_id", peer_key), "device_id"
    )


def compute_peer_medians(meters: DataFrame) -> DataFrame:
    """Compute ``peer_count`` and the median ``avg_wattage_w`` for each ``peers`` group."""
    medians = compute_exact_quantiles(
        meters, ["peers"], "avg_wattage_w", {"peer_median_w": 0.5}, _PEER_BIN_WIDTH
    )
    return medians.withColumnRenamed("value_count", "peer_count")


def peer_benchmark(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Benchmark each meter's mean power against those with the same property type and occupants."""
    meter_means = (
        clean_readings(readings)
        .groupBy("device_id")
        .agg(round_report(exact_mean("wattage"), 1).alias("avg_wattage_w"))
    )
    meters = materialize(with_peer_group(meter_means, devices))
    cumulative_counts = with_running_total(
        meters.groupBy("peers", "avg_wattage_w")
        .count()
        .withColumn("bin", value_bin("avg_wattage_w")),
        "at_or_below",
        "count",
        keys=["peers"],
        segment="bin",
        order=["avg_wattage_w"],
    )
    peer_stats = cumulative_counts.join(compute_peer_medians(meters), "peers")
    return meters.join(peer_stats, ["peers", "avg_wattage_w"]).select(
        "device_id",
        "peers.*",
        "avg_wattage_w",
        "peer_count",
        "peer_median_w",
        ((col("at_or_below") - col("count")) / col("peer_count")).alias("share_below"),
    )


def weekend_uplift(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Summarize the meters' ratios of mean weekend to mean weekday power, per property type."""
    is_weekend = clock.is_weekend("day_of_week")
    ratio = ratio_if_positive(
        exact_mean(when(is_weekend, col("wattage"))),
        exact_mean(when(~is_weekend, col("wattage"))),
    )
    ratios = materialize(
        clean_readings(readings)
        .groupBy("device_id")
        .agg(ratio.alias("ratio"))
        .filter(col("ratio").isNotNull())
        .join(normalize_property_types(devices), "device_id")
        .select("property_type", "ratio")
    )
    medians = compute_exact_quantiles(
        ratios, ["property_type"], "ratio", {"median_ratio": 0.5}, _PEER_BIN_WIDTH
    )
    return (
        ratios.groupBy("property_type")
        .agg(
            F.count("*").alias("meters"),
            count_if(col("ratio") > 1).alias("meters_up"),
            avg("ratio").alias("mean_ratio"),
        )
        .join(medians.drop("value_count"), "property_type")
    )
