"""Quality checks on the live message log. Messages redelivered by the broker are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, struct, when

from loadledger.functions import clock
from loadledger.functions.exact import MILLION, millionths
from loadledger.operators.ordering import with_preceding_max
from loadledger.operators.quantiles import compute_exact_quantiles
from loadledger.operators.skew import lookup_join
from loadledger.workspace import materialize

LATE_AFTER_HOURS = 2


def message_delays(
    messages: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Compute delivery delays and counts of late and out-of-order messages per meter."""
    delays = materialize(
        messages.select("message_id", "device_id", "sent_at", "received_at")
        .dropna()
        .distinct()
        .withColumn("delay", clock.seconds_between("sent_at", "received_at"))
    )
    arrivals = with_preceding_max(
        delays.groupBy("device_id", "received_at")
        .agg(F.max("sent_at").alias("newest"))
        .withColumn("clock_hour", clock.epoch_hour("received_at")),
        "newest_before",
        "newest",
        keys=["device_id"],
        segment="clock_hour",
        order=["received_at"],
    )
    medians = compute_exact_quantiles(
        delays, ["device_id"], "delay", {"median_delay_s": 0.5}
    )
    return (
        lookup_join(delays, arrivals, ["device_id", "received_at"])
        .groupBy("device_id")
        .agg(
            count_if(col("sent_at") < col("newest_before")).alias("out_of_order_count"),
            count_if(col("delay") > late_after_hours * 3600).alias("late_count"),
            F.max("delay").alias("max_delay_s"),
        )
        .join(medians, "device_id")
        .select(
            "device_id",
            col("value_count").alias("message_count"),
            "out_of_order_count",
            "late_count",
            "median_delay_s",
            "max_delay_s",
        )
    )


def _aggregate_hourly_power(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
    """Aggregate power per meter and hour into a struct of ``total`` (microwatts) and ``count``."""
    totals = struct(
        F.sum(millionths("wattage")).alias("total"), count("*").alias("count")
    )
    hour = clock.epoch_hour(time_col).alias("clock_hour")
    return df.groupBy("device_id", hour).agg(totals.alias(output_col))


def reconcile_messages(
    samples: DataFrame, readings: DataFrame, tolerance_pct: int = 25
) -> DataFrame:
    """Reconcile each meter's hourly mean power from live messages against the hourly feed."""
    deduplicated = samples.select(
        "message_id", "device_id", "sent_at", "wattage"
    ).distinct()
    live_hourly = materialize(
        _aggregate_hourly_power(deduplicated, "sent_at", "message")
    )
    hour_start = clock.hour_start("clock_hour")
    # One row per date. The live log is short, so this filters out most readings before the shuffle.
    live_dates = broadcast(
        live_hourly.select(clock.reading_date(hour_start).alias("date")).distinct()
    )
    overlapping_readings = readings.join(
        live_dates, clock.reading_date("timestamp") == col("date"), "left_semi"
    )
    feed_hourly = _aggregate_hourly_power(overlapping_readings, "timestamp", "reading")
    message = col("message")
    reading = col("reading")
    # Cross-multiply by the counts to compare the means without rounding errors from division.
    expected = reading["total"] * message["count"]
    deviation = message["total"] * reading["count"] - expected
    status = (
        when(reading.isNull(), "missing")
        .when(100 * F.abs(deviation) <= tolerance_pct * F.abs(expected), "agree")
        .otherwise("differ")
    )
    return live_hourly.join(feed_hourly, ["device_id", "clock_hour"], "left").select(
        "device_id",
        hour_start.alias("hour_start"),
        (message["total"] / (message["count"] * MILLION)).alias("message_w"),
        (reading["total"] / (reading["count"] * MILLION)).alias("reading_w"),
        status.alias("status"),
    )
