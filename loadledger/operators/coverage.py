"""Meter data coverage: gap detection, interpolation and collection rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    sequence,
    shiftleft,
    shiftright,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from loadledger.functions import clock
from loadledger.operators.anomalies import is_labelled_anomaly
from loadledger.operators.consumption import compute_hourly_loads

# Sketches retain 2**14 hashes: counts are exact up to that many meters, with a 0.8% standard
# error above it.
SKETCH_SIZE_BITS = 14


def _build_hour_masks(readings: DataFrame) -> DataFrame:
    """Build a bitmask per meter and date, with a bit set for each hour that has a reading."""
    return readings.groupBy(
        "device_id", clock.reading_date("timestamp").alias("date")
    ).agg(bit_or(expr("shiftleft(1, hour_of_day)")).alias("mask"))


def _decode_hour_mask(mask: Column) -> Column:
    hours = sequence(lit(0), lit(clock.HOURS_PER_DAY - 1))
    return F.filter(hours, lambda hour: bit_get(mask, hour) == 1)


def find_reading_gaps(readings: DataFrame) -> DataFrame:
    """Find each run of missing hours between two consecutive readings of a meter.

    Only one bitmask per meter and day is shuffled. A run of reported hours starts at a set bit
    whose lower neighbour is unset, and ends at a set bit whose upper neighbour is unset.
    """
    mask = col("mask")
    run_starts = _decode_hour_mask(mask.bitwiseAND(bitwise_not(shiftleft(mask, 1))))
    run_ends = _decode_hour_mask(mask.bitwiseAND(bitwise_not(shiftright(mask, 1))))
    day_start_hour = unix_date("date").cast("bigint") * clock.HOURS_PER_DAY
    reported_runs = (
        _build_hour_masks(readings)
        .select(
            "*", inline(arrays_zip(run_starts.alias("start"), run_ends.alias("end")))
        )
        .select(
            "device_id",
            (day_start_hour + col("start")).alias("first_hour"),
            (day_start_hour + col("end")).alias("last_hour"),
        )
    )
    previous_end = lag("last_hour").over(
        Window.partitionBy("device_id").orderBy("first_hour")
    )
    return (
        reported_runs.withColumn("missing_hours", col("first_hour") - previous_end - 1)
        .filter(col("missing_hours") > 0)
        .select(
            "device_id",
            clock.hour_start(col("first_hour") - col("missing_hours")).alias(
                "gap_start"
            ),
            clock.hour_start(col("first_hour") - 1).alias("gap_end"),
            "missing_hours",
        )
    )


def estimate_missing_hours(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each meter to an hourly series, linearly interpolating gaps up to ``max_gap_hours``.

    Hours with only anomalous readings count as missing. Longer gaps are left entirely unfilled.
    """
    meter_window = Window.partitionBy("device_id").orderBy("clock_hour")
    hours_to_next = col("distance")
    step = col("step")
    load = col("load_w")
    hours_to_fill = when(
        hours_to_next - 1 <= max_gap_hours, hours_to_next - 1
    ).otherwise(0)
    interpolated_load = load + (col("next_w") - load) * step / hours_to_next
    return (
        compute_hourly_loads(readings)
        .withColumns(
            {
                "distance": lead("clock_hour").over(meter_window) - col("clock_hour"),
                "next_w": lead("load_w").over(meter_window),
            }
        )
        .withColumn("step", explode(sequence(lit(0), hours_to_fill)))
        .select(
            "device_id",
            clock.hour_start(col("clock_hour") + step).alias("hour_start"),
            when(step == 0, load).otherwise(interpolated_load).alias("wattage"),
            (step > 0).alias("estimated"),
        )
    )


def daily_collection_rate(readings: DataFrame) -> DataFrame:
    """Compute expected, reporting and complete meter counts and the collection rate per date.

    A meter is expected on every date from its first reading to its last, inclusive.
    """
    meter_window = Window.partitionBy("device_id")
    daily_counts = (
        _build_hour_masks(readings)
        .withColumns(
            {
                "hours": bit_count("mask"),
                "is_first": col("date") == F.min("date").over(meter_window),
                "is_last": col("date") == F.max("date").over(meter_window),
            }
        )
        .groupBy("date")
        .agg(
            count("*").alias("reporting_meters"),
            count_if(col("hours") == clock.HOURS_PER_DAY).alias("complete_meters"),
            F.sum("hours").alias("hours"),
            count_if("is_first").alias("joining"),
            count_if("is_last").alias("leaving"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per date.
    remaining_meters = F.sum(col("joining") - col("leaving")).over(
        Window.orderBy("date")
    )
    expected_meters = col("expected_meters")
    return daily_counts.withColumn(
        "expected_meters", remaining_meters + col("leaving")
    ).select(
        "date",
        expected_meters,
        "reporting_meters",
        "complete_meters",
        (col("hours") / (clock.HOURS_PER_DAY * expected_meters)).alias(
            "collection_rate"
        ),
    )


def build_daily_meter_sketches(readings: DataFrame) -> DataFrame:
    """Aggregate the reading count and theta sketches of active and anomalous meters per date.

    Theta sketches are bounded in size, mergeable and independent of row order.
    """
    # Hash the ID because sketches ignore empty strings, which are valid device IDs.
    meter_hash = xxhash64("device_id")
    anomalous_meter_hash = when(is_labelled_anomaly(), meter_hash)
    return readings.groupBy(clock.reading_date("timestamp").alias("date")).agg(
        count("*").alias("reading_count"),
        theta_sketch_agg(meter_hash, SKETCH_SIZE_BITS).alias("active"),
        theta_sketch_agg(anomalous_meter_hash, SKETCH_SIZE_BITS).alias("anomalous"),
    )


def active_meters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active and anomalous meters per day, week and month from daily sketches."""

    def estimate_distinct_meters(sketch_column: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_column, SKETCH_SIZE_BITS))

    period_starts = {
        "day": col("date"),
        "week": clock.week_start("date"),
        "month": clock.month_start("date"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["reading_count", "active", "anomalous"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            estimate_distinct_meters("active").alias("active_meters"),
            estimate_distinct_meters("anomalous").alias("anomalous_meters"),
        )
    )
