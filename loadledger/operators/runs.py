"""Detect runs of sustained high consumption.

A *run* is a sequence of a meter's readings above a threshold with no low reading between them. It
continues across missing hours and anomalies, and its length is measured in readings. A *strict run*
is measured in consecutive clock hours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from loadledger.functions import clock
from loadledger.functions.exact import Tally, exact_mean, round_report
from loadledger.operators.consumption import compute_hourly_loads
from loadledger.operators.prepare import clean_readings
from loadledger.operators.skew import lookup_join, estimate_task_count
from loadledger.operators.spans import consecutive_hours

# Report defaults: the 20 longest runs of at least 3 readings above 800 W.
THRESHOLD_W = 800
MIN_HOURS = 3
DEFAULT_REPORT_LIMIT = 20


def flag_over_threshold(readings: DataFrame, watts: float = THRESHOLD_W) -> DataFrame:
    """Return clean readings with ``over_thresh``: 1 if strictly above ``watts``, else 0."""
    return clean_readings(readings).select(
        "device_id",
        "timestamp",
        "wattage",
        (col("wattage") > watts).cast("int").alias("over_thresh"),
    )


def _with_run_group(
    flagged: DataFrame, predicate: Column, *aggregates: Column
) -> DataFrame:
    """Compute ``run_grp`` and ``aggregates`` per meter and timestamp matching ``predicate``.

    The group id is a running count of low readings, computed per day. Most low readings are on the
    hour, and those are pre-aggregated per day to avoid shuffling and sorting them individually.
    """
    day_keys = ["device_id", "date"]
    is_low = col("over_thresh") == 0
    hour = clock.hour_of_day("timestamp")
    is_preaggregated = col("tallied_hour").isNotNull()
    dated_readings = flagged.withColumns(
        {
            "date": clock.reading_date("timestamp"),
            "tallied_hour": when(is_low & clock.is_on_the_hour("timestamp"), hour),
        }
    )

    counts_sql = ", ".join(
        f"count_if(tallied_hour <= {h})" for h in range(clock.HOURS_PER_DAY)
    )
    cumulative_lows = F.sum("lows").over(
        Window.partitionBy("device_id").orderBy("date")
    )
    daily_counts = (
        dated_readings.groupBy(*day_keys)
        .agg(
            count_if(is_low).alias("lows"),
            expr(f"array({counts_sql})").alias("tallied_by_hour"),
        )
        .select(
            *day_keys,
            "tallied_by_hour",
            (cumulative_lows - col("lows")).alias("on_earlier_days"),
        )
    )
    off_hour_lows = F.sum("other_lows").over(
        Window.partitionBy(*day_keys).orderBy("timestamp")
    )
    return (
        dated_readings.filter(predicate | ~is_preaggregated)
        .groupBy(*day_keys, "timestamp")
        .agg(
            count_if(is_low & ~is_preaggregated).alias("other_lows"),
            bool_or(predicate).alias("wanted"),
            *aggregates,
        )
        .withColumn("other_lows", off_hour_lows)
        .filter("wanted")
        .join(daily_counts, day_keys, "left")
        .withColumn(
            "run_grp",
            col("on_earlier_days") + get("tallied_by_hour", hour) + col("other_lows"),
        )
    )


def label_runs(flagged: DataFrame) -> DataFrame:
    """Add ``run_grp``: the meter's running count of low readings, including the current timestamp.

    The count is constant within a run, so it identifies the run that a high reading belongs to.
    """
    labels = _with_run_group(flagged, lit(True)).select(
        "device_id", "timestamp", "run_grp"
    )
    return lookup_join(flagged, labels, ["device_id", "timestamp"])


def _high_reading_aggregates() -> list[Column]:
    """Return aggregates for the count, total wattage and peak wattage of high readings."""
    high_wattage = when(col("over_thresh") == 1, col("wattage"))
    return [
        count(high_wattage).alias("readings"),
        Tally.of(high_wattage).stored("watts"),
        F.max(high_wattage).alias("max_w"),
    ]


def _aggregate_runs(
    segments: DataFrame, start_col: str, end_col: str, min_hours: int
) -> DataFrame:
    run_length = F.sum("readings")
    return (
        segments.groupBy("device_id", "run_grp")
        .agg(
            F.min(start_col).alias("window_start"),
            F.max(end_col).alias("window_end"),
            run_length.alias("consecutive_hours"),
            round_report(Tally.merged("watts").value(per=run_length), 1).alias(
                "avg_wattage_w"
            ),
            round_report(F.max("max_w"), 1).alias("max_wattage_w"),
        )
        .filter(col("consecutive_hours") >= min_hours)
    )


def summarize_runs(flagged: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Summarize each run of at least ``min_hours`` readings; ``window_end`` is its last reading."""
    high_readings = _with_run_group(
        flagged, col("over_thresh") == 1, *_high_reading_aggregates()
    )
    return _aggregate_runs(high_readings, "timestamp", "timestamp", min_hours)


def _find_top_run_candidates(
    flagged: DataFrame, min_hours: int, limit: int
) -> DataFrame:
    """Find candidates for the ``limit`` longest runs in one scan; the result omits ``run_grp``.

    Run boundaries depend only on which timestamps have a low reading, not on how many there are,
    so each day's on-the-hour low readings are packed into a bitmask before the first shuffle.

    A run bounded by low readings on both sides within its day is complete, and is pruned if
    ``limit`` complete runs from that day outrank it. The per-meter window therefore processes only
    one small row per day.
    """
    day_keys = ["device_id", "date"]
    num_partitions = estimate_task_count(flagged)
    is_low = col("over_thresh") == 0
    hour_bit = expr("shiftleft(1, hour(timestamp))")
    low_hour_bit = when(is_low & clock.is_on_the_hour("timestamp"), hour_bit).otherwise(
        0
    )
    is_unpacked = col("bit") == 0
    preaggregated = (
        flagged.withColumns(
            {"date": clock.reading_date("timestamp"), "bit": low_hour_bit}
        )
        .groupBy(*day_keys, when(is_unpacked, col("timestamp")).alias("timestamp"))
        .agg(
            bit_or("bit").alias("low_hours"),
            F.max((is_low & is_unpacked).cast("int")).alias("other_low"),
            *_high_reading_aggregates(),
        )
    )
    # The bitmask row has a null timestamp, so it sorts first.
    running_window = Window.partitionBy(*day_keys).orderBy("timestamp")
    low_hours_mask = (
        F.max("low_hours").over(running_window).bitwiseAND(2 * hour_bit - 1)
    )
    high_timestamp = when(col("readings") > 0, col("timestamp"))
    full_day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segments = (
        preaggregated.repartition(num_partitions, *day_keys)
        .withColumns(
            {
                "piece": bit_count(low_hours_mask)
                + F.sum("other_low").over(running_window),
                "lows": F.sum(bit_count("low_hours") + col("other_low")).over(
                    full_day_window
                ),
                "place": row_number().over(running_window),
            }
        )
        # Keep one row for days with no high readings, because their low readings still end a run.
        .filter("readings > 0 or place = 1")
        .groupBy(*day_keys, "lows", "piece")
        .agg(
            F.min(high_timestamp).alias("first"),
            F.max(high_timestamp).alias("last"),
            F.sum("readings").alias("readings"),
            Tally.merged("watts").stored("watts"),
            F.max("max_w").alias("max_w"),
        )
    )
    cumulative_lows = F.sum("lows").over(
        Window.partitionBy("device_id").orderBy("date")
    )
    labeled_segments = (
        segments.groupBy(*day_keys, "lows")
        .agg(_select_candidate_segments(min_hours, limit).alias("pieces"))
        .repartition(num_partitions, "device_id")
        .withColumn("earlier_lows", cumulative_lows - col("lows"))
        .select("device_id", "earlier_lows", inline("pieces"))
        .withColumn("run_grp", col("earlier_lows") + col("piece"))
    )
    return _aggregate_runs(labeled_segments, "first", "last", min_hours).drop("run_grp")


def _select_candidate_segments(min_hours: int, limit: int) -> Column:
    """Collect a day's run segments that may cross midnight (up to two) and its longest others."""
    length = col("readings")
    is_complete = (col("piece") > 0) & (col("piece") < col("lows"))
    sort_keys = is_complete.alias("is_complete"), (-length).alias("shortness"), "first"
    segment = struct(*sort_keys, "last", "piece", "readings", "watts", "max_w")
    is_candidate = (length > 0) & (~is_complete | (length >= min_hours))
    ranked = sort_array(collect_list(when(is_candidate, segment)))
    return F.filter(ranked, lambda _, index: index - 2 < limit)


def find_strict_runs(
    readings: DataFrame, watts: float = THRESHOLD_W, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Return one row per run of at least ``min_hours`` consecutive hours above ``watts``."""
    runs = consecutive_hours(
        compute_hourly_loads(readings).filter(col("load_w") > watts),
        ["device_id"],
        exact_mean("load_w").alias("avg_wattage_w"),
        F.max("load_w").alias("max_wattage_w"),
    )
    return runs.filter(col("hours") >= min_hours).select(
        "device_id",
        clock.hour_start("first_hour").alias("window_start"),
        clock.hour_start("last_hour").alias("window_end"),
        col("hours").alias("consecutive_hours"),
        "avg_wattage_w",
        "max_wattage_w",
    )


def high_consumption(
    readings: DataFrame,
    watts: float = THRESHOLD_W,
    min_hours: int = MIN_HOURS,
    limit: int = DEFAULT_REPORT_LIMIT,
    strict: bool = False,
) -> DataFrame:
    """Return the ``limit`` longest runs (or strict runs), breaking ties by meter, then start."""
    if strict:
        runs = find_strict_runs(readings, watts, min_hours)
    else:
        runs = _find_top_run_candidates(
            flag_over_threshold(readings, watts), min_hours, limit
        )
    return runs.orderBy(desc("consecutive_hours"), "device_id", "window_start").limit(
        limit
    )
