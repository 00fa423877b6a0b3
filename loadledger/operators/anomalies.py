"""Reports based on the feed's ``is_anomaly`` label.

Anomaly rates count readings where the label equals 1, while the per-meter weekly counts sum the
label. The two differ if a feed contains values other than 0 and 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sqrt,
    unix_date,
    when,
)

from loadledger.functions import clock
from loadledger.functions.columns import ColumnOrName, ratio_if_positive
from loadledger.functions.exact import percent_of
from loadledger.functions.labels import meter_type
from loadledger.operators.prepare import clean_readings
from loadledger.operators.quantiles import compute_exact_quantiles
from loadledger.operators.skew import lookup_join
from loadledger.workspace import materialize

ALL_WEEKS = range(1, 54)


def is_labelled_anomaly() -> Column:
    """Return whether a reading is labelled as an anomaly (spike, dropout or power cut)."""
    return col("is_anomaly") == 1


def _anomaly_counts(readings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    return readings.groupBy(*keys).agg(
        count("*").alias("total_readings"),
        count_if(is_labelled_anomaly()).alias("anomaly_count"),
    )


def _week_keys(by_year: bool) -> list[str]:
    return ["iso_year", "iso_week"] if by_year else ["iso_week"]


def _with_iso_year(readings: DataFrame) -> DataFrame:
    return readings.withColumn("iso_year", clock.iso_year("timestamp"))


def weekly_anomaly_rates(readings: DataFrame, by_year: bool = True) -> DataFrame:
    """Compute the reading count, anomaly count and anomaly percentage per ISO week.

    The result is unsorted. Streaming DataFrames are supported.
    """
    counts = _anomaly_counts(_with_iso_year(readings), *_week_keys(by_year))
    return counts.withColumn(
        "anomaly_pct", percent_of("anomaly_count", "total_readings")
    )


def anomaly_by_week(readings: DataFrame, by_year: bool = False) -> DataFrame:
    """Return weekly anomaly rates, sorted by week.

    The same week number is aggregated across years unless ``by_year`` is set.
    """
    return (
        weekly_anomaly_rates(readings, by_year)
        .orderBy(*_week_keys(by_year))
        .withColumnRenamed("iso_week", "week_number")
    )


def anomalies_by_device_week(readings: DataFrame, by_year: bool = False) -> DataFrame:
    """Count anomalies per meter and ISO week, sorted by week.

    Weeks with zero anomalies are included; weeks without readings are omitted.
    """
    return (
        _with_iso_year(readings)
        .groupBy("device_id", *_week_keys(by_year))
        .agg(F.sum("is_anomaly").alias("anomaly_count"))
        .orderBy(*_week_keys(by_year), "device_id")
    )


def week_column(week: int) -> str:
    """Return the heat map column name for a week number."""
    return f"w{week:02d}"


def anomaly_matrix(
    readings: DataFrame, weeks: Sequence[int] | None = ALL_WEEKS
) -> DataFrame:
    """Pivot anomaly counts into a heat map with one row per meter and one column per week.

    Columns are named ``w01``, ``w02``, ..., and nulls are filled with 0. With ``weeks=None``, only
    weeks that have readings get a column.
    """
    if weeks is None:
        weeks = sorted(readings.agg(collect_set("iso_week")).first()[0])
    pivoted = (
        readings.groupBy("device_id")
        .pivot("iso_week", list(weeks))
        .agg(F.sum("is_anomaly"))
    )
    return pivoted.toDF("device_id", *map(week_column, weeks)).fillna(0)


def anomaly_kinds(readings: DataFrame) -> DataFrame:
    """Classify each anomaly as a ``spike`` (above the median) or a ``dropout`` (below it).

    Medians are computed from normal readings per meter, hour of day and weekday/weekend. The kind
    is ``unknown`` if the reading equals the median or there is no median.
    """
    group_keys = ["device_id", "hour_of_day", "weekend"]
    with_weekend = readings.withColumn("weekend", clock.is_weekend("day_of_week"))
    normal_readings = clean_readings(with_weekend)
    anomalies = materialize(
        with_weekend.filter(is_labelled_anomaly()).select(
            *group_keys, "timestamp", "wattage"
        )
    )
    # Most groups have only one value per day, so coarse bins are needed to keep histograms small.
    medians = compute_exact_quantiles(
        normal_readings,
        group_keys,
        "wattage",
        {"usual_w": 0.5},
        bin_width=0.2,
        among=anomalies,
    )
    kind = (
        when(col("wattage") > col("usual_w"), "spike")
        .when(col("wattage") < col("usual_w"), "dropout")
        .otherwise("unknown")
    )
    with_median = lookup_join(anomalies, materialize(medians), group_keys, "left")
    return with_median.select(
        "timestamp", "device_id", "wattage", "usual_w", kind.alias("kind")
    )


def anomaly_prone_meters(readings: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Compare each meter's anomaly count with the fleet-wide rate using a binomial z-score."""
    meter_counts = materialize(_anomaly_counts(readings, "device_id"))
    fleet_rate = meter_counts.agg(
        F.sum("anomaly_count") / F.sum("total_readings")
    ).scalar()
    expected = col("total_readings") * col("fleet_rate")
    z_score = ratio_if_positive(
        col("anomaly_count") - expected, sqrt(expected * (1 - col("fleet_rate")))
    )
    return meter_counts.withColumn("fleet_rate", fleet_rate).select(
        "device_id",
        col("total_readings").alias("reading_count"),
        "anomaly_count",
        expected.alias("expected_count"),
        z_score.alias("z_score"),
        coalesce(z_score > z_threshold, lit(False)).alias("inspect"),
    )


def anomaly_trend(
    readings: DataFrame, devices: DataFrame, trailing_weeks: int = 4
) -> DataFrame:
    """Compute the weekly and trailing-window anomaly rates for each property type."""
    weekly_counts = (
        _anomaly_counts(
            readings, "device_id", clock.week_start("timestamp").alias("monday")
        )
        .join(devices, "device_id", "left")
        .groupBy(meter_type("property_type").alias("property_type"), "monday")
        .agg(
            F.sum("total_readings").alias("total_readings"),
            F.sum("anomaly_count").alias("anomaly_count"),
        )
    )
    trailing_window = (
        Window.partitionBy("property_type")
        .orderBy("day_number")
        .rangeBetween(-7 * (trailing_weeks - 1), 0)
    )
    trailing_pct = (
        100.0
        * F.sum("anomaly_count").over(trailing_window)
        / F.sum("total_readings").over(trailing_window)
    )
    return weekly_counts.withColumn("day_number", unix_date("monday")).select(
        "property_type",
        clock.iso_year("monday").alias("iso_year"),
        clock.iso_week("monday").alias("iso_week"),
        "total_readings",
        "anomaly_count",
        (100.0 * col("anomaly_count") / col("total_readings")).alias("anomaly_pct"),
        trailing_pct.alias("trailing_pct"),
    )
