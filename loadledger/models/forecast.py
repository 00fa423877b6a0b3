"""Day-ahead load forecasts, backtested on historical readings.

A forecast is a seasonal *profile* (the mean load for that hour and day type) times a *level* factor
(the ratio of recent load to its profile). The profile is an exponentially weighted mean over the
full history. Every window ends on the previous day to prevent leakage from the forecast date. The
baseline is the seasonal naive forecast: the load one week earlier.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    try_divide,
    when,
)

from loadledger.functions import clock
from loadledger.functions.exact import exact_mean, exact_sum
from loadledger.operators.consumption import compute_hourly_loads
from loadledger.operators.demand import compute_fleet_loads
from loadledger.operators.prepare import clean_readings
from loadledger.operators.skew import estimate_task_count

HALF_LIFE_DAYS = 10.0
# Clamp weights at this many half-lives from the start so they don't overflow or underflow a double.
_MAX_HALF_LIVES = 500
# A single meter is noisy, so its level uses a longer window than the fleet's.
METER_LEVEL_DAYS = 7
FLEET_LEVEL_DAYS = 2
# Fleet size is estimated from the last hours before midnight.
FLEET_SIZE_HOURS = 6
# A level outside these bounds comes from a profile near zero rather than from a real change.
_LEVEL_BOUNDS = (0.2, 5.0)


def _trailing_window(days: int, *keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, -1)


def _expanding_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _with_calendar(hourly: DataFrame, start: date, half_life_days: float) -> DataFrame:
    """Add calendar columns and an exponential ``weight`` that equals 1 on the start date."""
    day_offset = datediff(clock.reading_date("hour_start"), lit(start))
    max_exponent = lit(_MAX_HALF_LIVES)
    return hourly.withColumn("hour_start", clock.hour_start("clock_hour")).withColumns(
        {
            "day": day_offset,
            "hour_of_day": clock.hour_of_day("hour_start"),
            "weekend": clock.is_weekend(clock.day_of_week("hour_start")),
            "weight": F.pow(
                2,
                least(
                    greatest(day_offset / half_life_days, -max_exponent), max_exponent
                ),
            ),
        }
    )


def _exponential_weighted_mean(load_col: str, *keys: str) -> Column:
    window = _expanding_window(*keys)
    return F.sum(col(load_col) * col("weight")).over(window) / F.sum("weight").over(
        window
    )


def _seasonal_profile(load_col: str, *keys: str) -> Column:
    """Return the weighted mean by hour and day type, falling back to hour only, then overall."""
    return coalesce(
        _exponential_weighted_mean(load_col, *keys, "hour_of_day", "weekend"),
        _exponential_weighted_mean(load_col, *keys, "hour_of_day"),
        _exponential_weighted_mean(load_col, *keys),
    )


def _level_factor(load_col: str, days: int, *keys: str) -> Column:
    window = _trailing_window(days, *keys)
    load_with_profile = when(col("profile").isNotNull(), col(load_col))
    ratio = try_divide(
        exact_sum(load_with_profile, over=window), exact_sum("profile", over=window)
    )
    lower_bound, upper_bound = map(lit, _LEVEL_BOUNDS)
    return least(greatest(coalesce(ratio, lit(1.0)), lower_bound), upper_bound)


def _same_hour_last_week(load_col: str, *keys: str) -> Column:
    same_hour_window = Window.partitionBy(*keys, "hour_of_day").orderBy("day")
    return F.max(load_col).over(same_hour_window.rangeBetween(-7, -7))


def meter_load_forecast(
    readings: DataFrame, start: date, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return each meter's actual, naive and forecast load for every observed hour from ``start``.

    Meters with no history fall back to the fleet's recent mean load for that hour of day.
    """
    fleet_means = (
        clean_readings(readings)
        .groupBy(clock.epoch_hour("timestamp").alias("clock_hour"))
        .agg(exact_mean("wattage").alias("mean_w"))
    )
    fallback_forecasts = _with_calendar(fleet_means, start, half_life_days).select(
        "clock_hour",
        _exponential_weighted_mean("mean_w", "hour_of_day").alias("typical_w"),
    )
    meter_forecast = col("profile") * _level_factor(
        "load_w", METER_LEVEL_DAYS, "device_id"
    )
    naive_forecast = _same_hour_last_week("load_w", "device_id")
    # One row per meter and hour; repartition once so that all windows reuse the same shuffle.
    loads = compute_hourly_loads(readings).repartition(
        estimate_task_count(readings), "device_id"
    )
    return (
        _with_calendar(loads, start, half_life_days)
        # Add both columns in one projection so that they share a sort.
        .withColumns(
            {
                "profile": _seasonal_profile("load_w", "device_id"),
                "naive_w": naive_forecast,
            }
        )
        .withColumn("own_w", meter_forecast)
        .filter(col("hour_start") >= clock.midnight_literal(start))
        # Safe to broadcast: one row per hour, regardless of fleet size.
        .join(broadcast(fallback_forecasts), "clock_hour", "left")
        .select(
            "device_id",
            "hour_start",
            col("load_w").alias("actual_w"),
            "naive_w",
            coalesce("own_w", "typical_w", lit(0.0)).alias("forecast_w"),
        )
    )


def fleet_load_forecast(
    readings: DataFrame, start: date, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return the fleet's actual, naive and forecast load for every observed hour from ``start``.

    The number of meters changes over time, so the load per meter is forecast and multiplied by the
    latest fleet size. The windows don't partition by meter, but process only one row per hour.
    """
    fleet_size_window = Window.orderBy("clock_hour").rangeBetween(
        1 - FLEET_SIZE_HOURS, 0
    )
    fleet_size = max_by("recent_meters", "clock_hour").over(_expanding_window())
    forecast = (
        col("profile") * _level_factor("per_meter_w", FLEET_LEVEL_DAYS) * fleet_size
    )
    return (
        _with_calendar(compute_fleet_loads(readings), start, half_life_days)
        .withColumn("per_meter_w", col("fleet_w") / col("meters"))
        .withColumns(
            {
                "profile": _seasonal_profile("per_meter_w"),
                "recent_meters": avg("meters").over(fleet_size_window),
            }
        )
        .select(
            "hour_start",
            col("fleet_w").alias("actual_w"),
            _same_hour_last_week("fleet_w").alias("naive_w"),
            coalesce(forecast, lit(0.0)).alias("forecast_w"),
        )
        .filter(col("hour_start") >= clock.midnight_literal(start))
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and bias of the model and naive forecasts over hours where both exist."""
    error = col("predicted_w") - col("actual_w")
    return (
        forecasts.dropna(subset="naive_w")
        .unpivot("actual_w", ["forecast_w", "naive_w"], "forecast", "predicted_w")
        .groupBy("forecast")
        .agg(
            count("*").alias("hours"),
            avg(F.abs(error)).alias("mae_w"),
            sqrt(avg(error * error)).alias("rmse_w"),
            avg(error).alias("bias_w"),
        )
    )
