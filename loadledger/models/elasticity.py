"""Estimate the price elasticity of demand from a trial with dated price changes.

The model is ``ln(wattage) = hour effect + date effect - elasticity * ln(price)``, with separate
fixed effects for each meter. By the Frisch-Waugh-Lovell theorem, the elasticity is identified only
by the residual log price after partialling out the fixed effects. Residuals are computed per meter,
and the pooled fit adds up the per-meter sums.

Readings are pre-aggregated to one row per meter, date, hour and price, so a meter's group size is
bounded by the date range rather than by its number of readings.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log, when

from loadledger.functions import clock
from loadledger.functions.columns import is_finite
from loadledger.functions.exact import exact_sum
from loadledger.operators.prepare import clean_readings
from loadledger.operators.skew import estimate_task_count
from loadledger.operators.tariffs import with_effective_price
from loadledger.workspace import materialize

# Below these thresholds, price variation is too small to fit and an elasticity is rounding noise.
_MIN_VARIATION = 1e-6
_MIN_ELASTICITY = 1e-6
# Trial rows take half the storage of other readings, and each task aggregates them three times.
_TASK_WEIGHT = 4


def price_elasticity(
    trial: DataFrame, tariffs: DataFrame, price_changes: DataFrame
) -> DataFrame:
    """Return ``elasticity`` and ``reading_count`` per meter, plus a pooled row with a null id.

    Only non-anomalous readings with a positive wattage and price are used. Prices of overlapping
    bands are summed. The elasticity is null if the fixed effects fully explain the price.
    """
    valid_readings = clean_readings(trial.dropna()).where(
        is_finite("wattage") & (col("wattage") > 0)
    )
    num_partitions = estimate_task_count(trial, _TASK_WEIGHT)
    timestamp_totals = (
        valid_readings.withColumn("clock_hour", clock.epoch_hour("timestamp"))
        # All three aggregations reuse this shuffle; the hour key spreads out skewed meters.
        .repartition(num_partitions, "device_id", "clock_hour")
        .groupBy("device_id", "clock_hour", "timestamp")
        .agg(count("*").alias("readings"), F.sum(log("wattage")).alias("log_watts"))
        .withColumn("hour_of_day", clock.hour_of_day("timestamp"))
    )
    hourly_totals = (
        with_effective_price(timestamp_totals, tariffs, price_changes)
        .groupBy(*timestamp_totals.columns)
        .agg(exact_sum("price").alias("price"))
        .where(col("price") > 0)
        .groupBy("device_id", "clock_hour", "price")
        .agg(F.sum("readings").alias("readings"), F.sum("log_watts").alias("log_watts"))
    )
    meter_sums = materialize(
        _partial_sums(hourly_totals.repartition(num_partitions, "device_id"))
    )
    pooled_sums = meter_sums.agg(
        *(F.sum(name).alias(name) for name in meter_sums.columns[1:])
    )
    elasticity = when(
        col("variation") >= _MIN_VARIATION, -col("response") / col("variation")
    )
    return meter_sums.unionByName(pooled_sums, allowMissingColumns=True).select(
        "device_id",
        coalesce("reading_count", lit(0)).alias("reading_count"),
        when(F.abs(elasticity) <= _MIN_ELASTICITY, 0.0)
        .otherwise(elasticity)
        .alias("elasticity"),
    )


def _partial_sums(hourly_totals: DataFrame) -> DataFrame:
    """Sum each meter's squared log-price residuals and their cross products with log wattage."""
    hours_per_day = clock.HOURS_PER_DAY

    def compute_meter_sums(meter_pdf: pd.DataFrame) -> pd.DataFrame:
        weights = meter_pdf["readings"].to_numpy(float)
        epoch_days, hour = np.divmod(meter_pdf["clock_hour"].to_numpy(), hours_per_day)
        day_index = np.unique(epoch_days, return_inverse=True)[1]
        counts = np.zeros((day_index.max() + 1, hours_per_day))
        np.add.at(counts, (day_index, hour), weights)

        def demean_by_day(values: np.ndarray) -> np.ndarray:
            return (
                values
                - (np.bincount(day_index, weights * values) / counts.sum(axis=1))[
                    day_index
                ]
            )

        # After removing the date effects, solve a small linear system for the hour effects.
        log_price = demean_by_day(np.log(meter_pdf["price"].to_numpy()))
        gram = np.diag(counts.sum(axis=0)) - counts.T @ (
            counts / counts.sum(axis=1, keepdims=True)
        )
        eigvals, eigvecs = np.linalg.eigh(gram)
        is_nonzero = eigvals > 1e-12 * weights.sum()
        projected_rhs = (
            np.bincount(hour, weights * log_price, hours_per_day)
            @ eigvecs[:, is_nonzero]
        )
        residuals = log_price - demean_by_day(
            (eigvecs[:, is_nonzero] @ (projected_rhs / eigvals[is_nonzero]))[hour]
        )
        log_wattage = demean_by_day(meter_pdf["log_watts"].to_numpy() / weights)
        return meter_pdf[["device_id"]][:1].assign(
            reading_count=meter_pdf["readings"].sum(),
            variation=weights @ residuals**2,
            response=weights @ (residuals * log_wattage),
        )

    schema = "device_id string, reading_count bigint, variation double, response double"
    return hourly_totals.groupBy("device_id").applyInPandas(compute_meter_sums, schema)
