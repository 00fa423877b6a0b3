"""Per-meter harmonic regression of load: an intercept, two daily harmonics and a weekend effect."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, size, sort_array, struct, var_pop

from loadledger.functions import clock
from loadledger.functions.exact import exact_mean
from loadledger.operators.prepare import clean_readings

FIT_COLUMNS = ("base_w", "sin1_w", "cos1_w", "sin2_w", "cos2_w", "weekend_w", "rmse_w")

# Fitted values this close to zero are floating-point noise.
_NEGLIGIBLE_W = 1e-6


def _design_matrix() -> np.ndarray:
    """Build the 48 x 6 design matrix: 24 weekday hours followed by 24 weekend hours."""
    angle = np.tile(np.linspace(0, 2 * np.pi, clock.HOURS_PER_DAY, endpoint=False), 2)
    weekend = np.repeat([0.0, 1.0], clock.HOURS_PER_DAY)
    harmonics = [
        trig_fn(frequency * angle)
        for frequency in (1, 2)
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack([np.ones_like(angle), *harmonics, weekend])


def daily_cycle_fit(readings: DataFrame) -> DataFrame:
    """Return least-squares coefficients and RMSE for each meter with all weekday and weekend hours.

    The regressors depend only on the hour and day type, so Spark pre-aggregates each meter to 48
    groups. Fitting the group means, weighted by count, is equivalent to fitting all its readings.
    """
    design = _design_matrix()

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.stack(batch["counts"])
            means = np.stack(batch["means"])
            gram = np.einsum("mc,ci,cj->mij", counts, design, design)
            coefficients = np.linalg.solve(
                gram, ((counts * means) @ design)[..., None]
            )[..., 0]
            lack_of_fit_ss = (counts * (means - coefficients @ design.T) ** 2).sum(
                axis=1
            )
            rmse = np.sqrt((batch["scatter"] + lack_of_fit_ss) / batch["reading_count"])
            fitted = np.column_stack([coefficients, rmse])
            fitted[np.abs(fitted) <= _NEGLIGIBLE_W] = 0.0
            yield batch[["device_id", "reading_count"]].assign(
                **dict(zip(FIT_COLUMNS, fitted.T))
            )

    sorted_stats = sort_array(
        collect_list(struct("weekend", "hour_of_day", "count", "mean_w"))
    )
    fitted_schema = ", ".join(f"{name} double" for name in FIT_COLUMNS)
    return (
        clean_readings(readings)
        .groupBy(
            "device_id", clock.is_weekend("day_of_week").alias("weekend"), "hour_of_day"
        )
        .agg(
            count("*").alias("count"),
            exact_mean("wattage").alias("mean_w"),
            (var_pop("wattage") * count("*")).alias("scatter"),
        )
        .groupBy("device_id")
        .agg(
            F.sum("count").alias("reading_count"),
            F.sum("scatter").alias("scatter"),
            sorted_stats["count"].alias("counts"),
            sorted_stats["mean_w"].alias("means"),
        )
        .where(size("counts") == len(design))
        .mapInPandas(
            fit_batches, f"device_id string, reading_count bigint, {fitted_schema}"
        )
    )
