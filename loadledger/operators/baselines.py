"""Unsupervised baselines per meter and hour of day, computed by sigma clipping.

Each iteration drops values more than a given number of standard deviations from the mean of the
remaining values, until no more are dropped. A typical (meter, hour) group has one value per day
and is clipped as an in-memory array within a task. A device ID shared by many units can produce
arbitrarily large groups. These are first aggregated to distinct values with counts; if they are
still too large for an array, each iteration runs as a distributed aggregation.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from loadledger.functions.exact import MILLION, millionths
from loadledger.workspace import RollingCheckpoint, materialize

BASELINE_KEYS = ["device_id", "hour_of_day"]

_BASELINE_SCHEMA = "device_id string, hour_of_day int, size bigint, kept_count bigint, mean double, stddev double"
# Relative tolerance so that floating-point error doesn't drop values exactly on the threshold.
_CLIP_TOLERANCE = 1e-12


def compute_clipped_baselines(
    readings: DataFrame, num_stddevs: float = 3.0, largest_array: int = 250_000
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of power per meter and hour of day."""
    values = readings.select(
        *BASELINE_KEYS, millionths("wattage").alias("value"), lit(1).alias("count")
    )
    small_groups, large_groups = _split_by_group_size(values, largest_array)
    if large_groups is not None:
        value_counts = materialize(
            large_groups.groupBy(*BASELINE_KEYS, "value").count()
        )
        compacted_groups, large_groups = _split_by_group_size(
            value_counts, largest_array
        )
        small_groups = small_groups.unionByName(compacted_groups)
    clipped = _sigma_clip_arrays(small_groups, num_stddevs)
    if large_groups is not None:
        clipped = clipped.unionByName(
            _sigma_clip_iteratively(large_groups, num_stddevs)
        )
    return clipped.select(
        *BASELINE_KEYS,
        "kept_count",
        (col("size") - col("kept_count")).alias("dropped_count"),
        (col("mean") / MILLION).alias("mean_w"),
        (col("stddev") / MILLION).alias("stddev_w"),
    )


def _split_by_group_size(
    df: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and larger groups (``None`` if absent)."""
    large_keys = materialize(
        df.groupBy(*BASELINE_KEYS).count().where(col("count") > max_rows).drop("count")
    )
    if large_keys.isEmpty():
        return df, None
    return df.join(large_keys, BASELINE_KEYS, "left_anti"), df.join(
        large_keys, BASELINE_KEYS, "left_semi"
    )


def _sigma_clip_arrays(df: DataFrame, num_stddevs: float) -> DataFrame:
    def clip_batch(batch: pd.DataFrame) -> pd.DataFrame:
        """Run vectorised sigma clipping on a batch, skipping groups once they have converged."""
        group_ids = np.repeat(np.arange(len(batch)), batch["values"].map(len))
        values = np.concatenate(batch.pop("values").to_list())
        counts = np.concatenate(batch.pop("counts").to_list())
        kept_count, mean, stddev = np.zeros((3, len(batch)))
        while len(values):
            offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
            active_ids = group_ids[offsets]
            kept_count[active_ids] = sizes = np.add.reduceat(counts, offsets)
            # Centre on each group's first value so that the mean of a constant group is exact.
            mean[active_ids] = values[offsets]
            mean[active_ids] += (
                np.add.reduceat(counts * (values - mean[group_ids]), offsets) / sizes
            )
            distance = np.abs(values - mean[group_ids])
            stddev[active_ids] = np.sqrt(
                np.add.reduceat(counts * distance**2, offsets) / sizes
            )
            is_inlier = (
                distance
                <= (num_stddevs * stddev + _CLIP_TOLERANCE * (stddev + abs(mean)))[
                    group_ids
                ]
            )
            active_mask = is_inlier & np.isin(group_ids, group_ids[~is_inlier])
            group_ids = group_ids[active_mask]
            values = values[active_mask]
            counts = counts[active_mask]
        return batch.assign(
            kept_count=kept_count.astype("int64"), mean=mean, stddev=stddev
        )

    return (
        # Repartition first: map-side aggregation doesn't reduce the shuffle size for collect_list.
        df.repartition(*BASELINE_KEYS)
        .groupBy(*BASELINE_KEYS)
        .agg(
            F.sum("count").alias("size"),
            collect_list("value").alias("values"),
            collect_list("count").alias("counts"),
        )
        .mapInPandas(lambda batches: map(clip_batch, batches), _BASELINE_SCHEMA)
    )


def _sigma_clip_iteratively(df: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip large groups using one distributed aggregation per iteration.

    The retained values always form an interval, so each iteration only updates the group's bounds
    and leaves the input rows unchanged.
    """
    count, value = col("count"), col("value")
    bounds = materialize(
        df.groupBy(*BASELINE_KEYS)
        .agg(F.sum(count).alias("size"), avg(value).alias("mean"))
        .withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    )
    # Centre on the previous iteration's mean to keep the variance numerically stable.
    offset = value - col("origin")
    mean_offset = F.sum(count * offset) / F.sum(count)
    variance = greatest(
        F.sum(count * offset**2) / F.sum(count) - mean_offset**2, lit(0.0)
    )
    stddev_expr = when(F.min(value) < F.max(value), sqrt(variance)).otherwise(0.0)
    mean, stddev, min_value, max_value = map(
        col, ("mean", "stddev", "least", "greatest")
    )
    threshold = num_stddevs * stddev + _CLIP_TOLERANCE * (stddev + F.abs(mean))
    checkpoint = RollingCheckpoint()
    while True:
        bounds = checkpoint.replace(
            df.join(
                bounds.select(
                    *BASELINE_KEYS, "size", "low", "high", mean.alias("origin")
                ),
                BASELINE_KEYS,
            )
            .where(value.between(col("low"), col("high")))
            .groupBy(*BASELINE_KEYS, "size", "origin")
            .agg(
                F.sum(count).alias("kept_count"),
                (col("origin") + mean_offset).alias("mean"),
                stddev_expr.alias("stddev"),
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
            )
            .withColumns(
                {
                    "low": greatest(min_value, mean - threshold),
                    "high": least(max_value, mean + threshold),
                }
            )
        )
        has_outliers = (min_value < max_value) & (
            (min_value < col("low")) | (col("high") < max_value)
        )
        if bounds.where(has_outliers).isEmpty():
            return bounds.select(*BASELINE_KEYS, "size", "kept_count", "mean", "stddev")
