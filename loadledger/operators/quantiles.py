"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from loadledger.functions.columns import ColumnOrName
from loadledger.functions.exact import MILLION, millionths
from loadledger.operators.skew import lookup_join
from loadledger.workspace import materialize

# Skew threshold: a bin with values from this many scan tasks is spread over several join tasks.
HOT_ARRAYS = 1000


def value_bin(value: ColumnOrName, width: float = 0.05) -> Column:
    """Return a log-scale bin index that is non-decreasing in ``value``.

    ``width`` is the absolute bin width near zero and the relative width for larger magnitudes,
    so all finite doubles map to a bounded number of bins.
    """
    return floor(signum(value) * log1p(F.abs(value)) / width)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    bin_width: float = 0.05,
    among: DataFrame | None = None,
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles per group, using linear interpolation.

    Spark's ``percentile`` collects all distinct values of a group in one buffer. This uses a
    histogram to find the bins containing the target ranks and sorts only their distinct values.
    The input is scanned once, into one array per bin and task. Keys must not be null, and values
    must be finite. If given, ``among`` restricts the result to the groups it contains.
    """
    binned = materialize(
        df.withColumns(
            {"_bin": value_bin(value, bin_width), "_task": spark_partition_id()}
        )
        .groupBy(*keys, "_bin", "_task")
        .agg(count("*").alias("_size"), collect_list(value).alias("_values"))
    )
    ranks = {
        name: quantile * (col("value_count") - 1)
        for name, quantile in quantiles.items()
    }

    group_window = Window.partitionBy(*keys)
    bin_sizes = binned.groupBy(*keys, "_bin").agg(F.sum("_size").alias("_bin_size"))
    if among is not None:
        bin_sizes = bin_sizes.join(
            among.select(*keys).distinct(), list(keys), "left_semi"
        )
    histogram = bin_sizes.withColumns(
        {
            "_before": F.sum("_bin_size").over(group_window.orderBy("_bin"))
            - col("_bin_size"),
            "value_count": F.sum("_bin_size").over(group_window),
        }
    )
    first_rank = col("_before")
    last_rank = col("_before") + col("_bin_size") - 1
    contains_rank = [
        (ceil(rank) >= first_rank) & (floor(rank) <= last_rank)
        for rank in ranks.values()
    ]
    target_bins = materialize(
        histogram.filter(reduce(or_, contains_rank)).drop("_bin_size")
    )

    bin_window = Window.partitionBy(*keys, "_before").orderBy(value)
    ranked = (
        lookup_join(binned, target_bins, [*keys, "_bin"], hot_rows=HOT_ARRAYS)
        .withColumn(value, explode("_values"))
        .groupBy(*keys, "value_count", "_before", value)
        .agg(count("*").alias("_copies"))
        .withColumn("_last_rank", first_rank + F.sum("_copies").over(bin_window) - 1)
    )
    return ranked.groupBy(*keys, "value_count").agg(
        *(_interpolate_at_rank(value, rank).alias(name) for name, rank in ranks.items())
    )


def _interpolate_at_rank(value: str, rank: Column) -> Column:
    """Linearly interpolate the value at a fractional ``rank`` from the adjacent distinct values."""
    lower = F.min(when(col("_last_rank") >= floor(rank), col(value)))
    upper = F.min(when(col("_last_rank") >= ceil(rank), col(value)))
    lower_scaled = millionths(lower)
    upper_scaled = millionths(upper)
    # Round the fractional part of the rank to remove floating-point noise.
    interpolated = (
        lower_scaled + (upper_scaled - lower_scaled) * F.round(rank % 1, 9)
    ) / MILLION
    return when(lower == upper, lower).otherwise(interpolated)
