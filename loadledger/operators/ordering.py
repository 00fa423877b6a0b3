"""Running totals, running maxima and row numbers that avoid sorting a whole group in one task.

A window partitioned by a key sends all rows of that key to one task. These prefix scans split each
key's rows into *segments* (e.g. days), apply the window within each segment, and combine the result
with the aggregate of earlier segments. Only that step sees a whole key, at one row per segment.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from loadledger.functions.columns import ColumnOrName
from loadledger.workspace import materialize

# monotonically_increasing_id() stores the position within the partition in its low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _aggregate_prior_segments(
    df: DataFrame,
    keys: Sequence[str],
    segment: str,
    value: ColumnOrName,
    agg_func: Callable[[ColumnOrName], Column],
) -> DataFrame:
    """For each key and segment, aggregate ``value`` over the key's earlier segments."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(segment)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*keys, segment)
        .agg(agg_func(value).alias("_own"))
        .select(*keys, segment, agg_func("_own").over(window).alias("_carried"))
    )


def with_running_total(
    df: DataFrame,
    name: str,
    value: ColumnOrName,
    *,
    keys: Sequence[str],
    segment: str,
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value`` per key, including the current row.

    ``segment`` must be non-decreasing along ``order``, and the segment and key columns must not
    be null. ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    running_window = (
        Window.partitionBy(*keys, segment)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn(name, F.sum(value).over(running_window))
        .join(
            _aggregate_prior_segments(df, keys, segment, value, F.sum),
            [*keys, segment],
            "left",
        )
        .withColumn(name, col(name) + coalesce("_carried", lit(0)))
        .drop("_carried")
    )


def with_preceding_max(
    df: DataFrame,
    name: str,
    value: ColumnOrName,
    *,
    keys: Sequence[str],
    segment: str,
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over the key's preceding rows, or null.

    Pass a struct whose first field is the timestamp as ``value`` to get the latest prior record.
    Keys and segments have the same requirements as in :func:`with_running_total`.
    """
    prior_window = (
        Window.partitionBy(*keys, segment)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn(name, F.max(value).over(prior_window))
        .join(
            _aggregate_prior_segments(df, keys, segment, value, F.max),
            [*keys, segment],
            "left",
        )
        .withColumn(name, greatest(name, "_carried"))
        .drop("_carried")
    )


def with_row_number(df: DataFrame, name: str) -> DataFrame:
    """Prepend column ``name`` with consecutive 1-based row numbers for an already sorted ``df``.

    Range partitioning samples its boundaries, so the sorted data is materialized before the
    partitions are counted; otherwise the counts and the rows could come from different sorts.
    """
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed = materialize(
        df.withColumns({"_range": spark_partition_id(), "_position": position})
    )
    # Safe to broadcast: one row per sort partition, regardless of data size.
    offsets = broadcast(_aggregate_prior_segments(indexed, [], "_range", lit(1), F.sum))
    row_number = coalesce("_carried", lit(0)) + col("_position") + 1
    return indexed.join(offsets, "_range").select(row_number.alias(name), *df.columns)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``. Null versions count as oldest.

    Implemented as an aggregation, so each task shuffles at most one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*version_cols, *other_cols)).alias("_latest"))
        .select(*keys, "_latest.*")
        .select(*df.columns)
    )
