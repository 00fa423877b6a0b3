"""Mitigate data skew in scans, joins and sorts when one file or key holds many of the rows.

Adaptive query execution (AQE) detects skew by shuffle partition size in bytes. Duplicate rows
compress to almost nothing, so AQE misses them; this module detects hot keys from sampled row counts
instead. The sample affects only how work is distributed, never the result.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    explode,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    xxhash64,
)

# A key is hot if it exceeds the per-task row limit and holds at least this fraction of all rows.
# This caps the number of hot keys at 1 / HOT_KEY_FRACTION, so all of them can be salted.
HOT_ROWS = 200_000
HOT_KEY_FRACTION = 1e-5
# Expected number of sampled rows for a key at the hot threshold.
SAMPLED_ROWS = 200
# Sorts split a hot key into blocks of this many rows.
TIES_PER_BLOCK = 65_536
# Typical size of a Parquet row group, the smallest split that a scan can assign to a task.
ROW_GROUP_BYTES = 128 * 2**20
# Target on-disk input size per sort or aggregation task: roughly 500,000 readings.
TASK_BYTES = 5 * 2**20
# The size that Spark reports for a source with no statistics.
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, which is independent of active executors."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _hot_keys(rows: DataFrame, keys: Sequence[str], hot_rows: int) -> dict[int, int]:
    """Map the hash of each hot value of ``keys`` to the number of tasks to distribute it across."""
    sample_fraction = min(1.0, SAMPLED_ROWS / hot_rows)
    top_keys = (
        rows.sample(sample_fraction, seed=0)
        .select(xxhash64(*keys).alias("key"))
        .rollup("key")
        .count()
        .filter(col("count") >= hot_rows * sample_fraction)
        .orderBy(desc("count"))
        .take(round(1 / HOT_KEY_FRACTION) + 1)
    )
    counts = dict(top_keys)
    total = counts.pop(None, 0)
    return {
        key: math.ceil(2 * count / (hot_rows * sample_fraction))
        for key, count in counts.items()
        if count >= HOT_KEY_FRACTION * total
    }


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_task_count(rows: DataFrame, weight: float = 1) -> int:
    """Estimate the tasks needed to use all cores and cap input per task at ``TASK_BYTES / weight``.

    By default, Spark sizes tasks by compressed bytes, but each sort or aggregation in a task needs
    many times that much memory. This uses source sizes because post-join estimates are unreliable.
    """
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    task_counts = (
        (
            size * weight / TASK_BYTES
            if size < _UNKNOWN_SIZE_BYTES
            else get_shuffle_partitions(spark)
        )
        for size in sizes
    )
    return max(spark.sparkContext.defaultParallelism, math.ceil(sum(task_counts)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a stream, or an input too small to use all cores, before expensive parsing.

    Highly compressed text may fit in one row group, which a single task would have to parse.
    Streams outlive their initial executors, so they use the configured shuffle partition count.
    """
    if rows.isStreaming:
        return rows.repartition(get_shuffle_partitions(rows.sparkSession))
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = _estimate_size_bytes(rows) < num_cores * ROW_GROUP_BYTES
    return rows.repartition(estimate_task_count(rows)) if is_small else rows


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot_rows: int | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with unique keys, handling skew (inner, left, semi or anti).

    Spark broadcasts a small lookup. Otherwise, each hot key's rows are salted by input partition
    id, which unlike a random salt is stable across retries, and its lookup row is replicated for
    each salt. The number of salts scales with the key's row count.

    Lower ``hot_rows`` for wide rows. ``census`` is an optional DataFrame that has the same keys and
    key frequencies as ``rows`` but is cheaper to sample.
    """
    sample_source = rows if census is None else census
    salt_counts = (
        {}
        if fits_broadcast(lookup)
        else _hot_keys(sample_source, keys, hot_rows or HOT_ROWS)
    )
    if not salt_counts:
        return rows.join(lookup, list(keys), how)
    salt_map = from_json(lit(json.dumps(salt_counts)), "map<string, int>")
    salt_counts_df = rows.sparkSession.range(1, numPartitions=1).select(
        explode(salt_map).alias("_hot", "_salts")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        is_hot_key = xxhash64(*keys) == col("_hot").cast("bigint")
        return (
            df.join(broadcast(salt_counts_df), is_hot_key, "left")
            .fillna({"_salts": 1})
            .drop("_hot")
        )

    # Cast the join keys, since equal values have the same hash only if their types match.
    cast_lookup = lookup.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated = with_salt_count(cast_lookup).withColumn(
        "_salts", explode(sequence(lit(1), "_salts"))
    )
    salted = with_salt_count(rows).withColumn(
        "_salts", spark_partition_id() % col("_salts") + 1
    )
    return salted.join(replicated, [*keys, "_salts"], how).drop("_salts")


def balanced_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys``, nulls last, splitting hot keys across tasks to avoid skew."""
    sort_order = [asc_nulls_last(key) for key in keys]
    if not _hot_keys(rows, keys, HOT_ROWS):
        return rows.orderBy(*sort_order)
    # Sorting within partitions first keeps block ids deterministic across task retries.
    block_id = floor(monotonically_increasing_id() / TIES_PER_BLOCK)
    # An explicit partition count stops AQE from coalescing the highly compressed blocks.
    return (
        rows.sortWithinPartitions(*rows.columns)
        .withColumn("_block", block_id)
        .repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *sort_order, "_block"
        )
        .sortWithinPartitions(*sort_order)
        .drop("_block")
    )
