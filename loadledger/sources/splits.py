"""Limit input split and shuffle partition sizes for tasks that sort or group all of their input.

These settings are session-wide. The context managers may overlap across threads; the last one to
exit restores the session's original values.
"""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators.skew import (
    TASK_BYTES,
    get_shuffle_partitions,
    estimate_task_count,
)

# Rows take ten times their on-disk size in a sort, so a default-sized split spills to disk.
SORTED_SPLIT_BYTES = 32 * 2**20
# Approximate shuffle output of the reports for one split of that size.
COALESCED_PARTITION_BYTES = 8 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LOCK = threading.Lock()
_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size at ``SORTED_SPLIT_BYTES``."""
    with _cap_size_setting(spark, _MAX_PARTITION_BYTES_KEY, SORTED_SPLIT_BYTES):
        yield


@contextmanager
def small_shuffles(rows: DataFrame) -> Iterator[None]:
    """Temporarily use at least one shuffle partition per ``SORTED_SPLIT_BYTES`` split of ``rows``.

    AQE coalesces partitions only up to ``COALESCED_PARTITION_BYTES``, so tasks process about the
    same amount of data before and after the shuffle, regardless of input size.
    """
    spark = rows.sparkSession
    num_splits = estimate_task_count(rows, TASK_BYTES / SORTED_SPLIT_BYTES)

    def get_initial_partition_count() -> int:
        return max(
            num_splits,
            int(
                spark.conf.get(_INITIAL_PARTITION_NUM_KEY, None)
                or get_shuffle_partitions(spark)
            ),
        )

    with (
        _override_setting(
            spark, _INITIAL_PARTITION_NUM_KEY, get_initial_partition_count
        ),
        _cap_size_setting(
            spark, _ADVISORY_PARTITION_SIZE_KEY, COALESCED_PARTITION_BYTES
        ),
    ):
        yield


@contextmanager
def _cap_size_setting(
    spark: SparkSession, name: str, most_bytes: int
) -> Iterator[None]:
    with _override_setting(
        spark, name, lambda: min(_parse_byte_size(spark.conf.get(name)), most_bytes)
    ):
        yield


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``64MB``, ``16m`` or ``4096``, to bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: Callable[[], int]
) -> Iterator[None]:
    key = spark, name
    with _LOCK:
        if not _override_counts[key]:
            _original_settings[key] = spark.conf.get(name, None)
        spark.conf.set(name, value())
        _override_counts[key] += 1
    try:
        yield
    finally:
        with _LOCK:
            _override_counts[key] -= 1
            if not _override_counts[key]:
                del _override_counts[key]
                if (original_value := _original_settings.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)
