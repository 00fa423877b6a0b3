"""Test that forecasting a larger fleet increases the partition count, not the partition size."""

from datetime import date

import pytest

from loadledger.models.forecast import meter_load_forecast
from loadledger.operators.skew import get_shuffle_partitions, estimate_task_count
from tests.support import generate_hourly_feed, get_explicit_partition_counts


def test_partition_count_scales_linearly_with_meter_count(spark):
    small_counts, large_counts = (
        get_explicit_partition_counts(
            meter_load_forecast(
                generate_hourly_feed(spark, num_meters), date(2021, 2, 1)
            )
        )
        for num_meters in (10**7, 10**8)
    )
    for keys in ("device_id, clock_hour", "device_id"):
        assert large_counts[keys] == pytest.approx(10 * small_counts[keys], abs=10)


def test_task_count_is_not_inflated_by_join_or_unknown_size(spark):
    num_cores = spark.sparkContext.defaultParallelism
    feed_df = generate_hourly_feed(spark, 1000)
    assert estimate_task_count(feed_df.join(feed_df, "device_id")) == num_cores
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "n int"
    )
    assert estimate_task_count(unknown_size_df) == max(
        num_cores, get_shuffle_partitions(spark)
    )
