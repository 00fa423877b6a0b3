"""Post-shuffle task size in the standard reports stays bounded as the fleet grows."""

import pytest

from loadledger.operators.prepare import prepare_readings
from loadledger.plans.reporting import standard_outputs
from loadledger.sources import splits
from loadledger.sources.dataset import MeterTables
from tests.support import create_df, generate_hourly_feed, session_settings

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def create_meter_tables(spark, num_meters):
    tariffs = create_df(spark, [], "tariff_rates")
    devices = create_df(spark, [], "devices")
    return MeterTables(
        prepare_readings(generate_hourly_feed(spark, num_meters)), tariffs, devices
    )


def test_shuffle_partition_count_scales_linearly_with_meter_count(spark, monkeypatch):
    monkeypatch.setattr(splits, "SORTED_SPLIT_BYTES", 1024)
    base_meters = 4 * max(8, spark.sparkContext.defaultParallelism)
    partition_counts = []
    for num_meters in (base_meters, 3 * base_meters):
        with standard_outputs(create_meter_tables(spark, num_meters)) as outputs:
            assert outputs.days.count() == 2 * num_meters
            partition_counts.append(outputs.days.select("date").rdd.getNumPartitions())
    assert partition_counts[1] == pytest.approx(3 * partition_counts[0], abs=3)


@pytest.mark.parametrize(
    ("own", "used"), [("64MB", 8 * 2**20), ("16k", 16384), ("4096", 4096)]
)
def test_advisory_partition_size_is_capped_and_restored(spark, own, used):
    with session_settings(spark, {ADVISORY_PARTITION_SIZE_KEY: own}):
        with standard_outputs(create_meter_tables(spark, 3)):
            assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == str(used)
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == own


def test_overlapping_reports_keep_max_partition_count_and_restore_session_conf(spark):
    original_conf = spark.conf.getAll
    with standard_outputs(create_meter_tables(spark, 10**8)):
        num_partitions = spark.conf.get(INITIAL_PARTITION_NUM_KEY)
        assert int(num_partitions) > 1000
        with standard_outputs(create_meter_tables(spark, 3)):
            assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == num_partitions
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == num_partitions
    assert spark.conf.getAll == original_conf
