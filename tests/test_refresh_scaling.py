"""Test that a full refresh builds reports from stored readings using small input splits."""

from loadledger.plans import refresh
from loadledger.plans.reporting import CONTROL_COLUMNS
from loadledger.sources.csv_feed import write_readings_csv
from loadledger.sources.dataset import Dataset
from loadledger.sources.splits import SORTED_SPLIT_BYTES
from tests.support import generate_hourly_feed

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_all_outputs_are_published_with_small_input_splits(
    spark, folders, tmp_path, monkeypatch
):
    original_split_size = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    split_sizes = {}

    def record_split_size(store, outputs):
        split_sizes.update(
            dict.fromkeys(outputs, spark.conf.get(MAX_PARTITION_BYTES_KEY))
        )

    monkeypatch.setattr(refresh, "publish", record_split_size)
    _, tariffs, devices = Dataset(spark, folders["odd"]).meter_tables()
    write_readings_csv(generate_hourly_feed(spark, 3), str(tmp_path / "feed"))
    refresh.full_refresh(
        spark, str(tmp_path / "feed"), str(tmp_path / "out"), tariffs, devices
    )
    assert split_sizes == dict.fromkeys(CONTROL_COLUMNS, str(SORTED_SPLIT_BYTES))
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_split_size
