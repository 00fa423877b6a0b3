"""Test that per-task data volume in the standard reports does not grow with fleet size."""

from loadledger.operators.prepare import prepare_readings
from loadledger.plans.reporting import standard_outputs
from loadledger.sources import splits
from loadledger.sources.dataset import Dataset
from tests.support import generate_hourly_feed, session_settings


def create_tables_with_feed(spark, folders, feed):
    return (
        Dataset(spark, folders["odd"])
        .meter_tables()
        ._replace(readings=prepare_readings(feed))
    )


def test_cached_aggregates_avoid_meter_hour_grain(spark, folders):
    tables = create_tables_with_feed(spark, folders, generate_hourly_feed(spark, 200))
    num_rates = tables.tariff_rates.select("rate_pence_per_kwh").distinct().count()
    with standard_outputs(tables) as outputs:
        assert outputs.hours.count() == 48
        assert 200 <= outputs.rates.count() <= 200 * num_rates


def test_reports_read_small_input_splits(spark, folders, tmp_path, monkeypatch):
    monkeypatch.setattr(splits, "SORTED_SPLIT_BYTES", 2**20)
    feed_path = str(tmp_path / "feed")
    num_files = 3 * spark.sparkContext.defaultParallelism
    generate_hourly_feed(spark, num_files).repartition(num_files).write.parquet(
        feed_path
    )
    tables = create_tables_with_feed(spark, folders, spark.read.parquet(feed_path))
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "2m"}):
        with standard_outputs(tables) as outputs:
            assert (
                outputs.tables.readings.select("wattage").rdd.getNumPartitions()
                == num_files
            )
        assert tables.readings.select("wattage").rdd.getNumPartitions() < num_files
