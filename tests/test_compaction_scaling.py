"""Test that no single task sorts a large fraction of a month's data during append or compaction."""

from loadledger.operators import skew
from loadledger.plans.compaction import compact
from loadledger.plans.loading import prepare_readings_for_storage
from tests.support import list_data_files, generate_hourly_feed


def test_month_compaction_is_parallel_and_idempotent(spark, store):
    table = store.readings
    table.overwrite(
        prepare_readings_for_storage(
            generate_hourly_feed(spark, 4000, hours=24).repartition(12)
        )
    )
    month_bytes = table.file_counts().first()["bytes"]
    compact(table, file_bytes=month_bytes)
    files = list_data_files(table)
    file_sizes = [file.stat().st_size for file in files]
    assert 1 < len(files) <= 1 + 4 * sum(file_sizes) / month_bytes
    assert max(file_sizes) < 0.4 * month_bytes and table.read().count() == 96_000
    compact(table, file_bytes=month_bytes)
    assert list_data_files(table) == files


def test_parallelism_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_BYTES", 800)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    assert (
        skew.ensure_min_parallelism(spark.range(100 * num_tasks)).rdd.getNumPartitions()
        == num_tasks
    )
