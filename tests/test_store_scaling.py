"""Partition rewrites write each row once and sort the data in small input splits."""

import pytest

from loadledger.plans.loading import prepare_readings_for_storage
from loadledger.sources import splits
from loadledger.sources.files import StoragePath
from loadledger.sources.stored_table import IncompleteTableError
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    generate_hourly_feed,
    session_settings,
)

SCHEMA = "key int, part string"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
NEW_ROWS = [(key, part) for key in range(10, 50) for part in "ac"]


@pytest.fixture
def table(spark, store):
    stored_table = store.table("table", SCHEMA, partition_by=("part",))
    stored_table.overwrite(create_df(spark, [(1, "a"), (2, "b")], SCHEMA))
    return stored_table


def test_replace_partitions_moves_all_but_one_staged_file_per_partition(spark, table):
    with table.staged(
        create_df(spark, NEW_ROWS, SCHEMA).repartition(4, "key")
    ) as staged:
        staged_files = {file.parts[-2:] for file in list_data_files(staged)}
        table.replace_partitions_by(staged.path, ["a"])
    published_files = {file.parts[-2:] for file in list_data_files(table, "part=[ac]")}
    assert (
        len(staged_files),
        len(published_files),
        len(staged_files & published_files),
    ) == (8, 8, 6)
    assert_same_rows(table.read(), [*NEW_ROWS, (2, "b")])


def test_failure_between_file_moves_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch
):
    original_move_to = StoragePath.move_to

    def move_and_fail(source, target):
        original_move_to(source, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", move_and_fail)
        table.rewrite(create_df(spark, NEW_ROWS, SCHEMA).repartition(4, "key"))
    with pytest.raises(IncompleteTableError):
        table.read()
    assert_same_rows(table.read_for_update(), [*NEW_ROWS, (2, "b")])


def test_sorted_table_write_uses_small_input_splits(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(splits, "SORTED_SPLIT_BYTES", 2**20)
    feed_path = str(tmp_path / "feed")
    generate_hourly_feed(spark, 10, hours=24).repartition(6).write.parquet(feed_path)
    with session_settings(
        spark, {"spark.sql.files.openCostInBytes": "2m", MAX_PARTITION_BYTES_KEY: "64m"}
    ):
        spark.conf.set("spark.sql.files.minPartitionNum", 1)
        try:
            store.readings.overwrite(
                prepare_readings_for_storage(spark.read.parquet(feed_path))
            )
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "64m"
    assert len(list_data_files(store.readings)) == 6


def test_split_size_is_restored_after_last_overlapping_write(spark):
    original_split_size = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    first_context = splits.small_splits(spark)
    second_context = splits.small_splits(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(splits.SORTED_SPLIT_BYTES)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_split_size
