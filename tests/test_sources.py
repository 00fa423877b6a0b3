"""Tests for CSV feeds, gateway files, JSON payloads and stored tables. All malformed input is synthetic."""

from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from loadledger import workspace
from loadledger.operators.prepare import fill_current, merge_feeds
from loadledger.operators.validation import ValidationError, enforce_required
from loadledger.plans.compaction import compact
from loadledger.schemas import FEED_COLUMNS, FEED_TYPES
from loadledger.sources.csv_feed import read_readings_csv, write_readings_csv
from loadledger.sources.deliveries import (
    filter_valid_lines,
    parse_deliveries,
    read_delivered_files,
)
from loadledger.sources.files import StoragePath
from loadledger.sources.lookups import load_devices
from loadledger.sources.payloads import parse_messages
from loadledger.sources.stored_table import IncompleteTableError, StoredTable
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    create_df,
    make_reading,
    session_settings,
    collect_tuples,
)

HEADER = ",".join(FEED_COLUMNS)
NOON = parse_timestamp("2021-04-01 12:00")


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "usual.csv").write_text(
        f"{HEADER}\n2021-04-01 12:00:00,A,230,1,231,1\n"
    )
    (tmp_path / "odd name [1].csv").write_bytes(
        b'\xef\xbb\xbf"wattage","note, long",current,voltage,device_id,timestamp\r\n'
        b'232,"x, y",2,229," B",2021-04-01 12:00:00\r\n'
    )
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header only.csv").write_text(HEADER)
    assert_same_rows(
        read_readings_csv(spark, str(tmp_path)).drop("source_file"),
        [
            (NOON, "A", 230.0, 1.0, 231.0, 1, None),
            (NOON, " B", 229.0, 2.0, 232.0, 0, None),
        ],
    )


def test_malformed_csv_records_preserve_raw_text(spark, tmp_path):
    records = [
        "2021-04-01 12:00:00,A,ovf,1,231,0",
        "2021-04-01 12:00:00,A,230,1,231,0,7",
        "cut",
    ]
    (tmp_path / "feed.csv").write_text("\n".join([HEADER, *records]))
    feed = read_readings_csv(spark, str(tmp_path / "feed.csv"))
    assert_same_rows(
        feed.select("wattage", "bad_record"),
        list(zip([231.0, None, None], records, strict=True)),
    )
    assert feed.filter(col("wattage").isNull()).count() == 2


def test_csv_type_parsing_is_strict(spark, tmp_path):
    timestamps = [
        "2021",
        "2021-04-01 1",
        "2021-04-01 12:00:00+09:00",
        "2021-02-30 12:00:00",
    ]
    records = [f"{timestamp},A,230,1,5,0" for timestamp in timestamps]
    records += [
        f"2021-04-01 12:00:00,A,230,1,{suffix}" for suffix in ("5f,0", " 5,0", "5,0.0")
    ]
    (tmp_path / "feed.csv").write_text("\n".join([HEADER, *records]))
    (tmp_path / "headless.csv").write_text("2021-04-01 12:00:00,A,230,1,5,0")
    feed = read_readings_csv(spark, str(tmp_path))
    assert (
        feed.filter("bad_record is not null").count()
        == feed.count()
        == len(records) + 1
    )


def test_unclosed_quote_does_not_corrupt_other_records(spark, tmp_path):
    valid = "2021-04-01 12:00:00,A,230,1,5,0"
    truncated = '2021-04-01 12:00:00,"A'
    multiline = '2021-04-01 12:00:00,"one\n\n""two""",230,1,5,0'
    lines = [
        HEADER,
        truncated,
        valid,
        truncated,
        multiline,
        truncated,
        *[valid] * 150,
        multiline,
        truncated,
        valid,
    ]
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    assert_same_rows(
        read_readings_csv(spark, str(tmp_path))
        .groupBy("device_id", "bad_record")
        .count(),
        [("A", None, 152), ('one\n\n"two"', None, 2), (None, truncated, 4)],
    )


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    lines = [f"2021-04-01 12:00:00,{i},230,1,231,0" for i in range(2000)]
    (tmp_path / "feed.csv").write_text("\n".join([HEADER, *lines]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        feed = read_readings_csv(spark, str(tmp_path))
        rows = collect_tuples(feed.select("device_id", spark_partition_id()))
    assert sorted(int(device_id) for device_id, _ in rows) == list(range(2000))
    assert len({partition_id for _, partition_id in rows}) > 5


def test_csv_round_trip_preserves_values(spark, tmp_path):
    ids = ["a,b", '"', "two\r\nlines", " padded ", "", None, "電\\", "#1"]
    rows = [
        (
            parse_timestamp("2021-03-28 01:30:00.25"),
            device_id,
            nan,
            -inf,
            0.1 + 0.2,
            None,
        )
        for device_id in ids
    ]
    write_readings_csv(
        create_df(spark, [*rows, (None,) * 6], "readings"), str(tmp_path / "feed")
    )
    feed = read_readings_csv(spark, str(tmp_path / "feed"))
    assert_same_rows(feed.select(*FEED_COLUMNS), [*rows, (None,) * 6])


def test_reads_gateway_files_from_directory(spark, tmp_path):
    (tmp_path / "gw1.csv").write_bytes(
        f"{HEADER}\r\n2021-04-01 12:00:00,A,230,1,231,0".encode()
    )
    lines = filter_valid_lines(
        parse_deliveries(read_delivered_files(spark, str(tmp_path)))
    )
    assert collect_tuples(lines.drop("file_id")) == [
        ("gw1.csv", NOON, "A", 230.0, 1.0, 231.0, 0)
    ]


def test_single_malformed_line_flags_large_gateway_file(spark):
    content = "\n".join([HEADER, *["2021-04-01 12:00:00,A,230,1,231,0"] * 50_000])
    files = create_df(
        spark, [(1, "a", NOON, content), (2, "b", NOON, content + ",")], "feed_files"
    )
    assert_same_rows(
        parse_deliveries(files).groupBy("file_id", "faultless_file", "reason").count(),
        [
            (1, True, None, 50_000),
            (2, False, None, 49_999),
            (2, False, "field_count", 1),
        ],
    )


def test_payloads_must_be_exactly_one_strict_json_object(spark):
    cases = {
        '{"wattage":1e2}': ("ok", 100.0),
        '{"wattage":1,"wattage":2}': ("ok", 2.0),
        '{"wattage":5,"end_mark":"x","trace":"' + "x" * 100_000 + '"}': ("ok", 5.0),
        '{"wattage":"NaN"}': ("no_wattage", None),
        '{"wattage":true}': ("no_wattage", None),
        "{}": ("no_wattage", None),
        '{"wattage":NaN}': ("bad_payload", None),
        '{"wattage":01}': ("bad_payload", None),
        '{"wattage":1,}': ("bad_payload", None),
        '{"wattage":1}]': ("bad_payload", None),
        '{"wattage":1}{"wattage":2}': ("bad_payload", None),
        '{"wattage":1},{"end_mark":0}]': ("bad_payload", None),
        '{"wattage":1,"voltage":"\\q"}': ("bad_payload", None),
        '{"wattage":1,"voltage":"cut': ("bad_payload", None),
        '{"wattage":1,"voltage":[1,]}': ("bad_payload", None),
        '{"wattage":1,"note":"raw\ttab"}': ("bad_payload", None),
    }
    messages = create_df(
        spark, [(1, NOON, "A", NOON, payload) for payload in cases], "meter_messages"
    )
    parsed = collect_tuples(
        parse_messages(messages).select("payload", "status", "wattage")
    )
    assert {payload: (status, wattage) for payload, status, wattage in parsed} == cases


def test_missing_columns_are_filled_with_defaults(spark):
    feed = create_df(spark, [make_reading("A", NOON, 460, is_anomaly=1)], "readings")
    partial_feed = feed.select("wattage", "voltage", "device_id", "timestamp")
    with pytest.raises(ValidationError, match="absent: current, is_anomaly"):
        enforce_required(partial_feed, FEED_TYPES)
    merged = enforce_required(merge_feeds(feed, fill_current(partial_feed)), FEED_TYPES)
    assert_same_rows(
        merged,
        [make_reading("A", NOON, 460, is_anomaly=1), make_reading("A", NOON, 460)],
    )


def test_load_devices_resolves_dataframe_columns_by_name(spark):
    schema = "occupants bigint, note string, property_type string, location string, device_id int"
    devices = load_devices(
        spark, create_df(spark, [(2, "x", "Flat", "1 Quay", 7)], schema)
    )
    assert collect_tuples(devices) == [("7", "1 Quay", "Flat", 2)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


SCHEMA = "key int, value string, part string"


@pytest.fixture
def table(spark, store):
    stored_table = store.table("table", SCHEMA, partition_by=("part",))
    stored_table.overwrite(
        create_df(spark, [(1, "old", "a"), (2, "old", "b"), (3, "old", "c")], SCHEMA)
    )
    return stored_table


def test_rewrite_clears_partitions_without_new_rows_and_removes_staged_files(table):
    updated_df = table.read(["a"]).withColumn("value", lit("new"))
    table.rewrite(updated_df, ["a", "b"])
    assert_same_rows(table.read(), [(1, "new", "a"), (3, "old", "c")])
    assert not list(Path(f"{table.path}.staged").rglob("*.parquet"))


def test_upsert_cleans_up_shared_folder(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(
        workspace, "shared_folder", lambda session: str(tmp_path / "shared")
    )
    table.upsert(create_df(spark, [(1, "new", "a")], SCHEMA), ["key"])
    assert_same_rows(table.read(["a", "never written"]), [(1, "new", "a")])
    assert not list((tmp_path / "shared" / "loadledger").iterdir())


def test_compaction_merges_files_preserves_rows_and_skips_other_partitions(
    spark, table
):
    table.append(create_df(spark, [(key, "more", "a") for key in range(8)], SCHEMA))
    rows = collect_tuples(table.read())
    other_partition_files = set(Path(table.path).glob("part=[bc]/*.parquet"))
    compact(table)
    assert_same_rows(table.read(), rows)
    files = set(Path(table.path).rglob("*.parquet"))
    assert len(files) == 3 and other_partition_files < files
    compact(table)
    assert set(Path(table.path).rglob("*.parquet")) == files


def stop(*_):
    raise InterruptedError


def test_next_writer_recovers_interrupted_rewrite(spark, table, monkeypatch):
    def delete_old_files_and_fail(self, change):
        for file in Path(self.path, "part=a").glob("*.parquet"):
            file.unlink()
        stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_apply", delete_old_files_and_fail)
        table.upsert(create_df(spark, [(4, "new", "a")], SCHEMA), ["key"])
    with pytest.raises(IncompleteTableError):
        table.read()

    table.upsert(create_df(spark, [(2, "new", "b")], SCHEMA), ["key"])
    expected = [(1, "old", "a"), (4, "new", "a"), (2, "new", "b"), (3, "old", "c")]
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize("change", ["overwrite", "append"])
def test_read_after_interrupted_write_returns_all_rows_or_raises(
    spark, table, monkeypatch, change
):
    old_rows = collect_tuples(table.read())
    new_rows = [(4, "new", "a"), (5, "new", "d")]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_commit", stop)
        getattr(table, change)(create_df(spark, new_rows, SCHEMA))
    assert_same_rows(table.read(), old_rows)

    original_move_to = StoragePath.move_to
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            StoragePath, "move_to", lambda *paths: stop(original_move_to(*paths))
        )
        getattr(table, change)(create_df(spark, new_rows, SCHEMA))
    with pytest.raises(IncompleteTableError):
        table.read()
    assert_same_rows(
        table.read_for_update(), new_rows + old_rows * (change == "append")
    )
