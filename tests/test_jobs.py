"""Test batch jobs for idempotency, incremental loads, validation failures and partition isolation."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error

from loadledger import cli
from loadledger.operators.billing import cost_by_device
from loadledger.operators.consumption import compute_cumulative_energy
from loadledger.operators.corrections import apply_corrections, get_latest_corrections
from loadledger.operators.profiling import count_table_rows
from loadledger.operators.validation import ValidationError
from loadledger.plans import (
    billing,
    corrections,
    live,
    loading,
    register,
    resends,
    retention,
)
from loadledger.plans.export import export_readings_csv
from loadledger.plans.refresh import OUTPUTS, full_refresh, build_manifest
from loadledger.plans.reporting import CONTROL_COLUMNS
from loadledger.queries.definitions import get_sql_definition
from loadledger.queries.store import compact_reading_store
from loadledger.schemas import FEED_COLUMNS
from loadledger.sources.csv_feed import write_readings_csv
from loadledger.sources.dataset import Dataset
from loadledger.sources.lookups import load_tariffs
from loadledger.sources.store import MONTH_COLUMN
from loadledger.sources.stored_table import StoredTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    list_data_files,
    create_df,
    make_reading,
    create_readings_df,
    session_settings,
    collect_tuples,
)


@pytest.fixture
def data(spark, folders):
    return Dataset(spark, folders["odd"])


def assert_matches_sql_definition(result, name, dataset):
    assert_matches_sql(result, get_sql_definition(name), dataset.folder)


def make_out_of_order_batches(df, key_column):
    """Split rows by key parity into two out-of-order batches, then replay the first batch."""
    return [df.filter(col(key_column) % 2 == remainder) for remainder in (1, 0, 1)]


def test_full_refresh_writes_all_outputs_and_is_idempotent(
    spark, data, store, tmp_path
):
    feed_path = str(tmp_path / "feed")
    write_readings_csv(data.table("readings"), feed_path)
    assert_same_rows(build_manifest(store), [(name, False, 0) for name in OUTPUTS])

    lookups = data.table("tariff_rates"), data.table("devices")
    first_run, second_run = (
        collect_tuples(full_refresh(spark, feed_path, store.root, *lookups))
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    counts = {name: count for name, present, count in second_run if present}
    assert set(counts) == set(OUTPUTS)
    assert (
        counts["readings"] + counts["rejected_readings"]
        == data.table("readings").count()
    )
    assert spark.read.parquet(f"{store.root}/spot_check").count() == 3
    for name in CONTROL_COLUMNS:
        assert_matches_sql_definition(
            spark.read.parquet(f"{store.root}/{name}"), name, data
        )


def test_validation_failure_preserves_existing_tables(data, store):
    feed, tariffs, devices = (
        data.table(name) for name in ("readings", "tariff_rates", "devices")
    )
    loading.rebuild_tables(store, feed, tariffs, devices)
    files_before = set(Path(store.root).rglob("*.parquet"))
    nan_tariffs = tariffs.withColumn("rate_pence_per_kwh", lit(float("nan")))
    for args, error_pattern in [
        ((feed, tariffs, devices, True), "wattage"),
        ((feed, nan_tariffs, devices), "rate_pence_per_kwh"),
        (
            (feed, tariffs, devices.union(devices.filter("device_id = 'SM-1'"))),
            "'SM-1'",
        ),
    ]:
        with pytest.raises(ValidationError, match=error_pattern):
            loading.rebuild_tables(store, *args)
    assert set(Path(store.root).rglob("*.parquet")) == files_before


def test_rebuild_preserves_data_on_read_failure_and_accepts_stored_lookups(data, store):
    feed = data.table("readings")
    loading.rebuild_tables(
        store, feed, data.table("tariff_rates"), data.table("devices")
    )
    files_before, (_, tariffs, devices) = (
        list_data_files(store.readings),
        store.meter_tables(),
    )
    unreadable_feed = feed.withColumn(
        "wattage", raise_error(col("device_id")).cast("double")
    )
    with pytest.raises(SparkRuntimeException):
        loading.rebuild_tables(store, unreadable_feed, tariffs, devices)
    assert files_before == list_data_files(store.readings)

    loading.rebuild_tables(store, feed, tariffs, devices)
    assert_same_rows(store.devices.read(), data.table("devices"))


def test_gateway_file_ingestion_is_idempotent(data, store):
    tables = [data.table(name) for name in ("feed_files", "tariff_rates", "devices")]
    loading.ingest_deliveries(store, *tables)
    rejected_files = loading.ingest_deliveries(store, *tables)
    assert_matches_sql_definition(
        count_table_rows(store.meter_tables()._asdict()), "load_meter_store", data
    )
    bad_line_counts = (
        loading.quarantine_lines(store, tables[0]).groupBy("file_id").count()
    )
    assert_same_rows(rejected_files.select("file_id", "bad_lines"), bad_line_counts)


def test_append_preserves_existing_files_and_quarantines_invalid_rows(data, store):
    store.readings.overwrite(
        loading.prepare_readings_for_storage(data.table("readings"))
    )
    files_before = list_data_files(store.readings)
    count_before = store.readings.read().count()
    late_readings = data.table("late_readings")
    loading.append_readings(
        store, late_readings.select(*reversed(late_readings.columns))
    )
    assert files_before < list_data_files(store.readings)
    rejected_count = store.rejected_readings.read().count()
    assert (
        0
        < rejected_count
        == count_before + late_readings.count() - store.readings.read().count()
    )


def test_corrections_merge_in_any_order_and_skip_unaffected_partitions(
    spark, data, store
):
    store.readings.overwrite(
        loading.prepare_readings_for_storage(data.table("readings"))
    )
    unaffected_files = list_data_files(store.readings, f"{MONTH_COLUMN}=2020-03")
    for batch in make_out_of_order_batches(data.table("late_readings"), "delivery_id"):
        corrections.merge_late_readings(store, batch)
    merged = store.readings.read().select(*FEED_COLUMNS, "delivery_id")
    assert_matches_sql_definition(merged, "upsert_late_readings", data)
    assert unaffected_files and unaffected_files == list_data_files(
        store.readings, f"{MONTH_COLUMN}=2020-03"
    )
    assert spark.read.parquet(f"{store.root}/rejected_late_readings").count() == 20


def test_daily_energy_refreshes_incrementally(data, store):
    readings = data.readings()
    late_readings = data.table("late_readings")
    table = corrections.get_daily_energy_table(store)
    corrections.build_daily_energy(store, readings)
    january_files = list_data_files(table, "*_2021-01")

    recent_corrections = late_readings.filter("timestamp >= '2021-02-01'")
    corrections.refresh_daily_energy(store, readings, recent_corrections)
    assert january_files and january_files == list_data_files(table, "*_2021-01")
    readings = apply_corrections(readings, get_latest_corrections(recent_corrections))
    expected = compute_cumulative_energy(readings)
    assert_same_rows(table.read().select(*expected.columns), expected)

    for _ in range(2):
        corrections.refresh_daily_energy(
            store, readings, late_readings.filter("timestamp < '2021-02-01'")
        )
        assert_matches_sql_definition(
            table.read().drop(corrections.PARTITION_COLUMN),
            "refresh_daily_energy",
            data,
        )


def test_correction_rewrites_only_its_meter_bucket_from_its_month_onward(spark, store):
    timestamps = ["2021-01-05 00:00", "2021-02-05 00:00", "2021-03-05 00:00"]
    readings = create_readings_df(
        spark, [make_reading(f"M{n}", ts, 1000) for n in range(40) for ts in timestamps]
    )
    table = corrections.get_daily_energy_table(store)
    corrections.build_daily_energy(store, readings)
    files_before = list_data_files(table)
    late_rows = [
        (1, parse_timestamp("2021-04-01"), *make_reading("M7", timestamps[1], 3000))
    ]
    corrections.refresh_daily_energy(
        store, readings, create_df(spark, late_rows, "late_readings")
    )
    assert len(files_before) == 24 and len(files_before - list_data_files(table)) == 2
    totals = table.read().filter("device_id = 'M7'").orderBy("date").select("cum_kwh")
    assert (
        collect_tuples(totals) == [(1.0,), (4.0,), (5.0,)]
        and table.read().count() == 120
    )


def test_sync_store_loads_all_feeds_and_preserves_ids_on_rerun(data, store):
    live.sync_store(store, data)
    stored_rows = collect_tuples(store.readings.read())
    assert len({row[0] for row in stored_rows} - {None}) == len(stored_rows)
    live.sync_store(store, data)
    assert_same_rows(store.readings.read(), stored_rows)
    costs = cost_by_device(*store.meter_tables()).join(
        live.count_rows_by_origin(store), "device_id"
    )
    assert_matches_sql_definition(costs, "live_store_reports", data)


def test_incremental_retention_recovers_without_data_loss_or_duplicates(
    data, store, monkeypatch
):
    store.readings.overwrite(
        loading.prepare_readings_for_storage(data.table("readings"))
    )
    removed_meters = retention.get_removed_meters(data.table("device_updates"))
    march_files = list_data_files(store.readings, f"{MONTH_COLUMN}=2021-03")
    retention.apply_retention(store, date(2021, 1, 1), removed_meters.limit(0))
    assert march_files and march_files == list_data_files(
        store.readings, f"{MONTH_COLUMN}=2021-03"
    )
    original_apply = StoredTable._apply

    def fail_after_archiving(table, change):
        original_apply(table, change)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_apply", fail_after_archiving)
        retention.apply_retention(store, date(2021, 1, 15), removed_meters)
    retention.apply_retention(store, date(2021, 1, 15), removed_meters)
    assert not removed_meters.isEmpty()
    assert_matches_sql_definition(
        retention.compute_retained_energy(store), "apply_retention", data
    )


def test_compaction_of_daily_appends_preserves_all_rows(spark, folders):
    monthly_stats = compact_reading_store(spark, folders["sample"])
    assert (
        monthly_stats.filter("files_after = 1 and files_before > 1").count()
        == monthly_stats.count()
    )
    expected_sql = f"""
        SELECT strftime("timestamp", '%Y-%m') AS reading_month, count(*) AS row_count,
               count(DISTINCT device_id) AS meters, fsum(wattage) / 1000 AS total_kwh
        FROM ({get_sql_definition("read_readings_csv")}) GROUP BY 1
    """
    assert_matches_sql(
        monthly_stats.select(monthly_stats.columns[:4]), expected_sql, folders["sample"]
    )


def test_resent_files_load_in_any_order_and_recover_from_interruption(
    data, store, monkeypatch
):
    odd_files, even_files, _ = make_out_of_order_batches(
        data.table("feed_files"), "file_id"
    )
    original_append = StoredTable.append

    def fail_before_recording_files(table, df):
        if table == store.loaded_files:
            raise InterruptedError
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", fail_before_recording_files)
        resends.load_latest_deliveries(store, odd_files)
    for batch in (even_files, odd_files):
        resends.load_latest_deliveries(store, batch)
    assert_matches_sql_definition(
        resends.summarize_stored_files(store), "replace_resent_files", data
    )

    files_before = list_data_files(store.readings)
    resends.load_latest_deliveries(store, data.table("feed_files"))
    assert files_before == list_data_files(store.readings)


def test_resent_file_preserves_corrections_and_reloads_after_rebuild(
    spark, data, store
):
    def load_delivery(file_id):
        lines = [f"2021-04-01 0{hour}:00:00,A,230,1,{file_id},0" for hour in (1, 2)]
        content = "\n".join([",".join(FEED_COLUMNS), *lines])
        files = create_df(
            spark,
            [(file_id, "gw.csv", parse_timestamp("2021-04-02"), content)],
            "feed_files",
        )
        resends.load_latest_deliveries(store, files)
        return store.readings.read().select("wattage")

    load_delivery(100)
    late_rows = [
        (1, parse_timestamp("2021-04-03"), *make_reading("A", "2021-04-01 02:00", 7))
    ]
    corrections.merge_late_readings(store, create_df(spark, late_rows, "late_readings"))
    assert_same_rows(load_delivery(200), [(200.0,), (7.0,)])

    empty_feed = create_df(spark, [], "readings")
    loading.rebuild_tables(
        store, empty_feed, data.table("tariff_rates"), data.table("devices")
    )
    assert_same_rows(load_delivery(200), [(200.0,), (200.0,)])


def test_register_updates_merge_in_any_order(data, store):
    register.initialize_register(store, data.table("devices"))
    for batch in make_out_of_order_batches(data.table("device_updates"), "update_id"):
        result = register.merge_updates(store, batch)
    assert_matches_sql_definition(result, "upsert_devices", data)


def test_new_registrations_are_stored_only_without_conflicts(data, store):
    devices = data.table("devices")
    updates = data.table("device_updates")
    assert not register.append_registrations(store, devices, updates).isEmpty()
    assert not store.devices.exists()
    new_device = (
        updates.filter("op = 'add' AND device_id = 'SM-9'")
        .orderBy("update_id")
        .limit(1)
    )
    assert register.append_registrations(
        store, devices, new_device.union(new_device)
    ).isEmpty()
    assert store.devices.read().count() == devices.count() + 1


def test_rebilling_overwrites_only_the_requested_month(spark, data, store):
    tables = data.meter_tables()
    bills = billing.get_bills_table(store)
    billing.bill_months(store, tables)
    other_month_bills = collect_tuples(bills.read().filter("month <> '2021-01'"))

    flat_rate_tables = tables._replace(
        tariff_rates=load_tariffs(spark, [("flat", 0, 24, 10.0)])
    )
    billing.bill_months(store, flat_rate_tables, ["2021-01"])
    assert collect_tuples(bills.read(["2021-01"]).select("tier_name").distinct()) == [
        ("flat",)
    ]

    billing.bill_months(
        store, tables._replace(tariff_rates=load_tariffs(spark, [])), ["2021-01"]
    )
    assert_same_rows(bills.read(), other_month_bills)


def test_export_is_globally_sorted_and_overwrites_previous_export(spark, data, store):
    feeds = data.table("readings"), data.table("late_readings")
    export_readings_csv(store, feeds[0])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_readings_csv(store, *feeds)
    paths, sort_keys = sorted(Path(store.root, "export").glob("*.csv")), []
    for path in paths:
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert tuple(header) == FEED_COLUMNS
        sort_keys += [
            (ts == "", ts, device_id == "", device_id) for ts, device_id, *_ in records
        ]
    assert len(paths) > 1
    assert len(sort_keys) == sum(feed.count() for feed in feeds)
    assert (
        len(sort_keys)
        == spark.read.parquet(f"{store.root}/export_profile").first().row_count
    )
    assert sort_keys == sorted(sort_keys)
    assert {len(ts) for _, ts, _, _ in sort_keys} == {0, 19}


def test_cli_list_query_and_refresh_commands(spark, data, tmp_path, capsys):
    cli.main(["list"])
    assert "cost_by_device" in capsys.readouterr().out

    cli.main(
        [
            "query",
            "peak_by_hour",
            "--data",
            data.folder,
            "--output",
            str(tmp_path / "peaks"),
        ]
    )
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "peaks")), "peak_by_hour", data
    )

    cli.main(
        [
            "query",
            "run_sql",
            "--data",
            data.folder,
            "--sql",
            "SELECT count(*) n FROM devices",
        ]
    )
    assert "|10 |" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no setting for watts"):
        cli.main(["query", "load_curve", "--data", data.folder, "--watts", "1"])

    feed_path = tmp_path / "feed.csv"
    output_path = str(tmp_path / "store")
    feed_path.write_text(
        ",".join(FEED_COLUMNS) + "\n2021-04-01 17:00:00,SM-1,230,8.7,2000,0\n"
    )
    devices_path = f"{data.folder}/devices.parquet"
    refresh_args = [
        "refresh",
        "--feed",
        str(feed_path),
        "--devices",
        devices_path,
        "--output",
        output_path,
    ]
    cli.main([*refresh_args, "--strict", "--watts", "1999", "--min-hours", "1"])
    assert spark.read.parquet(f"{output_path}/high_consumption").count() == 1
    feed_path.write_text("")
    with pytest.raises(SystemExit, match="no feed was delivered"):
        cli.main(refresh_args)
    costs = spark.read.parquet(f"{output_path}/cost_by_device")
    assert collect_tuples(costs) == [("SM-1", "Flat", 2.0, 0.71, 35.5)]
