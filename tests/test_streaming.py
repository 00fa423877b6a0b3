"""Streaming jobs match the batch results regardless of arrival order, batching and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadledger.operators.billing import cost_by_device
from loadledger.plans.loading import rebuild_tables
from loadledger.plans.register import merge_updates
from loadledger.schemas import FEED_COLUMNS
from loadledger.sources.dataset import Dataset
from loadledger.sources.deliveries import stream_delivered_files
from loadledger.sources.store import MeterStore
from loadledger.streaming.alerts import HighConsumptionAlerts, SilentMeters
from loadledger.streaming.feed import FeedIngest
from loadledger.streaming.messages import (
    AreaLoad,
    HourlyReadings,
    LatestMeterState,
    MessageIngest,
)
from loadledger.streaming.totals import RunningCost, WeeklyAnomalyRates
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    list_data_files,
    create_df,
    make_reading,
    collect_tuples,
)

# Query name -> (job class, streaming source table, static tables).
JOBS = {
    "stream_feed_ingest": (FeedIngest, "feed_files", ()),
    "stream_message_ingest": (MessageIngest, "meter_messages", ()),
    "stream_hourly_readings": (HourlyReadings, "meter_messages", ()),
    "stream_latest_meter_state": (LatestMeterState, "meter_messages", ()),
    "stream_silent_meters": (SilentMeters, "meter_messages", ()),
    "stream_area_load": (AreaLoad, "meter_messages", ("devices",)),
    "stream_high_consumption_alerts": (HighConsumptionAlerts, "readings", ()),
    "stream_anomaly_by_week": (WeeklyAnomalyRates, "readings", ()),
    "stream_running_cost": (RunningCost, "readings", ("tariff_rates", "devices")),
}


def run_with_restarts(data, name, folder):
    """Stream a table out of order in three files. Fail the second batch before commit, then replay it."""
    job_class, source_table, static_tables = JOBS[name]

    class FailBeforeCommitJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise InterruptedError("stopped on purpose")

    def run_job(cls):
        job = cls(
            MeterStore(data.spark, str(folder / "store")),
            *map(data.table, static_tables),
        )
        return job.catch_up(Dataset(data.spark, str(folder)).stream(source_table))

    rows = pq.read_table(f"{data.folder}/{source_table}.parquet")
    landing_dir = folder / f"{source_table}.parquet"
    landing_dir.mkdir()
    for part in range(3):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), landing_dir / f"{part}.parquet"
        )
        if part == 1:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                run_job(FailBeforeCommitJob)
        else:
            run_job(job_class)
    return run_job(job_class).toArrow()


@pytest.fixture(scope="module")
def restarted(request, spark, folders, tmp_path_factory):
    """Run the streams needed by the selected tests concurrently and yield their futures by name."""
    data = Dataset(spark, folders["odd"])
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_with_restarts, data, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


def process_batch(job, rows, table_name):
    job.apply(job.transform(create_df(job.store.spark, rows, table_name)), batch_id=0)
    return job.result()


def make_message(message_id, device_id, received_at, sent_at=None):
    return (
        message_id,
        parse_timestamp(received_at),
        device_id,
        parse_timestamp(sent_at or received_at),
        '{"wattage":500}',
    )


def test_silent_period_is_opened_closed_then_split_by_late_message(store):
    job = SilentMeters(store)

    def process_message(device_id, received_at):
        return process_batch(
            job, [make_message(0, device_id, received_at)], "meter_messages"
        )

    last_seen = parse_timestamp("2021-03-27 23:00")
    assert_same_rows(process_message("A", "2021-03-27 23:00"), [])
    assert_same_rows(
        process_message(None, "2021-03-28 00:00:01"), [("A", last_seen, None)]
    )
    assert_same_rows(
        process_message("A", "2021-03-28 01:00"),
        [("A", last_seen, parse_timestamp("2021-03-28 01:00"))],
    )
    assert_same_rows(process_message("A", "2021-03-28 00:00"), [])


def test_late_reading_merges_episodes_across_month_boundary(store):
    job = HighConsumptionAlerts(store)
    readings_with_gap = [
        make_reading("A", "2021-01-31 22:30", 900),
        make_reading("A", "2021-02-01 00:30", 950),
    ]
    assert_same_rows(process_batch(job, readings_with_gap, "readings"), [])
    alerts = process_batch(
        job, [make_reading("A", "2021-01-31 23:30", 801)], "readings"
    )
    assert collect_tuples(alerts) == [
        (
            "A",
            parse_timestamp("2021-01-31 22:30"),
            parse_timestamp("2021-02-01 00:30"),
            3,
            950.0,
        )
    ]


def test_messages_over_two_hours_late_are_routed_to_late_data_table(store):
    job = HourlyReadings(store)
    rows = [
        make_message(1, "A", "2021-03-28 02:30", sent_at="2021-03-28 00:30"),
        make_message(2, "A", "2021-03-28 02:30:01", sent_at="2021-03-28 00:30"),
    ]
    hourly_df = process_batch(job, rows * 2, "meter_messages")
    assert collect_tuples(hourly_df) == [
        ("A", parse_timestamp("2021-03-28 00:00"), 1, 500.0, 500.0, 0.5)
    ]
    assert collect_tuples(job.too_late.read().select("message_id")) == [(2,)]


@pytest.mark.parametrize(
    ("name", "table", "rewritten"),
    [("stream_hourly_readings", "hours", 1), ("stream_area_load", "windows", 2)],
)
def test_single_message_rewrites_only_affected_hour_partitions(
    spark, store, name, table, rewritten
):
    job_class, _, static_tables = JOBS[name]
    job = job_class(
        store,
        *(
            create_df(spark, [("A", "1, Docks", "Flat", 1)], table_name)
            for table_name in static_tables
        ),
    )
    process_batch(
        job,
        [make_message(n, "A", f"2021-03-28 0{n}:10") for n in range(6)],
        "meter_messages",
    )
    files_before = list_data_files(getattr(job, table))
    process_batch(job, [make_message(9, "A", "2021-03-28 03:20")], "meter_messages")
    assert (
        len(files_before) >= 6
        and len(files_before - list_data_files(getattr(job, table))) == rewritten
    )


def test_single_reading_rewrites_only_affected_day_partitions(store):
    job = HighConsumptionAlerts(store)
    timestamps = [
        f"2021-01-0{day} 1{hour}:00" for day in range(1, 6) for hour in range(3)
    ]
    process_batch(
        job, [make_reading("A", timestamp, 900) for timestamp in timestamps], "readings"
    )
    files_before = list_data_files(job.episodes) | list_data_files(job.alerts)
    alerts = process_batch(
        job, [make_reading("A", "2021-01-03 13:00", 900)], "readings"
    )
    assert collect_tuples(alerts.orderBy("window_start").select("hours")) == [
        (3,),
        (3,),
        (4,),
        (3,),
        (3,),
    ]
    assert (
        len(files_before) == 10
        and len(
            files_before - list_data_files(job.episodes) - list_data_files(job.alerts)
        )
        == 2
    )


def test_reports_reflect_streamed_files_and_device_updates(spark, store):
    batch = create_df(spark, [make_reading("A", "2021-04-01 11:00", 1000)], "readings")
    rebuild_tables(store, batch, [("flat", 0, 24, 10.0)], [("A", None, "Flat", 1)])
    content = ",".join(FEED_COLUMNS) + "\n2021-04-01 12:00:00,A,230,1,2000,0"
    files = [(1, "gw.csv", parse_timestamp("2021-04-02"), content)]
    process_batch(FeedIngest(store, compact_every=1), files, "feed_files")
    update = (1, "A", parse_timestamp("2021-04-03"), "change", None, "Shop", 0)
    merge_updates(store, create_df(spark, [update], "device_updates"))
    assert collect_tuples(cost_by_device(*store.meter_tables())) == [
        ("A", "Shop", 3.0, 0.3, 10.0)
    ]
    assert len(list_data_files(store.readings)) == 1


def test_landing_directory_files_are_ingested_exactly_once(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_num in (1, 2):
        # The last line is intentionally malformed.
        lines = [
            ",".join(FEED_COLUMNS),
            "2021-04-01 12:00:00,A,230,1,250,0",
            "2021-04-01 13:0",
        ]
        (landing_dir / f"gw{file_num}.csv").write_text("\n".join(lines))
        job = FeedIngest(store)
        result = job.catch_up(stream_delivered_files(spark, str(landing_dir)))
        assert collect_tuples(result) == [
            ("A", date(2021, 4, 1), file_num, 0, 0.25 * file_num)
        ]
        assert (
            collect_tuples(job.rejected.read().select("reason"))
            == [("field_count",)] * file_num
        )
