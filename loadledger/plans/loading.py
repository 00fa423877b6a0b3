"""Load the meter store. All validation runs before any stored table is replaced.

A feed is parsed once and written once, to a staging area with one partition per month and one for
rejected rows. The staged partitions are then moved into place.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnull,
    sort_array,
    struct,
    when,
)

from loadledger.functions.clock import date_label, month_label
from loadledger.operators.prepare import (
    enrich_readings,
    filter_incomplete_readings,
    prepare_readings,
    with_default_label,
)
from loadledger.operators.profiling import count_table_rows
from loadledger.operators.sampling import sample_readings
from loadledger.operators.validation import (
    enforce_device_key,
    enforce_required,
    has_required_values,
)
from loadledger.plans.concurrency import run_concurrently
from loadledger.schemas import FEED_COLUMNS, FEED_TYPES, TARIFF_TYPES
from loadledger.sources.csv_feed import read_readings_csv
from loadledger.sources.deliveries import parse_deliveries, rejected_lines
from loadledger.sources.files import StoragePath
from loadledger.sources.lookups import LookupSource, load_devices, load_tariffs
from loadledger.sources.store import (
    LAST_ID,
    MONTH_COLUMN,
    MeterStore,
    with_ids,
    with_month,
)
from loadledger.sources.stored_table import StoredTable

_REJECTED = "rejected"


def prepare_readings_for_storage(feed: DataFrame) -> DataFrame:
    """Return a feed's complete rows in the stored readings schema, with ids starting at 1."""
    return with_ids(
        with_month(prepare_readings(with_default_label(feed).select(*FEED_COLUMNS)))
    )


def rebuild_tables(
    store: MeterStore,
    feed: DataFrame,
    tariffs: LookupSource,
    devices: LookupSource,
    strict: bool = False,
) -> None:
    """Overwrite the readings, tariff and device tables, and quarantine incomplete readings.

    An unreadable feed, a missing tariff value or a duplicate device id fails the load and leaves
    all three tables unchanged. In ``strict`` mode, so does any incomplete reading. ``tariffs`` and
    ``devices`` may refer to the stored tables that are being replaced.
    """
    metadata_cols = [
        name for name in ("source_file", "bad_record") if name in feed.columns
    ]
    df = with_default_label(feed).select(*FEED_COLUMNS, *metadata_cols)
    with _staged_load(
        store, df, has_required_values(FEED_TYPES), tariffs, devices
    ) as rejected:
        if strict:
            enforce_required(rejected, FEED_TYPES)
        store.rejected_readings.overwrite(rejected)


def ingest_csv(
    store: MeterStore,
    feed_path: str,
    tariffs: LookupSource,
    devices: LookupSource,
    strict: bool = False,
) -> None:
    """Run :func:`rebuild_tables` on a CSV file or directory, then report a load summary."""
    rebuild_tables(
        store, read_readings_csv(store.spark, feed_path), tariffs, devices, strict
    )
    report_load_summary(store)


def ingest_deliveries(
    store: MeterStore, files: DataFrame, tariffs: LookupSource, devices: LookupSource
) -> DataFrame:
    """Like :func:`rebuild_tables`, but for gateway files, each accepted or rejected as a whole.

    Returns the files rejected for containing an invalid line, as stored in ``refused_files``.
    """
    lines = (
        parse_deliveries(files)
        .filter("faultless_file or reason is not null")
        .select(*FEED_COLUMNS, struct("file_id", "file_name", "reason").alias("line"))
    )
    with _staged_load(
        store, lines, isnull("line.reason"), tariffs, devices
    ) as rejected_lines:
        store.rejected_readings.clear()
        rejected_files = rejected_lines.groupBy("line.file_id", "line.file_name").agg(
            count("*").alias("bad_lines"),
            sort_array(collect_set("line.reason")).alias("reasons"),
        )
        return store.save("refused_files", rejected_files)


@contextmanager
def _staged_load(
    store: MeterStore,
    feed: DataFrame,
    is_good: Column,
    tariffs: LookupSource,
    devices: LookupSource,
) -> Iterator[DataFrame]:
    """Stage and validate the three tables, and yield the rejected feed rows with all columns.

    The staged tables replace the stored ones when the context exits without an exception.
    """
    spark = store.spark
    metadata_schema = feed.drop(*FEED_COLUMNS).schema
    df = with_ids(enrich_readings(feed)).withColumns(
        {MONTH_COLUMN: when(is_good, month_label("timestamp")).otherwise(_REJECTED)}
        | {name: when(~is_good, col(name)) for name in metadata_schema.names}
    )
    with ExitStack() as stack:

        def stage_readings() -> StoredTable:
            store.readings.recover()
            table = replace(store.readings, schema=df.schema.toNullable().toDDL())
            return stack.enter_context(table.staged(df))

        def stage_tariffs() -> StoredTable:
            staged_table = stack.enter_context(
                store.tariff_rates.staged(load_tariffs(spark, tariffs))
            )
            enforce_required(staged_table.read(), TARIFF_TYPES)
            return staged_table

        def stage_devices() -> StoredTable:
            staged_table = stack.enter_context(
                store.devices.staged(load_devices(spark, devices))
            )
            enforce_device_key(staged_table.read())
            return staged_table

        lookup_tasks = {"tariff_rates": stage_tariffs, "devices": stage_devices}
        staged = run_concurrently(spark, {"readings": stage_readings} | lookup_tasks)
        yield staged["readings"].read([_REJECTED])

        StoragePath(
            spark, f"{staged['readings'].path}/{MONTH_COLUMN}={_REJECTED}"
        ).remove_folder()
        store.loaded_files.clear()
        store.device_records.clear()
        store.readings.note(LAST_ID).write_text("")
        for name, staged_table in staged.items():
            getattr(store, name).replace_by(staged_table.path)


def quarantine_lines(store: MeterStore, files: DataFrame) -> DataFrame:
    """Write the rejected lines of gateway files to the store and return the stored table."""
    return store.save("rejected_lines", rejected_lines(parse_deliveries(files)))


def report_load_summary(store: MeterStore) -> DataFrame:
    """Report the three tables' row counts and three random readings, and return the counts."""
    tables = store.meter_tables()
    report_tasks = {
        "counts": lambda: store.report(
            "row_counts", count_table_rows(tables._asdict())
        ),
        "sample": lambda: store.report("spot_check", sample_readings(tables.readings)),
    }
    return run_concurrently(store.spark, report_tasks)["counts"]


def append_readings(store: MeterStore, feed: DataFrame) -> None:
    """Append a feed's complete rows without deduplicating, and quarantine the incomplete ones."""
    with store.with_new_ids(prepare_readings_for_storage(feed)) as readings:
        write_tasks = {
            "readings": lambda: store.readings.append(readings),
            "rejected_readings": lambda: store.rejected_readings.append(
                filter_incomplete_readings(feed)
            ),
        }
        run_concurrently(store.spark, write_tasks)


def append_deliveries_by_date(store: MeterStore, files: DataFrame) -> None:
    """Append the valid lines of gateway files to the readings, one write per delivery date."""
    valid_lines = parse_deliveries(files).filter("reason is null").drop("line")
    dated_readings = with_month(enrich_readings(valid_lines)).withColumn(
        "day", date_label("delivered_at")
    )
    with store.with_new_ids(dated_readings.sortWithinPartitions("day")) as readings:
        for (day,) in sorted(readings.select("day").distinct().collect()):
            store.readings.append(readings.filter(col("day") == day))
