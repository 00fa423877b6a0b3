"""End-to-end pipeline from a CSV feed to the stored tables, reports and dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from loadledger.operators.profiling import union_with_label
from loadledger.operators.runs import MIN_HOURS, THRESHOLD_W
from loadledger.plans.concurrency import run_concurrently
from loadledger.plans.loading import report_load_summary, rebuild_tables
from loadledger.plans.reporting import CONTROL_COLUMNS, publish, standard_outputs
from loadledger.sources.csv_feed import read_readings_csv
from loadledger.sources.dataset import MeterTables
from loadledger.sources.lookups import LookupSource
from loadledger.sources.store import MeterStore

OUTPUTS = (*MeterTables._fields, "rejected_readings", *CONTROL_COLUMNS)


def full_refresh(
    spark: SparkSession,
    feed_path: str,
    output_folder: str,
    tariffs: LookupSource,
    devices: LookupSource,
    strict: bool = False,
    watts: float = THRESHOLD_W,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Rebuild all outputs in ``output_folder`` from the feed and return :func:`build_manifest`.

    Each stage overwrites its outputs and reads only upstream outputs, so the pipeline is safe to
    rerun after a failure. In ``strict`` mode, any incomplete reading fails the run and leaves the
    existing outputs unchanged; otherwise such readings go to ``rejected_readings``. ``watts`` and
    ``min_hours`` are the power threshold and minimum length of a high-consumption run.
    """
    store = MeterStore(spark, output_folder)
    rebuild_tables(store, read_readings_csv(spark, feed_path), tariffs, devices, strict)
    with standard_outputs(store.meter_tables()) as outputs:
        tasks = {
            "summary": lambda: report_load_summary(store),
            "reports": lambda: publish(store, outputs.reports(watts, min_hours)),
            "dashboard": lambda: publish(store, outputs.dashboard()),
        }
        run_concurrently(spark, tasks)
    return build_manifest(store)


def build_manifest(store: MeterStore) -> DataFrame:
    """List each full refresh output with its row count and a ``present`` flag if fully written."""
    entries = {}
    for name in OUTPUTS:
        # Counting needs no columns, and an explicit schema allows reading a table with no files.
        table = store.table(name, "unused int")
        is_complete = table.is_complete()
        df = table.read() if is_complete else store.spark.range(0)
        entries[name] = df.agg(
            lit(is_complete).alias("present"), count("*").alias("row_count")
        )
    return union_with_label(entries, "output_name")
