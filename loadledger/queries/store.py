"""Queries that load, update and publish reports from the meter store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, desc

from loadledger.functions.exact import exact_sum
from loadledger.operators.profiling import count_table_rows
from loadledger.operators.runs import MIN_HOURS, THRESHOLD_W
from loadledger.plans import corrections, live, loading, reporting, resends, retention
from loadledger.plans.compaction import compact
from loadledger.schemas import FEED_COLUMNS
from loadledger.sources.dataset import Dataset
from loadledger.sources.store import MONTH_COLUMN, create_store
from loadledger.workspace import materialize

RETENTION_CUTOFF_DATE = date(2021, 1, 15)

ENERGY_BY_TYPE_AND_TIER_SQL = """
    WITH usage AS (
        SELECT device_id, hour_of_day, count(*) AS reading_count, sum(kwh) AS kwh
        FROM readings
        WHERE is_anomaly = 0
        GROUP BY device_id, hour_of_day
    ),
    tier_hours AS (
        SELECT tier_name, hour_of_day
        FROM tariff_rates LATERAL VIEW explode(sequence(0, 23)) AS hour_of_day
        WHERE start_hour <= hour_of_day AND hour_of_day < end_hour
    )
    SELECT property_type, tier_name, count(DISTINCT device_id) AS meters,
           sum(reading_count) AS reading_count, round(sum(kwh), 6) AS total_kwh
    FROM usage JOIN tier_hours USING (hour_of_day) JOIN devices USING (device_id)
    GROUP BY property_type, tier_name
"""


def load_meter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fully valid gateway files, the tariff and the register; return stored row counts."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "load")
    loading.ingest_deliveries(
        store,
        dataset.table("feed_files"),
        dataset.table("tariff_rates"),
        dataset.table("devices"),
    )
    return loading.report_load_summary(store)


def rebuild_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed hourly feed, the tariff and the register; count stored and rejected rows."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "rebuild")
    loading.rebuild_tables(
        store,
        dataset.table("readings"),
        dataset.table("tariff_rates"),
        dataset.table("devices"),
    )
    rejected_tables = {"rejected_readings": store.rejected_readings.read()}
    return count_table_rows(store.meter_tables()._asdict() | rejected_tables)


def append_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late readings to the stored feed; return monthly row counts before and after."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "append")
    store.readings.overwrite(
        loading.prepare_readings_for_storage(dataset.table("readings"))
    )
    monthly_counts = (
        store.readings.read().groupBy(MONTH_COLUMN).agg(count("*").alias("rows_before"))
    )
    before_df = store.save("rows_before_append", monthly_counts)
    loading.append_readings(store, dataset.table("late_readings"))
    after_df = (
        store.readings.read()
        .groupBy(MONTH_COLUMN)
        .agg(count("*").alias("rows_after"), exact_sum("kwh").alias("total_kwh"))
    )
    return before_df.join(after_df, MONTH_COLUMN, "right").fillna({"rows_before": 0})


def upsert_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late readings, keeping the latest delivery per key, and return the stored readings."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "upsert")
    store.readings.overwrite(
        loading.prepare_readings_for_storage(dataset.table("readings"))
    )
    corrections.merge_late_readings(store, dataset.table("late_readings"))
    return store.readings.read().select(*FEED_COLUMNS, "delivery_id")


def refresh_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily and cumulative energy, then refresh it incrementally from the late readings."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "daily-energy")
    readings = dataset.readings()
    corrections.build_daily_energy(store, readings)
    corrections.refresh_daily_energy(store, readings, dataset.table("late_readings"))
    return (
        corrections.get_daily_energy_table(store)
        .read()
        .drop(corrections.PARTITION_COLUMN)
    )


def replace_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest delivery of each gateway file and return a summary per file name."""
    store = create_store(spark, "resends")
    resends.load_latest_deliveries(store, Dataset(spark, data_dir).table("feed_files"))
    return resends.summarize_stored_files(store)


def compact_reading_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append gateway files by date, compact the small files and return statistics per month."""
    store = create_store(spark, "compaction")
    loading.append_deliveries_by_date(
        store, Dataset(spark, data_dir).table("feed_files")
    )
    before_df = materialize(
        store.readings.file_counts().selectExpr(MONTH_COLUMN, "files AS files_before")
    )
    compact(store.readings)
    monthly_totals = (
        store.readings.read()
        .groupBy(MONTH_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_distinct("device_id").alias("meters"),
            exact_sum("kwh").alias("total_kwh"),
        )
    )
    after_df = store.readings.file_counts().toDF(
        MONTH_COLUMN, "files_after", "bytes_after"
    )
    return monthly_totals.join(before_df, MONTH_COLUMN).join(after_df, MONTH_COLUMN)


def apply_retention(
    spark: SparkSession, data_dir: str, cutoff: date = RETENTION_CUTOFF_DATE
) -> DataFrame:
    """Roll up old readings to daily totals, anonymise removed meters and report retained energy."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "retention")
    store.readings.overwrite(
        loading.prepare_readings_for_storage(dataset.table("readings"))
    )
    retention.apply_retention(
        store, cutoff, retention.get_removed_meters(dataset.table("device_updates"))
    )
    return retention.compute_retained_energy(store)


def live_store_reports(
    spark: SparkSession,
    data_dir: str,
    watts: float = THRESHOLD_W,
    min_hours: int = MIN_HOURS,
    statement: str = ENERGY_BY_TYPE_AND_TIER_SQL,
) -> DataFrame:
    """Load batch data, streams, corrections and register updates into one store and report on it."""
    store = create_store(spark, "live")
    live.sync_store(store, Dataset(spark, data_dir))
    tables = store.meter_tables()
    sql_report = {"answer": reporting.run_sql(tables, statement)}
    with reporting.standard_outputs(tables) as outputs:
        published = reporting.publish(
            store, outputs.reports(watts, min_hours) | sql_report
        )
    costs = published["cost_by_device"].join(
        live.count_rows_by_origin(store), "device_id"
    )
    return costs.orderBy(desc("total_cost_gbp"), "device_id")


def analytics_reports(
    spark: SparkSession,
    data_dir: str,
    watts: float = THRESHOLD_W,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Write the four standard reports and return their row counts and control totals."""
    store = create_store(spark, "reports")
    with reporting.standard_outputs(Dataset(spark, data_dir).meter_tables()) as outputs:
        published = reporting.publish(store, outputs.reports(watts, min_hours))
    return reporting.compute_control_totals(published, "report")


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard datasets and return their row counts and control totals."""
    with reporting.standard_outputs(Dataset(spark, data_dir).meter_tables()) as outputs:
        published = reporting.publish(
            create_store(spark, "dashboard"), outputs.dashboard()
        )
    return reporting.compute_control_totals(published, "dataset")


def run_sql(
    spark: SparkSession, data_dir: str, statement: str = ENERGY_BY_TYPE_AND_TIER_SQL
) -> DataFrame:
    """Run SQL against the readings, tariff and register; defaults to energy by type and tier."""
    return reporting.run_sql(Dataset(spark, data_dir).meter_tables(), statement)
