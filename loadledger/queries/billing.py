"""Queries for costs, bills and tariff comparisons."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import billing, corrections, tariffs
from loadledger.plans.billing import bill_months, get_bills_table
from loadledger.schemas import FEED_COLUMNS
from loadledger.sources.dataset import Dataset
from loadledger.sources.store import create_store


def cost_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered meter's energy and cost under the time-of-use tariff."""
    return billing.cost_by_device(*Dataset(spark, data_dir).meter_tables())


def device_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registered meters by energy and cost, with a chart label for each."""
    return billing.device_comparison(*Dataset(spark, data_dir).meter_tables())


def attach_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every complete reading, billable or not, to each tariff band that covers its hour."""
    data = Dataset(spark, data_dir)
    readings_with_tariff = billing.attach_tariff(
        data.readings(), data.table("tariff_rates")
    )
    return readings_with_tariff.select(*FEED_COLUMNS, "tier_name", billing.RATE_COLUMN)


def attach_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete readings of registered meters, with property type and occupants."""
    data = Dataset(spark, data_dir)
    readings_with_device = billing.attach_device(
        data.readings(), data.table("devices").drop("location")
    )
    return readings_with_device.select(*FEED_COLUMNS, "property_type", "occupants")


def priced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every billable reading with its tariff band and cost."""
    return billing.priced_readings(*Dataset(spark, data_dir).meter_tables())


def cost_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meter count, energy and revenue by month, property type and tier, with subtotals."""
    return billing.cost_cube(*Dataset(spark, data_dir).meter_tables())


def monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every registered meter's monthly bills, itemised by tier, and read them back."""
    store = create_store(spark, "bills")
    bill_months(store, Dataset(spark, data_dir).meter_tables())
    return get_bills_table(store).read()


def unbilled_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's delivered energy into billed energy and unbilled energy by reason."""
    data = Dataset(spark, data_dir)
    return billing.unbilled_energy(
        data.table("readings"), data.table("tariff_rates"), data.table("devices")
    )


def cheapest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's cheapest plan and its saving, excluding plans with gaps or overlaps."""
    data = Dataset(spark, data_dir)
    plans = data.table("tariff_plans")
    create_store(spark, "plans").report(
        "unsound_plans", tariffs.audit_plans(plans).filter("NOT sound")
    )
    return tariffs.cheapest_plan(
        data.readings(), plans, data.table("tariff_rates"), data.table("devices")
    )


def cost_with_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's monthly cost at the rates in effect at the time of each reading."""
    data = Dataset(spark, data_dir)
    readings, rates, devices = data.meter_tables()
    return tariffs.cost_with_rate_changes(
        readings, rates, data.table("tariff_changes"), devices
    )


def rebill_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit or extra charge resulting from the late feed, per meter and month."""
    data = Dataset(spark, data_dir)
    readings, rates, devices = data.meter_tables()
    latest_corrections = corrections.get_latest_corrections(data.table("late_readings"))
    return corrections.rebill_corrections(readings, latest_corrections, rates, devices)
