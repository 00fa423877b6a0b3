"""Queries on the meter register, its change log and their consistency with the feed."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import register
from loadledger.plans.register import (
    append_registrations,
    merge_updates,
    initialize_register,
)
from loadledger.sources.dataset import Dataset
from loadledger.sources.store import create_store


def duplicate_device_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate device ids that block appending new registrations to the register."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "registrations")
    return append_registrations(
        store, dataset.table("devices"), dataset.table("device_updates")
    )


def upsert_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored register and return the result."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "register")
    initialize_register(store, dataset.table("devices"))
    return merge_updates(store, dataset.table("device_updates"))


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each meter's attribute history with validity intervals (SCD type 2) and read it back."""
    dataset = Dataset(spark, data_dir)
    history = register.build_device_history(
        dataset.table("devices"), dataset.table("device_updates")
    )
    return create_store(spark, "history").save("device_history", history)


def register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered meters with no readings, and ids in the feed that are not registered."""
    dataset = Dataset(spark, data_dir)
    return register.register_reconciliation(
        dataset.readings(), dataset.table("devices")
    )


def energy_by_property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly energy by each meter's property type as of the reading time."""
    dataset = Dataset(spark, data_dir)
    return register.energy_by_property_history(
        dataset.readings(), dataset.table("devices"), dataset.table("device_updates")
    )
