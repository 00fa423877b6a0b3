"""Keep the stored meter register up to date."""

from pyspark.sql import DataFrame

from loadledger.operators.register import (
    get_current_register,
    get_latest_records,
    build_initial_records,
    find_registration_conflicts,
    with_new_registrations,
)
from loadledger.operators.validation import enforce_device_key
from loadledger.sources.store import MeterStore


def initialize_register(store: MeterStore, devices: DataFrame) -> None:
    """Store ``devices`` as the initial register snapshot and clear previously merged updates."""
    enforce_device_key(devices)
    store.device_records.clear()
    store.devices.overwrite(devices)


def merge_updates(store: MeterStore, updates: DataFrame) -> DataFrame:
    """Merge change log entries into the register used by the reports.

    Entries may arrive in any order and in batches of any size. Returns the updated register with
    each meter's latest change.
    """
    records_table = store.device_records
    records = records_table.read_for_update().unionByName(
        build_initial_records(store.devices.read_for_update())
    )
    records_table.overwrite(get_latest_records(records, updates))
    register = enforce_device_key(get_current_register(records_table.read()))
    store.devices.overwrite(register)
    return register


def append_registrations(
    store: MeterStore, devices: DataFrame, updates: DataFrame
) -> DataFrame:
    """Write the register with the newly added meters, unless that would create duplicate ids.

    Returns the conflicting ids; an empty result means the register was written.
    """
    conflicts = store.save(
        "registration_conflicts", find_registration_conflicts(devices, updates)
    )
    if conflicts.isEmpty():
        store.devices.overwrite(with_new_registrations(devices, updates))
    return conflicts
