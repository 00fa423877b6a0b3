"""Monthly billing job."""

from collections.abc import Sequence

from loadledger.operators.billing import monthly_bills
from loadledger.sources.dataset import MeterTables
from loadledger.sources.store import MeterStore, filter_by_months
from loadledger.sources.stored_table import StoredTable


def get_bills_table(store: MeterStore) -> StoredTable:
    """Return the table of bill line items, partitioned by month."""
    schema = (
        "device_id string, month string, tier_name string, "
        "kwh double, cost_gbp double, bill_total_gbp double"
    )
    return store.table("bills", schema, partition_by=("month",))


def bill_months(
    store: MeterStore, tables: MeterTables, months: Sequence[str] | None = None
) -> None:
    """Bill ``months`` (``yyyy-MM``), or all months with readings; other months are unchanged."""
    readings = (
        tables.readings if months is None else filter_by_months(tables.readings, months)
    )
    bills = monthly_bills(readings, tables.tariff_rates, tables.devices)
    get_bills_table(store).rewrite(bills, months or ())
