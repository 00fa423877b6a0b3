"""Schemas of the input tables and the stored readings.

All timestamps are wall-clock values without a time zone. The schemas are DDL strings, which Spark's
readers accept directly. Every column is nullable: required columns are checked by
:mod:`loadledger.operators.validation`.
"""

FEED_TYPES = {
    "timestamp": "timestamp_ntz",
    "device_id": "string",
    "voltage": "double",
    "current": "double",
    "wattage": "double",
    "is_anomaly": "int",
}
TARIFF_TYPES = {
    "tier_name": "string",
    "start_hour": "int",
    "end_hour": "int",
    "rate_pence_per_kwh": "double",
}
DEVICE_TYPES = {
    "device_id": "string",
    "location": "string",
    "property_type": "string",
    "occupants": "int",
}

FEED_COLUMNS = tuple(FEED_TYPES)
MEASUREMENT_COLUMNS = ("voltage", "current", "wattage")
DEVICE_ATTRIBUTES = ("location", "property_type", "occupants")


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


FEED_SCHEMA = _to_ddl(FEED_TYPES)
TARIFF_RATES_SCHEMA = _to_ddl(TARIFF_TYPES)
DEVICES_SCHEMA = _to_ddl(DEVICE_TYPES)
ENRICHED_READINGS_SCHEMA = (
    f"{FEED_SCHEMA}, hour_of_day int, day_of_week int, iso_week int, kwh double"
)

INPUT_SCHEMAS = {
    "readings": FEED_SCHEMA,
    "late_readings": f"delivery_id bigint, delivered_at timestamp_ntz, {FEED_SCHEMA}",
    "feed_files": "file_id bigint, file_name string, delivered_at timestamp_ntz, content string",
    "meter_messages": (
        "message_id bigint, received_at timestamp_ntz, device_id string, "
        "sent_at timestamp_ntz, payload string"
    ),
    "devices": DEVICES_SCHEMA,
    "device_updates": (
        "update_id bigint, device_id string, changed_at timestamp_ntz, op string, "
        "location string, property_type string, occupants int"
    ),
    "tariff_rates": TARIFF_RATES_SCHEMA,
    "tariff_plans": f"plan_name string, {TARIFF_RATES_SCHEMA}",
    "tariff_changes": (
        "change_id bigint, tier_name string, effective_from timestamp_ntz, "
        "rate_pence_per_kwh double"
    ),
    "trial_readings": "timestamp timestamp_ntz, device_id string, wattage double, is_anomaly int",
    "inspections": (
        "inspection_id bigint, device_id string, inspected_at timestamp_ntz, outcome string"
    ),
}
