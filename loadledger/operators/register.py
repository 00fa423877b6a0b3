"""Meter register operators: change data capture (CDC), history and reconciliation.

Each update contains a meter's full new record. The ``remove`` op deletes the meter, and any other
op upserts it. Updates are applied in order of ``changed_at``, then ``update_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    unix_date,
    when,
)

from loadledger.functions import clock
from loadledger.functions.exact import exact_sum
from loadledger.functions.labels import area_of, canonical_id, meter_type
from loadledger.operators.ordering import (
    get_latest_per_key,
    with_preceding_max,
    with_running_total,
)
from loadledger.operators.prepare import clean_readings
from loadledger.operators.skew import lookup_join
from loadledger.operators.validation import find_duplicate_device_keys
from loadledger.schemas import DEVICE_ATTRIBUTES
from loadledger.workspace import materialize


def normalize_property_types(devices: DataFrame) -> DataFrame:
    """Normalize the register's ``property_type`` column for grouping."""
    return devices.withColumn("property_type", meter_type("property_type"))


def extract_meter_areas(devices: DataFrame) -> DataFrame:
    """Return ``device_id`` and ``area`` for meters whose address contains an area."""
    return devices.select("device_id", area_of("location").alias("area")).dropna(
        subset="area"
    )


def build_initial_records(devices: DataFrame) -> DataFrame:
    """Convert register rows to records with null version columns, which precede every update."""
    return devices.select(
        "device_id",
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("bigint").alias("update_id"),
        lit(True).alias("present"),
        *DEVICE_ATTRIBUTES,
    )


def build_update_records(updates: DataFrame) -> DataFrame:
    """Convert change log entries to records; deletes become tombstones (``present`` is false)."""
    is_present = col("op") != "remove"
    return updates.select(
        "device_id",
        "changed_at",
        "update_id",
        is_present.alias("present"),
        *(when(is_present, col(name)).alias(name) for name in DEVICE_ATTRIBUTES),
    )


def get_latest_records(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each meter's latest record, keeping tombstones so stale updates can't undo deletes."""
    candidates = records.unionByName(build_update_records(updates))
    return get_latest_per_key(candidates, ["device_id"], ["changed_at", "update_id"])


def get_current_register(records: DataFrame) -> DataFrame:
    """Return the non-deleted meters from the latest records, with their last change time."""
    return records.filter("present").select(
        "device_id", *DEVICE_ATTRIBUTES, "changed_at"
    )


def _get_effective_records(devices: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every record that was ever in effect, deduplicated by meter and change time."""
    changes = get_latest_per_key(
        build_update_records(updates), ["device_id", "changed_at"], ["update_id"]
    )
    return build_initial_records(devices).unionByName(changes)


def _day_number(timestamp_col: str) -> Column:
    """Return a timestamp's epoch day as a segment key for ordered scans; nulls sort first."""
    return coalesce(unix_date(clock.reading_date(timestamp_col)), lit(-(2**31)))


def build_device_history(devices: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one ``version`` per period a meter existed unchanged.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded.
    """
    window_args = {"keys": ["device_id"], "segment": "day", "order": ["changed_at"]}
    records = _get_effective_records(devices, updates).select(
        "device_id",
        _day_number("changed_at").alias("day"),
        "changed_at",
        struct("present", *DEVICE_ATTRIBUTES).alias("state"),
    )
    changes = materialize(
        with_preceding_max(
            records, "previous", struct("changed_at", "state"), **window_args
        )
        .filter(~col("state").eqNullSafe(col("previous.state")))
        .select(*records.columns, col("previous.state.present").alias("was_present"))
    )
    version_increment = col("state.present").cast("int")
    versioned = with_running_total(changes, "version", version_increment, **window_args)
    version_ends = versioned.filter("was_present").select(
        "device_id",
        (col("version") - version_increment).alias("version"),
        col("changed_at").alias("valid_to"),
    )
    return (
        versioned.filter("state.present")
        .join(version_ends, ["device_id", "version"], "left")
        .select(
            "device_id",
            col("version").cast("int"),
            col("changed_at").alias("valid_from"),
            "valid_to",
            *(f"state.{name}" for name in DEVICE_ATTRIBUTES),
        )
    )


def _aggregate_usage_for_asof_join(
    readings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate reading count and energy by meter and day, or by timestamp on days with updates."""
    change_days = updates.select(
        "device_id",
        clock.reading_date("changed_at").alias("date"),
        lit(True).alias("changed"),
    ).distinct()
    asof_time = when(col("changed"), col("timestamp")).otherwise(
        col("date").cast("timestamp_ntz")
    )
    dated_readings = clean_readings(readings).withColumn(
        "date", clock.reading_date("timestamp")
    )
    return (
        lookup_join(dated_readings, change_days, ["device_id", "date"], "left")
        .groupBy("device_id", asof_time.alias("moment"))
        .agg(count("*").alias("reading_count"), exact_sum("kwh").alias("kwh"))
    )


def energy_by_property_history(
    readings: DataFrame, devices: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute monthly energy by each meter's property type as of the reading time.

    The as-of join unions aggregated usage with the records and forward-fills the latest record.
    """
    usage = _aggregate_usage_for_asof_join(readings, updates)
    records = _get_effective_records(devices, updates).select(
        "device_id",
        col("changed_at").alias("moment"),
        struct("changed_at", "present", "property_type").alias("record"),
    )
    timeline = materialize(usage.unionByName(records, allowMissingColumns=True))
    is_usage = col("record").isNull()
    forward_filled = with_preceding_max(
        timeline.withColumn("day", _day_number("moment")),
        "in_force",
        "record",
        keys=["device_id"],
        segment="day",
        order=["moment", is_usage],
    )
    return (
        forward_filled.filter(is_usage)
        .groupBy(
            clock.month_label("moment").alias("month"),
            coalesce("in_force.present", lit(False)).alias("registered"),
            meter_type("in_force.property_type").alias("property_type"),
        )
        .agg(
            count_distinct("device_id").alias("meters"),
            F.sum("reading_count").alias("reading_count"),
            exact_sum("kwh").alias("total_kwh"),
        )
    )


def with_new_registrations(devices: DataFrame, updates: DataFrame) -> DataFrame:
    """Append each distinct ``add`` update to the register, even if its id already exists."""
    additions = updates.filter(col("op") == "add").distinct()
    return devices.unionByName(additions.select("device_id", *DEVICE_ATTRIBUTES))


def find_registration_conflicts(devices: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ids that would be duplicated by appending the new registrations."""
    registered = devices.select("device_id", lit(True).alias("already_registered"))
    return (
        find_duplicate_device_keys(with_new_registrations(devices, updates))
        .join(registered, "device_id", "left")
        .fillna({"already_registered": False})
    )


def register_reconciliation(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Classify ids as ``ok``, ``silent`` or ``unregistered``, suggesting matches for the last."""
    reading_stats = readings.groupBy("device_id").agg(
        count("*").alias("reading_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    registered = devices.select("device_id", lit(True).alias("registered"))
    canonical_id_lookup = devices.groupBy(
        canonical_id("device_id").alias("canonical_id")
    ).agg(F.min("device_id").alias("registered_id"))
    is_unregistered = col("registered").isNull()
    status = (
        when(is_unregistered, "unregistered")
        .when(col("reading_count").isNull(), "silent")
        .otherwise("ok")
    )
    return (
        reading_stats.join(registered, "device_id", "full")
        .withColumn("canonical_id", canonical_id("device_id"))
        .join(canonical_id_lookup, "canonical_id", "left")
        .select(
            "device_id",
            status.alias("status"),
            coalesce("reading_count", lit(0)).alias("reading_count"),
            "first_seen",
            "last_seen",
            when(is_unregistered, col("registered_id")).alias("suggested_id"),
        )
    )
