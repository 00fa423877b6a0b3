"""Streaming jobs that process live meter messages.

A message can be redelivered at any time. Instead of keeping every id in Spark's state store, the
jobs deduplicate each batch against the stored messages. Duplicates are identical, so they always
map to the same partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    minute,
    sequence,
)

from loadledger.functions import clock
from loadledger.functions.exact import Tally, exact_mean
from loadledger.operators.messages import LATE_AFTER_HOURS
from loadledger.operators.ordering import get_latest_per_key
from loadledger.operators.register import extract_meter_areas
from loadledger.operators.skew import lookup_join
from loadledger.sources.payloads import STATUS_OK, parse_messages, extract_valid_samples
from loadledger.sources.store import MeterStore
from loadledger.sources.stored_table import StoredTable
from loadledger.streaming.job import StreamJob

_ENVELOPE_SCHEMA = "message_id bigint, device_id string, sent_at timestamp_ntz, received_at timestamp_ntz"
_SAMPLE_SCHEMA = f"{_ENVELOPE_SCHEMA}, voltage double, current double, wattage double"

_QUARTERS_PER_HOUR = 4


def _get_daily_table(store: MeterStore, name: str, schema: str) -> StoredTable:
    return store.table(name, f"{schema}, date string", partition_by=("date",))


def _get_hourly_table(store: MeterStore, name: str, schema: str) -> StoredTable:
    return store.table(name, f"{schema}, hour string", partition_by=("hour",))


def _append_new_messages(
    table: StoredTable, messages_df: DataFrame, partition_expr: Column
) -> list[str]:
    """Deduplicate messages and append the new ones. Return the partitions of all input messages."""
    [partition_col] = table.partition_by
    incoming_df = messages_df.withColumn(partition_col, partition_expr)
    partitions, min_id, max_id = incoming_df.agg(
        collect_set(partition_col), F.min("message_id"), F.max("message_id")
    ).first()
    if partitions:
        # Ids increase over time, so a range filter lets Parquet skip files from earlier batches.
        in_id_range = col("message_id").between(min_id, max_id)
        existing_df = table.read_for_update(partitions).filter(in_id_range)
        new_df = incoming_df.distinct().join(existing_df, "message_id", "left_anti")
        table.append(new_df.hint("rebalance", partition_col))
    return partitions


class MessageIngest(StreamJob):
    """Deduplicate messages, store valid ones as typed samples and quarantine the rest."""

    name = "message_ingest"

    def __init__(self, store: MeterStore):
        super().__init__(store)
        self.samples = _get_daily_table(store, "samples", _SAMPLE_SCHEMA)
        self.rejected = _get_daily_table(
            store,
            "rejected_messages",
            f"{_ENVELOPE_SCHEMA}, payload string, status string",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_messages(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("status") == STATUS_OK
        received_date = clock.date_label("received_at")
        _append_new_messages(
            self.samples, batch_df.filter(is_valid).drop("payload"), received_date
        )
        _append_new_messages(self.rejected, batch_df.filter(~is_valid), received_date)

    def result(self) -> DataFrame:
        """Return all stored messages with their status."""
        return (
            self.samples.read()
            .withColumn("status", lit(STATUS_OK))
            .unionByName(self.rejected.read(), allowMissingColumns=True)
            .select(
                "message_id",
                "device_id",
                "sent_at",
                "status",
                "voltage",
                "current",
                "wattage",
            )
        )


class HourlyReadings(StreamJob):
    """Aggregate samples into hourly readings per meter, routing late samples to a separate table.

    Lateness depends only on each message's ``sent_at`` and ``received_at``, so results are
    independent of batch boundaries. Samples and readings are partitioned by hour, and a batch reads
    and writes only the hours it contains.
    """

    name = "hourly_readings"

    def __init__(self, store: MeterStore, late_after_hours: int = LATE_AFTER_HOURS):
        super().__init__(store)
        self.late_after_hours = late_after_hours
        self.samples = _get_hourly_table(store, "timely_samples", _SAMPLE_SCHEMA)
        self.too_late = _get_daily_table(store, "late_samples", _SAMPLE_SCHEMA)
        self.hours = _get_hourly_table(
            store,
            self.name,
            "device_id string, hour_start timestamp_ntz, sample_count bigint, "
            "avg_wattage double, max_wattage double, kwh double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return extract_valid_samples(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = col("received_at") <= col("sent_at") + clock.hours(
            self.late_after_hours
        )
        _append_new_messages(
            self.too_late, batch_df.filter(~is_on_time), clock.date_label("received_at")
        )
        affected_hours = _append_new_messages(
            self.samples, batch_df.filter(is_on_time), clock.hour_label("sent_at")
        )
        hour_start = clock.hour_start(clock.epoch_hour("sent_at")).alias("hour_start")
        readings_df = (
            self.samples.read(affected_hours)
            .groupBy("device_id", hour_start, "hour")
            .agg(
                count("*").alias("sample_count"),
                exact_mean("wattage").alias("avg_wattage"),
                F.max("wattage").alias("max_wattage"),
            )
            .withColumn("kwh", col("avg_wattage") / 1000)
        )
        self.hours.rewrite(readings_df.hint("rebalance", "hour"))

    def result(self) -> DataFrame:
        return self.hours.read().drop("hour")


class AreaLoad(StreamJob):
    """Aggregate power per area over one-hour sliding windows with a 15-minute slide.

    Samples and windows are partitioned by hour. Each batch recomputes the hourly partitions that
    contain a window overlapping its samples.
    """

    name = "area_load"

    def __init__(self, store: MeterStore, devices: DataFrame):
        super().__init__(store)
        self.areas = extract_meter_areas(devices)
        self.samples = _get_hourly_table(
            store,
            "area_samples",
            "message_id bigint, area string, quarter bigint, wattage double",
        )
        self.windows = _get_hourly_table(
            store,
            self.name,
            "area string, window_start timestamp_ntz, sample_count bigint, "
            "avg_wattage double, max_wattage double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return extract_valid_samples(stream_df).select(
            "message_id",
            "device_id",
            "sent_at",
            "wattage",
            _quarter_hour_index("sent_at").alias("quarter"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        area_samples_df = lookup_join(batch_df, self.areas, ["device_id"])
        _append_new_messages(self.samples, area_samples_df, clock.hour_label("sent_at"))

        # Windows are keyed by their first quarter-hour. The row count is independent of fleet size.
        affected_windows_df = (
            batch_df.select("quarter")
            .distinct()
            .select(_explode_sliding_windows("quarter"))
        )
        window_start = _quarter_hour_start(col("window"))
        affected_hours, next_hours = affected_windows_df.agg(
            collect_set(clock.hour_label(window_start)),
            collect_set(clock.hour_label(window_start + clock.hours(1))),
        ).first()
        windows_df = (
            self.samples.read([*affected_hours, *next_hours])
            .groupBy("area", "quarter")
            .agg(
                count("*").alias("samples"),
                Tally.of("wattage").stored("watts"),
                F.max("wattage").alias("max_wattage"),
            )
            .select("*", _explode_sliding_windows("quarter"))
            .groupBy("area", window_start.alias("window_start"))
            .agg(
                F.sum("samples").alias("sample_count"),
                Tally.merged("watts").value(per=F.sum("samples")).alias("avg_wattage"),
                F.max("max_wattage").alias("max_wattage"),
            )
            .withColumn("hour", clock.hour_label("window_start"))
        )
        self.windows.rewrite(
            windows_df.filter(col("hour").isin(affected_hours)).hint(
                "rebalance", "hour"
            )
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("hour")


def _quarter_hour_index(time_col: str) -> Column:
    """Return a timestamp's 15-minute bucket index, counted from the same origin as ``epoch_hour``."""
    return clock.epoch_hour(time_col) * _QUARTERS_PER_HOUR + floor(
        minute(time_col) / 15
    )


def _explode_sliding_windows(quarter_col: str) -> Column:
    """Explode a quarter-hour into one row for each of the four sliding windows that contain it."""
    last_window = col(quarter_col)
    return explode(sequence(last_window - (_QUARTERS_PER_HOUR - 1), last_window)).alias(
        "window"
    )


def _quarter_hour_start(quarter_index: Column) -> Column:
    return (
        clock.hour_start(lit(0)) + clock.hours(1) / _QUARTERS_PER_HOUR * quarter_index
    )


class LatestMeterState(StreamJob):
    """Maintain the latest sample per meter. A late-arriving older sample never overwrites it."""

    name = "latest_meter_state"

    def __init__(self, store: MeterStore):
        super().__init__(store)
        self.latest = store.table(
            self.name,
            "device_id string, message_id bigint, sent_at timestamp_ntz, "
            "received_at timestamp_ntz, wattage double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return extract_valid_samples(stream_df).drop("voltage", "current")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = self.latest.read_for_update().unionByName(batch_df)
        self.latest.rewrite(
            get_latest_per_key(candidates_df, ["device_id"], ["sent_at", "message_id"])
        )

    def result(self) -> DataFrame:
        return self.latest.read()
