"""Interval-based alerts for sustained high consumption and inactive meters.

Both jobs aggregate each micro-batch into one span per meter and hour, then merge these with the
stored spans. A late row can therefore extend a span or merge two, and duplicates have no effect.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, explode, lead, lit

from loadledger.functions import clock
from loadledger.operators.prepare import clean_readings, filter_complete_readings
from loadledger.operators.runs import MIN_HOURS, THRESHOLD_W
from loadledger.operators.spans import merge_spans
from loadledger.sources.store import MeterStore
from loadledger.streaming.job import StreamJob
from loadledger.workspace import temporary_copy

_SPAN_SCHEMA = "device_id string, span_start timestamp_ntz, span_end timestamp_ntz"


def _aggregate_hourly_spans(
    df: DataFrame, time_col: str, *agg_exprs: Column
) -> DataFrame:
    return (
        df.groupBy("device_id", clock.epoch_hour(time_col).alias("clock_hour"))
        .agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_end"),
            *agg_exprs,
        )
        .drop("clock_hour")
    )


class HighConsumptionAlerts(StreamJob):
    """Alert when a meter's high readings, at most an hour apart, cover at least ``min_hours`` hours.

    Episodes are partitioned by their start and end dates, such as ``2021-01-31_2021-02-01``, so the
    partition values alone determine which partitions a batch can affect.
    """

    name = "high_consumption_alerts"

    def __init__(
        self, store: MeterStore, watts: float = THRESHOLD_W, min_hours: int = MIN_HOURS
    ):
        super().__init__(store)
        self.watts = watts
        self.min_hours = min_hours
        self.episodes = store.table(
            "high_consumption_episodes",
            f"{_SPAN_SCHEMA}, max_wattage double, dates string",
            partition_by=("dates",),
        )
        self.alerts = store.table(
            self.name,
            "device_id string, window_start timestamp_ntz, window_end timestamp_ntz, "
            "hours bigint, max_wattage double, dates string",
            partition_by=("dates",),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        high_usage_df = clean_readings(filter_complete_readings(stream_df)).filter(
            col("wattage") > self.watts
        )
        return high_usage_df.select(
            "device_id", "timestamp", col("wattage").alias("max_wattage")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        one_hour = clock.hours(1)
        date_bounds = (
            clock.date_label(col("timestamp") + offset * one_hour) for offset in (-1, 1)
        )
        dates = self.episodes.partitions_of(
            batch_df.select(explode(array(*date_bounds)).alias("dates"))
        )
        self.episodes.recover()
        affected_partitions = self._partitions_covering(dates)
        existing_df = self.episodes.read(affected_partitions)
        device_ids_df = batch_df.select("device_id").distinct()
        max_wattage = F.max("max_wattage").alias("max_wattage")
        spans_df = existing_df.join(
            device_ids_df, "device_id", "left_semi"
        ).unionByName(
            _aggregate_hourly_spans(batch_df, "timestamp", max_wattage),
            allowMissingColumns=True,
        )
        date_range = concat_ws(
            "_", clock.date_label("span_start"), clock.date_label("span_end")
        )
        merged_df = merge_spans(
            spans_df, ["device_id"], one_hour, max_wattage
        ).withColumn("dates", date_range)
        episodes_df = merged_df.unionByName(
            existing_df.join(device_ids_df, "device_id", "left_anti")
        )
        with (
            temporary_copy(episodes_df) as checkpoint_df,
            self.episodes.staged(
                checkpoint_df.hint("rebalance", "dates")
            ) as staged_episodes,
            self.alerts.staged(
                self._alerts_among(checkpoint_df).hint("rebalance", "dates")
            ) as staged_alerts,
        ):
            alerts_write = (self.alerts, staged_alerts.path, affected_partitions)
            self.episodes.replace_partitions_by(
                staged_episodes.path, affected_partitions, alerts_write
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("dates")

    def _partitions_covering(self, dates: list[str]) -> list[str]:
        date_ranges = {
            partition: partition.split("_") for partition in self.episodes.partitions()
        }
        return [
            partition
            for partition, (start_date, end_date) in date_ranges.items()
            if any(start_date <= date <= end_date for date in dates)
        ]

    def _alerts_among(self, episodes_df: DataFrame) -> DataFrame:
        # Readings at most an hour apart never skip an hour, so the endpoints determine the count.
        hour_count = clock.epoch_hour("span_end") - clock.epoch_hour("span_start") + 1
        return (
            episodes_df.withColumn("hours", hour_count)
            .filter(col("hours") >= self.min_hours)
            .withColumnsRenamed(
                {"span_start": "window_start", "span_end": "window_end"}
            )
        )


class SilentMeters(StreamJob):
    """Record periods when a meter sends nothing for over an hour, closing each when it resumes.

    The current time is broker time: the latest ``received_at`` of any message. Each activity span
    is stored with the start of the meter's next span and partitioned by that date, or ``open`` if
    there is none. A message can only affect spans whose successor starts after it, so earlier
    partitions are not rewritten.
    """

    name = "silent_meters"

    # Sorts lexicographically after every date.
    _OPEN = "open"

    def __init__(self, store: MeterStore):
        super().__init__(store)
        self.activity = store.table(
            "meter_activity",
            f"{_SPAN_SCHEMA}, next_start timestamp_ntz, resumed string",
            partition_by=("resumed",),
        )
        self.silences = store.table(
            self.name,
            "device_id string, silent_from timestamp_ntz, silent_until timestamp_ntz, "
            "resumed string",
            partition_by=("resumed",),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Keep messages with a null device_id, because they also advance broker time.
        return stream_df.select("device_id", "received_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        min_date = batch_df.agg(clock.date_label(F.min("received_at"))).first()[0]
        if min_date is None:
            return
        self.activity.recover()
        affected_partitions = self._partitions_since(min_date)
        spans_df = self.activity.read(affected_partitions).unionByName(
            _aggregate_hourly_spans(batch_df, "received_at"), allowMissingColumns=True
        )
        device_window = Window.partitionBy("device_id").orderBy("span_start")
        activity_df = (
            merge_spans(spans_df, ["device_id"], clock.hours(1))
            .withColumn("next_start", lead("span_start").over(device_window))
            .withColumn(
                "resumed", coalesce(clock.date_label("next_start"), lit(self._OPEN))
            )
        )
        self.activity.rewrite(activity_df, affected_partitions)

        affected_partitions = self._partitions_since(min_date)
        self.silences.rewrite(
            _find_inactive_periods(self.activity.read(affected_partitions)),
            affected_partitions,
        )

    def result(self) -> DataFrame:
        return self.silences.read().drop("resumed")

    def _partitions_since(self, date: str) -> list[str]:
        existing_partitions = {*self.activity.partitions(), *self.silences.partitions()}
        return sorted(
            partition for partition in existing_partitions if partition >= date
        )


def _find_inactive_periods(activity_df: DataFrame) -> DataFrame:
    """Return the gap after each span. The gap after a meter's last span must exceed an hour."""
    broker_time = activity_df.agg(F.max("span_end")).scalar()
    is_timed_out = col("span_end") + clock.hours(1) < broker_time
    return activity_df.filter(
        col("device_id").isNotNull() & is_timed_out
    ).withColumnsRenamed({"span_end": "silent_from", "next_start": "silent_until"})
