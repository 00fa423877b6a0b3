"""Running totals over the stream of hourly readings, kept in Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions import clock
from loadledger.functions.electrical import total_cost
from loadledger.functions.exact import exact_sum, round_report
from loadledger.operators.anomalies import weekly_anomaly_rates
from loadledger.operators.billing import (
    RATE_COLUMN,
    attach_tariff,
    filter_registered_devices,
)
from loadledger.operators.prepare import clean_readings, prepare_readings
from loadledger.sources.store import MeterStore
from loadledger.streaming.job import StreamJob


class WeeklyAnomalyRates(StreamJob):
    """Maintain the anomaly rate for each ISO week. The state is one row per week."""

    name = "weekly_anomaly_rates"
    output_mode = "complete"

    def __init__(self, store: MeterStore):
        super().__init__(store)
        self.rates = store.table(
            self.name,
            "iso_year int, iso_week int, total_readings bigint, anomaly_count bigint, "
            "anomaly_pct double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return weekly_anomaly_rates(prepare_readings(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rates.overwrite(batch_df)

    def result(self) -> DataFrame:
        return self.rates.read()


class RunningCost(StreamJob):
    """Maintain month-to-date energy and cost for each registered meter.

    The state holds energy per meter, month and rate; cost is computed only on output. Each batch
    emits updated totals for the changed keys rather than increments, so replaying it does not
    double-count charges.
    """

    name = "running_cost"
    output_mode = "update"

    def __init__(self, store: MeterStore, tariffs: DataFrame, devices: DataFrame):
        super().__init__(store)
        self.tariffs = tariffs
        self.devices = devices
        self.energy = store.table(
            self.name,
            f"device_id string, month string, {RATE_COLUMN} double, kwh double, "
            "last_reading timestamp_ntz",
            partition_by=("month",),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            attach_tariff(clean_readings(prepare_readings(stream_df)), self.tariffs)
            .groupBy(
                "device_id", clock.month_start("timestamp").alias("month"), RATE_COLUMN
            )
            .agg(
                exact_sum("kwh").alias("kwh"), F.max("timestamp").alias("last_reading")
            )
            .withColumn("month", clock.month_label("month"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the whole batch is consumed. count() ensures this; a join may not.
        if batch_df.count():
            self.energy.upsert(
                filter_registered_devices(batch_df, self.devices),
                ["device_id", "month", RATE_COLUMN],
            )

    def result(self) -> DataFrame:
        """Return rounded monthly energy and cost for each meter."""
        return (
            self.energy.read()
            .groupBy("device_id", "month")
            .agg(
                round_report(exact_sum("kwh"), 2).alias("total_kwh"),
                round_report(total_cost("kwh", RATE_COLUMN), 2).alias("total_cost_gbp"),
                F.max("last_reading").alias("last_reading"),
            )
        )
