"""Standard reports, dashboard datasets and ad-hoc SQL over the three meter tables."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from loadledger.functions import clock
from loadledger.functions.exact import exact_sum
from loadledger.operators import anomalies, billing, consumption, runs
from loadledger.operators.profiling import union_with_label
from loadledger.plans.concurrency import run_concurrently
from loadledger.sources.dataset import MeterTables
from loadledger.sources.splits import small_shuffles, small_splits
from loadledger.sources.store import MeterStore
from loadledger.workspace import cached

# Columns summed into each output's control total, which consumers use to verify completeness.
CONTROL_COLUMNS = {
    "peak_by_hour": ["reading_count"],
    "high_consumption": ["consecutive_hours"],
    "anomaly_by_week": ["anomaly_count"],
    "cost_by_device": ["total_cost_gbp"],
    "load_curve": ["avg_wattage"],
    "anomaly_matrix": [anomalies.week_column(week) for week in anomalies.ALL_WEEKS],
    "cumulative_energy": ["cum_kwh"],
    "device_comparison": ["total_kwh"],
}

# Temp views are session-scoped, so only one statement at a time may register and resolve them.
_TEMP_VIEW_LOCK = threading.Lock()


@contextmanager
def standard_outputs(tables: MeterTables) -> Iterator["StandardOutputs"]:
    """Yield the reports and dashboard datasets for ``tables``, sharing scans where possible.

    Within the context, three small aggregates are lazily cached: by hour of day, by meter and rate,
    and by meter and date. A single aggregate by meter and hour would save a scan, but with a large
    fleet each task sees so few days that partial aggregation would hold nearly a group per reading.

    Run detection does hold one group per high reading, so the context also uses small input splits
    and shuffle partitions: a larger fleet then increases the task count rather than the task size.
    """
    date = clock.reading_date("timestamp").alias("date")
    daily_totals = tables.readings.groupBy(date, "device_id").agg(
        exact_sum(when(col("is_anomaly") == 0, col("kwh"))).alias("daily_kwh"),
        F.sum("is_anomaly").alias("is_anomaly"),
    )
    hourly_totals = consumption.aggregate_hourly_totals(tables.readings)
    energy_by_rate = billing.aggregate_energy_by_rate(
        tables.readings, tables.tariff_rates
    )
    with (
        small_splits(tables.readings.sparkSession),
        small_shuffles(tables.readings),
        cached(hourly_totals),
        cached(energy_by_rate),
        cached(daily_totals),
    ):
        yield StandardOutputs(tables, hourly_totals, energy_by_rate, daily_totals)


class StandardOutputs(NamedTuple):
    """Lazily evaluated reports and dashboard datasets, yielded by :func:`standard_outputs`."""

    tables: MeterTables
    hours: DataFrame
    rates: DataFrame
    days: DataFrame

    def reports(
        self, watts: float = runs.THRESHOLD_W, min_hours: int = runs.MIN_HOURS
    ) -> dict[str, DataFrame]:
        """Return the four standard reports, keyed by name."""
        return {
            "peak_by_hour": consumption.compute_peaks_from_totals(self.hours),
            "high_consumption": runs.high_consumption(
                self.tables.readings, watts, min_hours
            ),
            "anomaly_by_week": anomalies.anomaly_by_week(self.tables.readings),
            "cost_by_device": billing.compute_costs_from_totals(self._device_totals()),
        }

    def dashboard(self) -> dict[str, DataFrame]:
        """Return the four dashboard datasets, keyed by name."""
        days_with_week = self.days.withColumn("iso_week", clock.iso_week("date"))
        daily_energy = self.days.drop("is_anomaly").dropna()
        return {
            "load_curve": consumption.compute_load_curve_from_totals(self.hours),
            "anomaly_matrix": anomalies.anomaly_matrix(days_with_week),
            "cumulative_energy": consumption.with_cumulative_energy(daily_energy),
            "device_comparison": billing.compare_devices_from_totals(
                self._device_totals()
            ),
        }

    def _device_totals(self) -> DataFrame:
        return billing.compute_device_totals(self.rates, self.tables.devices)


def publish(
    store: MeterStore, outputs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each output under its name, preserving row order, and return the stored tables."""
    write_tasks = {name: partial(store.save, name, df) for name, df in outputs.items()}
    return run_concurrently(store.spark, write_tasks)


def compute_control_totals(
    outputs: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Return each output's name, ``row_count`` and ``control_total`` (both 0 if it is empty)."""
    totals = {}
    for name, df in outputs.items():
        control_total = exact_sum(expr(" + ".join(CONTROL_COLUMNS[name])))
        totals[name] = df.agg(
            count("*").alias("row_count"),
            coalesce(control_total, lit(0.0)).alias("control_total"),
        )
    return union_with_label(totals, label_col)


def run_sql(
    tables: MeterTables, statement: str, parameters: dict | None = None
) -> DataFrame:
    """Run Spark SQL over the temp views ``readings``, ``tariff_rates`` and ``devices``.

    ``parameters`` binds the statement's ``:name`` markers. The views remain registered afterwards.
    """
    with _TEMP_VIEW_LOCK:
        for name, df in tables._asdict().items():
            df.createOrReplaceTempView(name)
        return tables.readings.sparkSession.sql(statement, args=parameters)
