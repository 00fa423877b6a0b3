"""Tests for the standard reports, using twelve readings with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from loadledger.operators import anomalies, billing, consumption, runs
from loadledger.operators.profiling import profile_readings
from loadledger.operators.tariffs import audit_plans, cheapest_plan
from loadledger.plans.reporting import run_sql
from loadledger.sources.dataset import MeterTables
from loadledger.sources.lookups import load_devices, load_tariffs
from tests.odd_tables import TARIFF_PLANS
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    create_df,
    make_reading,
    create_readings_df,
    collect_tuples,
)

READINGS = [
    make_reading("A", "2024-01-05 15:00", 900),
    make_reading("A", "2024-01-05 16:00", 1000),
    make_reading("A", "2024-01-05 17:00", 1100),
    make_reading("A", "2024-01-05 18:00", 800),
    make_reading("A", "2024-01-05 19:00", 850),
    make_reading("A", "2024-01-05 20:00", 950),
    make_reading("B", "2024-01-07 22:00", 820),
    make_reading("B", "2024-01-07 23:00", 20, is_anomaly=1),
    make_reading("B", "2024-01-08 00:00", 840),
    make_reading("B", "2024-01-08 06:00", 860),
    make_reading("B", "2024-01-08 07:00", 100),
    make_reading("unregistered", "2024-01-08 07:00", 500),
]
EXPECTED_RUN_A = (
    "A",
    parse_timestamp("2024-01-05 15:00"),
    parse_timestamp("2024-01-05 17:00"),
    3,
    1000.0,
    1100.0,
)
EXPECTED_RUN_B = (
    "B",
    parse_timestamp("2024-01-07 22:00"),
    parse_timestamp("2024-01-08 06:00"),
    3,
    840.0,
    860.0,
)


@pytest.fixture(scope="module")
def tables(spark):
    devices = load_devices(
        spark, [("A", "1 Quay", "Flat", 1), ("B", "2 Quay", None, 3)]
    )
    return MeterTables(
        create_readings_df(spark, READINGS), load_tariffs(spark), devices
    )


def test_peak_by_hour_excludes_anomalies(tables):
    rows_by_hour = {
        row[0]: row for row in collect_tuples(consumption.peak_by_hour(tables.readings))
    }
    assert list(rows_by_hour) == [0, 6, 7, 15, 16, 17, 18, 19, 20, 22]
    assert rows_by_hour[7] == (7, 300.0, 500.0, 300.0, 2)


def test_load_curve_separates_weekends(tables):
    curve = collect_tuples(consumption.load_curve(tables.readings))
    assert len(curve) == 10
    assert [row for row in curve if row[1] == "Weekend"] == [(22, "Weekend", 820.0)]


def test_runs_span_gaps_and_anomalies_unless_strict(tables):
    assert collect_tuples(runs.high_consumption(tables.readings)) == [
        EXPECTED_RUN_A,
        EXPECTED_RUN_B,
    ]
    assert collect_tuples(runs.high_consumption(tables.readings, strict=True)) == [
        EXPECTED_RUN_A
    ]


def test_run_thresholds_are_configurable(tables):
    longest_run = runs.high_consumption(
        tables.readings, watts=799, min_hours=1, limit=1
    )
    assert collect_tuples(longest_run) == [
        ("A", EXPECTED_RUN_A[1], parse_timestamp("2024-01-05 20:00"), 6, 933.3, 1100.0)
    ]


def test_low_reading_with_tied_timestamp_starts_new_run(spark):
    rows = [make_reading("A", "2024-01-01 00:00", 900)]
    rows += [make_reading("A", "2024-01-02 00:00", watts) for watts in (901, 100)]
    labelled = runs.label_runs(
        runs.flag_over_threshold(create_readings_df(spark, rows))
    )
    assert_same_rows(
        labelled.select("wattage", "run_grp"), [(900.0, 0), (901.0, 1), (100.0, 1)]
    )


def test_run_limit_breaks_length_ties_by_start_time(spark):
    start = parse_timestamp("2024-01-01")
    rows = [
        make_reading("A", start + timedelta(hours=h), 100 if h % 4 == 3 else 900)
        for h in range(84)
    ]
    report = runs.high_consumption(create_readings_df(spark, rows)).select(
        "window_start"
    )
    assert collect_tuples(report) == [
        (start + timedelta(hours=4 * run),) for run in range(20)
    ]


def test_weekly_anomalies(tables):
    assert collect_tuples(anomalies.anomaly_by_week(tables.readings)) == [
        (1, 8, 1, 12.5),
        (2, 4, 0, 0.0),
    ]
    matrix = anomalies.anomaly_matrix(tables.readings, weeks=None)
    assert matrix.columns == ["device_id", "w01", "w02"]
    assert_same_rows(matrix, [("A", 0, 0), ("B", 1, 0), ("unregistered", 0, 0)])


def test_weeks_are_grouped_across_years_unless_by_year_is_set(spark):
    rows = [
        make_reading("A", "2024-01-01", 1),
        make_reading("A", "2024-12-30", 1, is_anomaly=1),
    ]
    readings = create_readings_df(spark, rows)
    assert collect_tuples(anomalies.anomaly_by_week(readings)) == [(1, 2, 1, 50.0)]
    assert collect_tuples(anomalies.anomaly_by_week(readings, by_year=True)) == [
        (2024, 1, 1, 0, 0.0),
        (2025, 1, 1, 1, 100.0),
    ]
    by_meter = anomalies.anomalies_by_device_week(readings, by_year=True)
    assert collect_tuples(by_meter) == [("A", 2024, 1, 0), ("A", 2025, 1, 1)]


def test_costs_include_only_registered_meters(tables):
    assert collect_tuples(billing.cost_by_device(*tables)) == [
        ("A", "Flat", 5.6, 1.78, 31.67),
        ("B", None, 2.62, 0.37, 16.25),
    ]
    assert collect_tuples(billing.device_comparison(*tables)) == [
        ("A", "Flat", 5.6, 1.78, "A\n(Flat)"),
        ("B", None, 2.6, 0.37, "B\n(None)"),
    ]


def test_cumulative_energy(tables):
    assert_same_rows(
        consumption.compute_cumulative_energy(tables.readings),
        [
            (date(2024, 1, 5), "A", 5.6, 5.6),
            (date(2024, 1, 7), "B", 0.82, 0.82),
            (date(2024, 1, 8), "B", 1.8, 2.62),
            (date(2024, 1, 8), "unregistered", 0.5, 0.5),
        ],
    )


def test_profile(tables):
    assert collect_tuples(profile_readings(tables.readings)) == [
        (
            12,
            parse_timestamp("2024-01-05 15:00"),
            parse_timestamp("2024-01-08 07:00"),
            1,
            8.33,
            728.3,
            1100.0,
        )
    ]


def test_run_sql_exposes_all_tables_and_binds_parameters(tables):
    statement = """
        SELECT location, tier_name FROM readings JOIN devices USING (device_id)
        JOIN tariff_rates ON hour_of_day = start_hour WHERE kwh = :kwh
    """
    assert collect_tuples(run_sql(tables, statement, {"kwh": 1.0})) == [
        ("1 Quay", "peak_evening")
    ]


def test_plan_audit_reports_missing_and_overlapping_hours(spark):
    invalid_plans = audit_plans(create_df(spark, TARIFF_PLANS, "tariff_plans")).filter(
        "NOT sound"
    )
    assert_same_rows(
        invalid_plans, [("gap", False, [23], []), ("twice", False, [], list(range(24)))]
    )


def test_cheapest_plan_retains_meters_without_applicable_tariff_or_plan(spark, tables):
    plans = create_df(spark, [("gap", "most", 0, 23, 1.0)], "tariff_plans")
    cheapest_plans = cheapest_plan(
        tables.readings, plans, load_tariffs(spark, []), tables.devices
    )
    assert_same_rows(
        cheapest_plans, [("A", 0.0, None, None, None), ("B", 0.0, None, None, None)]
    )
