"""Test ties, thresholds and day boundaries against hand-computed results."""

from datetime import date, timedelta

import pytest

from loadledger.operators import coverage, demand, health, register
from loadledger.operators.messages import message_delays, reconcile_messages
from loadledger.sources.payloads import extract_valid_samples
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    create_df,
    make_reading,
    create_readings_df,
    collect_tuples,
)

# Three hours before midnight on the night that DST starts in the session time zone.
START_TIME = parse_timestamp("2021-03-27 21:00")


def hour(offset):
    return START_TIME + timedelta(hours=offset)


def make_hourly_readings(device_id, wattages):
    """Build hourly readings from ``START_TIME``, skipping hours whose wattage is None."""
    return [
        make_reading(device_id, hour(n), w)
        for n, w in enumerate(wattages)
        if w is not None
    ]


def test_stuck_period_spans_midnight_and_gaps_but_not_conflicting_readings(spark):
    rows = make_hourly_readings("stuck", [1, 5, 5, 5, None, 5, 5, 5, 2]) * 2
    rows += make_hourly_readings("disputed", [5] * 9) + [
        make_reading("disputed", hour(4), 6)
    ]
    rows += make_hourly_readings("interrupted", [5, 5, 5, 5, 9, 5, 5, 5])
    stuck_periods_df = health.detect_stuck_meters(create_readings_df(spark, rows))
    assert collect_tuples(stuck_periods_df) == [("stuck", hour(1), hour(7), 6, 5.0)]


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(spark):
    readings_df = create_readings_df(
        spark, make_hourly_readings("A", [100, *[None] * 6, 170, *[None] * 7, 0])
    )
    assert_same_rows(
        coverage.find_reading_gaps(readings_df),
        [("A", hour(1), hour(6), 6), ("A", hour(8), hour(14), 7)],
    )
    interpolated_rows = [("A", hour(n), 100.0 + 10 * n, 0 < n < 7) for n in range(8)]
    estimated_df = coverage.estimate_missing_hours(readings_df)
    assert_same_rows(estimated_df, [*interpolated_rows, ("A", hour(15), 0.0, False)])


def test_power_cap_can_meet_target_exactly_and_shift_peak(spark):
    rows = make_hourly_readings("A", [1000, 450]) + make_hourly_readings(
        "B", [None, 450]
    )
    assert_same_rows(
        demand.compute_fleet_power_cap(create_readings_df(spark, rows)),
        [
            (5, 950, 1000.0, 950.0, 1),
            (10, 900, 1000.0, 900.0, 1),
            (20, 400, 1000.0, 800.0, 2),
        ],
    )
    assert demand.compute_fleet_power_cap(
        create_readings_df(spark, make_hourly_readings("A", [0, -5]))
    ).isEmpty()


def test_duplicates_do_not_affect_peak_tie_breaking(spark):
    # In floating point, 3 * 0.1 / 3 is slightly greater than 0.1.
    rows = make_hourly_readings("A", [0.1]) + [make_reading("A", hour(1), 0.1)] * 3
    assert demand.compute_monthly_load_factor(
        create_readings_df(spark, rows)
    ).first().peak_at == hour(0)


@pytest.mark.parametrize("means", [[0.7] * 21, [0.1] * 7 + [0.7] * 7 + [0.1] * 7])
def test_step_change_picks_earliest_split_on_tie(spark, means):
    rows = [make_reading("A", hour(24 * day), mean) for day, mean in enumerate(means)]
    change = health.detect_consumption_step_change(
        create_readings_df(spark, rows)
    ).first()
    assert (change.change_date, change.days_before, change.days_after) == (
        date(2021, 4, 3),
        7,
        14,
    )


def test_history_skips_noop_updates_and_opens_new_version_after_removal(spark):
    flat_attrs = ("1 Quay", "Flat", None)
    shop_attrs = ("1 Quay", "Shop", 0)
    null_attrs = (None, None, None)
    updates = [
        (1, "A", hour(0), "change", *flat_attrs),
        (3, "A", hour(30), "remove", *null_attrs),
        (2, "A", hour(30), "change", *shop_attrs),
        (4, "A", hour(60), "add", *flat_attrs),
        (5, "never known", hour(0), "remove", *null_attrs),
    ]
    history_df = register.build_device_history(
        create_df(spark, [("A", *flat_attrs)], "devices"),
        create_df(spark, updates, "device_updates"),
    )
    assert_same_rows(
        history_df,
        [("A", 1, None, hour(30), *flat_attrs), ("A", 2, hour(60), None, *flat_attrs)],
    )


def test_message_is_out_of_order_only_if_newer_one_arrived_strictly_earlier(spark):
    received_and_sent = [(2, 2), (2, 0), (5, 1), (6, 2)]
    rows = [
        (n, hour(r), "A", hour(s), None) for n, (r, s) in enumerate(received_and_sent)
    ]
    delays_df = message_delays(create_df(spark, rows * 2, "meter_messages"))
    assert collect_tuples(delays_df) == [("A", 4, 1, 2, 10800.0, 14400.0)]


def test_reconciliation_accepts_difference_of_exactly_25_percent(spark):
    payloads = ['{"wattage":0.875}', '{"wattage":0.876}', '{"wattage":1}']
    rows = [(n, hour(n), "A", hour(n), payload) for n, payload in enumerate(payloads)]
    reconciled_df = reconcile_messages(
        extract_valid_samples(create_df(spark, rows, "meter_messages")),
        create_readings_df(spark, make_hourly_readings("A", [0.7, 0.7])),
    )
    statuses_df = reconciled_df.orderBy("hour_start").select("status")
    assert collect_tuples(statuses_df) == [("agree",), ("differ",), ("missing",)]
