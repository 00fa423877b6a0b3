"""Test column functions against Python's decimal arithmetic and datetime results."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from pyspark.sql.functions import lit

from loadledger.functions import clock, labels
from loadledger.functions.columns import is_finite
from loadledger.functions.electrical import derive_current, energy_kwh, total_cost
from loadledger.functions.exact import exact_mean, exact_sum, percent_of, round_report
from tests.support import parse_timestamp, create_df, collect_tuples


def evaluate(spark, expression, rows, schema):
    return [
        value
        for (value,) in collect_tuples(
            create_df(spark, rows, schema).select(expression)
        )
    ]


def round_decimal(value: Decimal, digits: int, mode=ROUND_HALF_UP) -> float:
    return float(value.quantize(Decimal(10) ** -digits, mode))


def test_energy_rounds_half_even_on_decimal_value(spark):
    wattages = [Decimal(units) / 10_000 for units in range(-20_005, 5_000_000, 4_995)]
    actual = evaluate(
        spark, energy_kwh("w"), [(float(w),) for w in wattages], "w double"
    )
    assert actual == [round_decimal(w / 1000, 6, ROUND_HALF_EVEN) for w in wattages]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_means_and_costs_are_exact_regardless_of_partitioning(spark, partitions):
    rng, groups = random.Random(1), defaultdict(list)
    for _ in range(4000):
        groups[rng.randrange(1500)].append(
            Decimal(rng.randrange(-2000, 200_000, 5)) / 100
        )
    rows = [
        (key, float(value), 12.125)
        for key, values in groups.items()
        for value in values
    ]
    result = (
        create_df(spark, rows, "key int, value double, rate double")
        .repartition(partitions)
        .groupBy("key")
        .agg(
            exact_sum("value"),
            round_report(exact_mean("value"), 1),
            round_report(total_cost("value", "rate"), 2),
        )
    )
    assert sorted(collect_tuples(result)) == [
        (
            key,
            float(sum(values)),
            round_decimal(sum(values) / len(values), 1),
            round_decimal(sum(values) * Decimal("12.125") / 100, 2),
        )
        for key, values in sorted(groups.items())
    ]


def test_extreme_values_fall_back_to_floating_point(spark):
    df = create_df(
        spark, [(1, 3e38), (1, 1.0), (2, 1e-9), (2, 2e-9)], "key int, value double"
    )
    totals = df.groupBy("key").agg(exact_sum("value"), total_cost("value", lit(50.0)))
    large_row, small_row = sorted(collect_tuples(totals))
    assert large_row[1:] == pytest.approx((3e38, 1.5e38))
    assert small_row[1] == pytest.approx(3e-9, rel=1e-12)


@pytest.mark.parametrize("partitions", [1, 7])
def test_large_aggregates_preserve_rounding_ties(spark, partitions):
    df = spark.range(0, 3_000_001, 1, partitions).select(
        lit(987_654_321.05).alias("value")
    )
    aggregates = df.agg(exact_sum("value"), round_report(exact_mean("value"), 1))
    assert collect_tuples(aggregates) == [
        (float(Decimal("987654321.05") * 3_000_001), 987_654_321.1)
    ]


def test_percent_of_rounds_half_up_and_returns_null_for_zero_total(spark):
    rows = [(201, 20_000), (1, 3), (0, 0)]
    assert evaluate(spark, percent_of("a", "b"), rows, "a bigint, b bigint") == [
        1.01,
        33.33,
        None,
    ]


def test_derive_current_rounds_exact_quotient(spark):
    rows = [
        (200.01, 200.0),
        (-200.01, 200.0),
        (0.00345, 23.0),
        (5.0, 0.0),
        (nan, 1.0),
        (1.0, inf),
    ]
    actual = evaluate(spark, derive_current("w", "v"), rows, "w double, v double")
    assert actual == [1.0001, -1.0001, 0.0002, None, None, None]


def test_is_finite_rejects_nan_and_infinity_and_propagates_null(spark):
    rows = [(1.0,), (nan,), (inf,), (-inf,), (None,)]
    assert evaluate(spark, is_finite("x"), rows, "x double") == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_calendar_fields_ignore_session_time_zone(spark):
    epoch = parse_timestamp("1970-01-01")
    timestamps = [
        parse_timestamp("2021-03-28 01:30:00.999999"),
        parse_timestamp("2020-10-25 01:30"),
        parse_timestamp("2021-01-03 23:59:59"),
        parse_timestamp("2024-12-30"),
        parse_timestamp("1969-12-31 23:10:00.5"),
    ]
    df = create_df(
        spark,
        [(ts, epoch) for ts in timestamps],
        "t timestamp_ntz, epoch timestamp_ntz",
    )
    actual = df.select(
        clock.hour_of_day("t"),
        clock.day_of_week("t"),
        clock.iso_year("t"),
        clock.iso_week("t"),
        clock.format_timestamp("t"),
        clock.month_label("t"),
        clock.week_start("t"),
        clock.truncate_to_second("t"),
        clock.hour_start(clock.epoch_hour("t")),
        clock.seconds_between("epoch", "t"),
    )
    assert collect_tuples(actual) == [
        (
            ts.hour,
            ts.weekday(),
            *ts.isocalendar()[:2],
            f"{ts:%Y-%m-%d %H:%M:%S}",
            f"{ts:%Y-%m}",
            ts.date() - timedelta(days=ts.weekday()),
            ts.replace(microsecond=0),
            ts.replace(minute=0, second=0, microsecond=0),
            (ts - epoch).total_seconds(),
        )
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (labels.meter_type, {" FLAT ": "flat", "  ": "unknown", None: "unknown"}),
        (
            labels.area_of,
            {"a, b,  Süd ": "Süd", "no comma": None, "a, ": None, None: None},
        ),
        (labels.canonical_id, {" sm-1 ": "SM-1", "é-ß": "é-ß"}),
    ],
)
def test_register_text_is_normalized(spark, function, cases):
    rows = [(text,) for text in cases]
    assert evaluate(spark, function("text"), rows, "text string") == list(
        cases.values()
    )
