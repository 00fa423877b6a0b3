"""Test the skew-resistant operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    length,
    spark_partition_id,
    to_date,
    trunc,
    when,
)

from loadledger.operators import skew
from loadledger.operators.baselines import compute_clipped_baselines
from loadledger.operators.coverage import active_meters, build_daily_meter_sketches
from loadledger.operators.graph import find_connected_components
from loadledger.operators.ordering import (
    with_preceding_max,
    with_row_number,
    with_running_total,
)
from loadledger.operators.profiling import union_with_label
from loadledger.operators.quantiles import compute_exact_quantiles
from loadledger.operators.sampling import sample_load_research_panel, sample_readings
from loadledger.queries import consumption, health
from loadledger.sources.dataset import Dataset
from loadledger.sources.files import StoragePath
from loadledger.workspace import RollingCheckpoint
from tests.support import (
    assert_same_rows,
    create_df,
    make_reading,
    create_readings_df,
    session_settings,
    collect_tuples,
)


def test_running_aggregates_carry_across_segments(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for key, size in enumerate([300, 1]):
        values = [rng.randrange(-50, 50) for _ in range(size)]
        for step, value in enumerate(values):
            rows.append((key, step // 17, step, value))
            expected.append(
                (key, step, sum(values[: step + 1]), max(values[:step], default=None))
            )
    steps_df = create_df(
        spark, rows, "key int, segment int, step int, value int"
    ).repartition(5)
    window_kwargs = {"keys": ["key"], "segment": "segment", "order": ["step"]}
    totals_df = with_running_total(steps_df, "total", "value", **window_kwargs)
    result_df = with_preceding_max(totals_df, "top", "value", **window_kwargs)
    assert_same_rows(result_df.select("key", "step", "total", "top"), expected)


@pytest.fixture
def half_copies(spark, monkeypatch):
    """Yield 9000 rows, half with the value 0, with skew thresholds set so that 0 is a hot key."""
    for name, value in {
        "SAMPLED_ROWS": 100,
        "HOT_ROWS": 1000,
        "TIES_PER_BLOCK": 128,
    }.items():
        monkeypatch.setattr(skew, name, value)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield spark.range(0, 9000, 1, 30).select(
            (col("id") * (col("id") % 2)).alias("value")
        )


def get_max_partition_rows(df):
    return max(Counter(collect_tuples(df.select(spark_partition_id()))).values())


def test_balanced_sort_spreads_duplicates_across_partitions(half_copies):
    sorted_df = skew.balanced_sort(half_copies.coalesce(1), ["value"])
    assert get_max_partition_rows(sorted_df) < 2500
    numbered_rows = sorted(collect_tuples(with_row_number(sorted_df, "number")))
    assert numbered_rows == list(
        enumerate([0] * 4500 + list(range(1, 9000, 2)), start=1)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, half_copies, how):
    lookup_df = create_df(
        spark, [(value, -value) for value in range(0, 9000, 3)], "value int, found int"
    )
    joined_df = skew.lookup_join(half_copies, lookup_df, ["value"], how)
    assert get_max_partition_rows(joined_df) < 2500
    assert_same_rows(joined_df, half_copies.join(lookup_df, "value", how))


def test_lookup_join_spreads_each_of_many_hot_keys_across_partitions(
    spark, half_copies
):
    df = spark.range(0, 900_000, 1, 12).select((col("id") % 300).alias("value"))
    lookup_df = spark.range(300).select(col("id").alias("value"))
    joined_df = skew.lookup_join(df, lookup_df, ["value"]).withColumn(
        "task", spark_partition_id()
    )
    key_stats = collect_tuples(
        joined_df.groupBy("value").agg(F.count("*"), count_distinct("task"))
    )
    assert len(key_stats) == 300
    assert all(
        count == 3000 and num_partitions > 1 for _, count, num_partitions in key_stats
    )


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.replace(spark.range(5))
    second_df = checkpoint.replace(first_df.filter("id > 2"))
    assert collect_tuples(second_df.orderBy("id")) == [(3,), (4,)]
    assert not any(StoragePath(spark, file).exists() for file in first_df.inputFiles())


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    groups = [
        [7.25],
        [1.0, 2.0],
        [-5.0] * 40 + [1e9],
        rng.normal(0, 300, 999),
        rng.lognormal(0, 8, 500),
        rng.integers(-2, 3, 64),
    ]
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    probabilities = {
        "least": 0.0,
        "tenth": 0.1,
        "median": 0.5,
        "high": 0.95,
        "greatest": 1.0,
    }
    assert_same_rows(
        compute_exact_quantiles(
            create_df(spark, rows, "key int, value double"),
            ["key"],
            "value",
            probabilities,
        ),
        [
            (
                key,
                len(values),
                *np.quantile(values, list(probabilities.values())).tolist(),
            )
            for key, values in enumerate(groups)
        ],
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    nodes = list(range(700))
    random.Random(2).shuffle(nodes)
    chain = nodes[:400]
    star = nodes[400:698]
    pair = nodes[698:]
    edges = [
        *itertools.pairwise(chain),
        *((node, star[0]) for node in star),
        pair,
        pair[::-1],
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        find_connected_components(create_df(spark, edges, "a int, b int")), expected
    )


def exact_sigma_clip(wattages):
    values = [Fraction(str(wattage)) for wattage in wattages]
    while True:
        mean = sum(values) / len(values)
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            return len(values), len(wattages) - len(values), float(mean), sqrt(variance)
        values = inliers


@pytest.mark.parametrize("largest_array", [100_000, 9], ids=["as arrays", "in passes"])
def test_sigma_clipping_matches_exact_arithmetic(spark, largest_array):
    rng = random.Random(4)
    cases = {
        "single": [5.5],
        "all equal": [1234.56] * 30,
        "all equal and long": [0.1 + 0.2] * 30,
        "exactly three deviations": [1000.01] * 9 + [1000.02],
        "just beyond": [1000.01] * 10 + [1000.02],
        "cascade": [100.0, 101.0] * 20 + [110.0, 200.0, -3000.0, 1e5],
        "skewed": [round(rng.lognormvariate(5, 0.6), 2) for _ in range(400)],
    }
    rows = [
        make_reading(name, "2021-01-01 05:00", w)
        for name, values in cases.items()
        for w in values
    ]
    assert_same_rows(
        compute_clipped_baselines(
            create_readings_df(spark, rows), largest_array=largest_array
        ),
        [(name, 5, *exact_sigma_clip(values)) for name, values in cases.items()],
    )


def test_sampling_is_partition_independent_and_without_replacement(spark):
    rows = [make_reading("A", "2021-01-01", watts) for watts in range(50)]
    sample_df = sample_readings(create_readings_df(spark, rows))
    assert_same_rows(
        sample_df, sample_readings(create_readings_df(spark, rows[::-1]).repartition(7))
    )
    assert len(set(collect_tuples(sample_df))) == 3

    full_sample_df = sample_readings(
        create_readings_df(spark, [rows[0], rows[0], rows[1]]), count=5
    )
    assert sorted(collect_tuples(full_sample_df.select("wattage"))) == [
        (0.0,),
        (0.0,),
        (1.0,),
    ]


def test_sampling_gives_duplicate_rows_equal_probability(spark):
    rows = [make_reading("copy", "2021-01-01", 1)] * 1000
    rows += [make_reading("other", "2021-01-01", watts) for watts in range(2000)]
    readings_df = create_readings_df(spark, rows)
    samples = {str(seed): sample_readings(readings_df, 300, seed) for seed in range(3)}
    device_counts = Counter(
        collect_tuples(union_with_label(samples, "seed").select("device_id"))
    )
    assert device_counts.total() == 900
    assert device_counts["copy",] == pytest.approx(300, abs=45)


def test_panel_samples_ten_percent_of_each_stratum_and_estimates_its_energy(spark):
    stratum_sizes = {"flat": 301, "shop": 10, "unknown": 1}
    meters = [
        (f"{stratum}-{n}", stratum, 100.0 + n)
        for stratum, size in stratum_sizes.items()
        for n in range(size)
    ]
    devices_df = create_df(
        spark,
        [(device_id, None, stratum.upper(), 1) for device_id, stratum, _ in meters],
        "devices",
    )
    rows = [
        make_reading(device_id, "2021-01-01", watts) for device_id, _, watts in meters
    ]
    panel_df = sample_load_research_panel(create_readings_df(spark, rows), devices_df)
    assert_same_rows(
        panel_df,
        sample_load_research_panel(
            create_readings_df(spark, rows[::-1]).repartition(3), devices_df
        ),
    )
    panel_rows = collect_tuples(panel_df)
    for stratum, size in stratum_sizes.items():
        sampled = [
            (weight, kwh)
            for _, row_stratum, weight, kwh in panel_rows
            if row_stratum == stratum
        ]
        energies = np.array(
            [watts / 1000 for _, row_stratum, watts in meters if row_stratum == stratum]
        )
        assert [weight for weight, _ in sampled] == [size / ceil(size / 10)] * ceil(
            size / 10
        )
        error = abs(sum(weight * kwh for weight, kwh in sampled) - energies.sum())
        assert error <= 3 * size * energies.std() / sqrt(len(sampled))


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_approx_wattage_quantiles_stay_within_rank_error_bound(spark, folders, tables):
    normal_df = Dataset(spark, folders[tables]).readings().filter("is_anomaly = 0")
    groups = defaultdict(list)
    for hour, weekday, wattage in collect_tuples(
        normal_df.select("hour_of_day", "day_of_week", "wattage")
    ):
        groups[hour, "Weekend" if weekday >= 5 else "Weekday"].append(wattage)
    quantile_rows = collect_tuples(
        consumption.approx_wattage_quantiles(spark, folders[tables])
    )
    assert len(quantile_rows) == len(groups)
    for hour, day_type, count, *estimates in quantile_rows:
        values = np.sort(groups[hour, day_type])
        assert count == len(values)
        for probability, estimate in zip(
            (0.05, 0.5, 0.95, 0.99), estimates, strict=True
        ):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - probability * count).min() <= 0.001 * count + 1


def test_sketch_counts_are_exact_for_small_fleets(spark, folders):
    readings_df = Dataset(spark, folders["odd"]).readings()
    day = to_date("timestamp")
    periods = {"day": day, "week": trunc(day, "week"), "month": trunc(day, "month")}
    count_exprs = [
        F.count("*"),
        count_distinct("device_id"),
        count_distinct(when(col("is_anomaly") == 1, col("device_id"))),
    ]
    exact_counts = {
        grain: readings_df.groupBy(start.alias("start")).agg(*count_exprs)
        for grain, start in periods.items()
    }
    estimates_df = health.approx_active_meters(spark, folders["odd"])
    assert_same_rows(estimates_df, union_with_label(exact_counts, "grain"))


def test_bounded_size_sketches_approximate_counts_for_large_fleets(spark):
    readings_df = spark.range(300_000).selectExpr(
        "TIMESTAMP_NTZ '2021-03-01 00:00:00' + INTERVAL 1 DAY * (id % 3) AS timestamp",
        "string(id % 200000) AS device_id",
        "0 AS is_anomaly",
    )
    sketches_df = build_daily_meter_sketches(readings_df)
    assert sketches_df.agg(F.max(length("active"))).first()[0] < 140_000
    week_row = active_meters(sketches_df).filter("grain = 'week'").first()
    assert week_row.active_meters == pytest.approx(200_000, rel=0.03)
    assert (week_row.reading_count, week_row.anomalous_meters) == (300_000, 0)
