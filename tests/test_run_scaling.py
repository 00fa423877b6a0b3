"""Test that the longest runs are found without shuffling a hot meter into a single partition."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import desc

from loadledger.operators import runs
from tests.support import (
    parse_timestamp,
    generate_hourly_feed,
    make_reading,
    create_readings_df,
    get_explicit_partition_counts,
    collect_tuples,
)


@pytest.fixture
def busy_meter(spark):
    """Return six days of readings with many short runs, ties and duplicate timestamps.

    Day 3 is entirely above the threshold and day 5 is entirely below it.
    """
    rng, rows = random.Random(3), []
    for day, high_probability in enumerate([0.7, 0.7, 1, 0.7, 0, 0.7]):
        for minute in rng.choices(range(0, 1440, 2), k=700):
            ts = parse_timestamp("2021-02-01") + timedelta(days=day, minutes=minute)
            rows.append(
                make_reading(
                    "A", ts, rng.randrange(99) + 801 * (rng.random() < high_probability)
                )
            )
    return create_readings_df(spark, rows)


@pytest.mark.parametrize(("min_hours", "limit"), [(3, 1), (3, 20), (1, 5000)])
def test_longest_runs_match_top_n_of_full_ranking(busy_meter, min_hours, limit):
    all_runs = runs.summarize_runs(
        runs.flag_over_threshold(busy_meter), min_hours
    ).drop("run_grp")
    ranked = collect_tuples(all_runs.orderBy(desc("consecutive_hours"), "window_start"))
    assert (
        collect_tuples(runs.high_consumption(busy_meter, 800, min_hours, limit))
        == ranked[:limit]
    )


def test_candidate_runs_are_bounded_per_day(busy_meter):
    flagged = runs.flag_over_threshold(busy_meter)
    assert (
        runs._find_top_run_candidates(flagged, 3, 5).count()
        <= 6 * 7
        < runs.summarize_runs(flagged).count()
    )


def test_partition_count_scales_linearly_with_meter_count(spark):
    small_counts, large_counts = (
        get_explicit_partition_counts(
            runs.high_consumption(generate_hourly_feed(spark, num_meters))
        )
        for num_meters in (10**7, 10**8)
    )
    for partition_keys in ("device_id, date", "device_id"):
        assert large_counts[partition_keys] == pytest.approx(
            10 * small_counts[partition_keys], abs=10
        )
