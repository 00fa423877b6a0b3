"""Test that fitting a larger price trial increases the partition count, not the partition size."""

import pytest

from loadledger.models import elasticity
from tests.support import create_df, generate_hourly_feed, get_explicit_partition_counts


def test_partition_count_scales_linearly_with_meter_count(spark, monkeypatch):
    monkeypatch.setattr(elasticity, "materialize", lambda df: df)
    tariffs_df = create_df(spark, [("flat", 0, 24, 10.0)], "tariff_rates")
    changes_df = create_df(spark, [], "tariff_changes")
    small_counts, large_counts = (
        get_explicit_partition_counts(
            elasticity.price_elasticity(
                generate_hourly_feed(spark, num_meters), tariffs_df, changes_df
            )
        )
        for num_meters in (10**7, 10**8)
    )
    for keys in ("device_id, clock_hour", "device_id"):
        assert large_counts[keys] == pytest.approx(10 * small_counts[keys], abs=10)
