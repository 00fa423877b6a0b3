"""Test that most readings avoid a shuffle even when the corrections are too large to broadcast."""

import pytest

from loadledger.operators import exclusion
from loadledger.operators.corrections import READING_KEY, apply_corrections
from tests.support import (
    assert_same_rows,
    create_df,
    generate_hourly_feed,
    make_reading,
    session_settings,
)


@pytest.mark.parametrize("words", [10**6, 1], ids=["roomy filter", "full filter"])
def test_shuffles_only_readings_that_may_match_a_correction(spark, monkeypatch, words):
    join_inputs = []
    original_join = exclusion.lookup_join
    monkeypatch.setattr(exclusion, "MOST_FILTER_WORDS", words)
    monkeypatch.setattr(
        exclusion,
        "lookup_join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    feed_df = generate_hourly_feed(spark, 100)
    null_key_df = create_df(
        spark,
        [make_reading(None, "2021-02-01", 1), make_reading("M1", None, 1)],
        "readings",
    )
    readings_df = feed_df.union(feed_df).union(null_key_df)
    corrections_df = feed_df.filter("wattage <= 30").union(null_key_df)
    expected_df = readings_df.join(
        corrections_df, READING_KEY, "left_anti"
    ).unionByName(corrections_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(apply_corrections(readings_df, corrections_df), expected_df)
    shuffled_fraction = join_inputs[0].count() / readings_df.count()
    assert shuffled_fraction < 0.06 if words > 1 else shuffled_fraction > 0.9
