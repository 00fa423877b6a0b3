"""Test large-table code paths on small data by disabling broadcast joins and forcing salting."""

from contextlib import contextmanager

import pytest

from loadledger.operators import quantiles, skew
from loadledger.queries.catalog import get_all_queries
from loadledger.queries.definitions import get_sql_definition
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    session_settings,
    collect_tuples,
)


@contextmanager
def every_repeated_key_hot(spark, monkeypatch):
    for setting in ("HOT_ROWS", "TIES_PER_BLOCK"):
        monkeypatch.setattr(skew, setting, 3)
    monkeypatch.setattr(quantiles, "HOT_ARRAYS", 2)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "8000",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_kinds",
        "assign_row_ids",
        "energy_by_property_history",
        "export_merged_feed",
        "label_runs",
        "message_delays",
        "meter_baseload",
        "outage_groups",
        "priced_readings",
        "rebill_corrections",
        "refresh_daily_energy",
        "replace_resent_files",
        "stream_area_load",
        "upsert_late_readings",
    ],
)
def test_salting_hot_keys_preserves_results(spark, folders, monkeypatch, name):
    with every_repeated_key_hot(spark, monkeypatch):
        result = get_all_queries()[name](spark, folders["odd"])
        assert_matches_sql(result, get_sql_definition(name), folders["odd"])


def test_theft_ranking_salts_hot_keys(spark, folders, monkeypatch):
    query = get_all_queries()["theft_suspect_ranking"]
    expected = collect_tuples(query(spark, folders["odd"]))
    detected_keys = []
    find_hot_keys = skew._hot_keys
    monkeypatch.setattr(
        skew,
        "_hot_keys",
        lambda *args: detected_keys.append(find_hot_keys(*args)) or detected_keys[-1],
    )
    with every_repeated_key_hot(spark, monkeypatch):
        assert_same_rows(query(spark, folders["odd"]), expected)
    assert any(detected_keys)
