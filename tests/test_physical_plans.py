"""Test the physical plan properties that queries need to scale to a large fleet."""

import re

import pytest

from loadledger.operators import billing
from loadledger.plans.loading import prepare_readings_for_storage
from loadledger.plans.reporting import CONTROL_COLUMNS, standard_outputs
from loadledger.queries.catalog import get_all_queries
from loadledger.sources.csv_feed import read_readings_csv, write_readings_csv
from loadledger.sources.dataset import Dataset
from loadledger.sources.payloads import extract_valid_samples
from loadledger.sources.store import filter_by_months
from tests.support import session_settings

QUERIES = get_all_queries()
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def data(spark, folders):
    return Dataset(spark, folders["odd"])


@pytest.fixture
def plan_of(spark, data, capsys):
    """Return a function that gets the physical plan for a DataFrame or query name."""

    def get_plan(query):
        if isinstance(query, str):
            query = QUERIES[query](spark, data.folder)
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            query.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", CONTROL_COLUMNS)
def test_standard_outputs_avoid_cross_joins_single_partitions_and_python_udfs(
    plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan_of(name)
    )


def test_validation_filters_are_pushed_down_to_scan(plan_of):
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan_of("peak_by_hour"))
    assert "EqualTo(is_anomaly,0)" in pushed_filters
    assert "LessThan(wattage,Infinity)" in pushed_filters


def test_run_detection_partitions_windows_by_day_and_avoids_global_sort(plan_of):
    plan = plan_of("high_consumption")
    windows = re.findall(r"windowspecdefinition\((.*?) ASC", plan)
    window_keys = {re.sub(r"#\d+", "", window) for window in windows}
    assert window_keys == {"device_id, date, timestamp", "device_id, date"}
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["high_consumption", "read_readings_csv"])
def test_input_is_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_most_outputs_reuse_cached_aggregates(data, plan_of):
    with standard_outputs(data.meter_tables()) as outputs:
        outputs_by_name = outputs.reports() | outputs.dashboard()
        uncached = {
            name
            for name in outputs_by_name
            if "InMemoryTableScan" not in plan_of(outputs_by_name[name])
        }
    assert uncached == {"high_consumption", "anomaly_by_week"}


def test_rankings_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_of("top_consumers"))


@pytest.mark.parametrize("report", [billing.cost_by_device, billing.priced_readings])
def test_large_register_is_not_broadcast(spark, data, plan_of, report):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in plan_of(report(*data.meter_tables()))


def test_filters_do_not_reevaluate_parsing_expressions(data, plan_of):
    for query in (
        "read_readings_csv",
        extract_valid_samples(data.table("meter_messages")),
    ):
        parsing_nodes = re.findall(r".*(?:RLIKE|from_json|split\().*", plan_of(query))
        assert parsing_nodes and not any("- Filter" in node for node in parsing_nodes)


def test_csv_parser_codegen_fits_jit_method_size_limit(spark, data, tmp_path, capsys):
    write_readings_csv(data.table("readings"), str(tmp_path / "feed"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        prepare_readings_for_storage(
            read_readings_csv(spark, str(tmp_path / "feed"))
        ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


def test_month_filter_prunes_partitions(data, store, plan_of):
    store.readings.overwrite(prepare_readings_for_storage(data.table("readings")))
    plan = plan_of(filter_by_months(store.meter_tables().readings, ["2021-01"]))
    assert re.search(r"PartitionFilters: \[[^\]]*= 2021-01", plan)
