"""Helpers for building small inputs and comparing results."""

import io
import math
import os
import re
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger.operators.prepare import prepare_readings
from loadledger.schemas import INPUT_SCHEMAS


def get_sample_folder(scale: str) -> str:
    """The folder of sample tables at a scale such as ``sf0.01``; without one, skips the test."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    ddl = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def make_reading(
    device_id, time, wattage, is_anomaly=0, voltage=230.0, current=None
) -> tuple:
    """Build an hourly feed row; ``current`` defaults to the wattage divided by 230 V."""
    if current is None:
        current = round(wattage / 230, 4)
    timestamp = parse_timestamp(time) if isinstance(time, str) else time
    return (
        timestamp,
        device_id,
        float(voltage),
        float(current),
        float(wattage),
        is_anomaly,
    )


def create_readings_df(spark: SparkSession, rows) -> DataFrame:
    return prepare_readings(create_df(spark, rows, "readings"))


def get_explicit_partition_counts(df: DataFrame) -> dict[str, int]:
    """Map the keys of each hash shuffle that AQE cannot coalesce to its partition count."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    shuffles = re.findall(
        r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plan.getvalue()
    )
    return {
        re.sub(r"#\d+L?", "", keys): int(num_partitions)
        for keys, num_partitions in shuffles
    }


def generate_hourly_feed(
    spark: SparkSession, num_meters: int, hours: int = 48
) -> DataFrame:
    """Generate a synthetic feed with one reading per meter and hour, starting on 2021-01-31."""
    return spark.range(num_meters * hours).selectExpr(
        f"TIMESTAMP_NTZ '2021-01-31 00:00:00' + INTERVAL 1 HOUR * (id div {num_meters}) AS timestamp",
        f"concat('M', id % {num_meters}) AS device_id",
        "230D AS voltage",
        "1D AS current",
        "double(1 + pmod(hash(id), 1000)) AS wattage",
        "0 AS is_anomaly",
    )


def list_data_files(table, partition_glob: str = "**") -> set[Path]:
    """Return a stored table's Parquet files, optionally limited to partitions matching a glob."""
    return set(Path(table.path).glob(f"{partition_glob}/*.parquet"))


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in _to_arrow(data).columns), strict=True)
    )


def run_duckdb(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error can't change how rows are paired."""
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, folder: str
) -> None:
    """Assert that the column names, types and rows match the statement's output in DuckDB."""
    actual = _to_arrow(result)
    expected = run_duckdb(statement, folder)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
