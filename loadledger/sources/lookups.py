"""Build the tariff and register lookup tables from a DataFrame or from Python rows."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadledger.schemas import DEVICE_TYPES, TARIFF_TYPES

# The default time-of-use tariff: tier, start hour, end hour (exclusive), pence per kWh.
DEFAULT_TARIFF = (
    ("off_peak_night", 0, 7, 8.5),
    ("standard", 7, 16, 24.0),
    ("peak_evening", 16, 20, 35.5),
    ("standard_late", 20, 24, 24.0),
)

_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}

LookupSource = DataFrame | Iterable[Sequence]


def _build_lookup_table(
    spark: SparkSession, source: LookupSource, column_types: Mapping[str, str]
) -> DataFrame:
    if isinstance(source, DataFrame):
        return source.select(
            *(col(name).cast(data_type) for name, data_type in column_types.items())
        )
    # Spark has size statistics for an Arrow table, so it can broadcast it automatically.
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    records = [dict(zip(column_types, row, strict=True)) for row in source]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def load_tariffs(
    spark: SparkSession, source: LookupSource = DEFAULT_TARIFF
) -> DataFrame:
    """Build the tariff table from rows of tier name, start hour, end hour and pence per kWh."""
    return _build_lookup_table(spark, source, TARIFF_TYPES)


def load_devices(spark: SparkSession, source: LookupSource) -> DataFrame:
    """Build the register from rows of device id, location, property type and occupants."""
    return _build_lookup_table(spark, source, DEVICE_TYPES)
