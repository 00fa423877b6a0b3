"""Read input tables from a directory of Parquet files or directories named ``<name>.parquet``."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators.prepare import prepare_readings
from loadledger.schemas import INPUT_SCHEMAS
from loadledger.sources.files import StoragePath

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 32 * 2**30


class MeterTables(NamedTuple):
    """The three input tables of the standard reports."""

    readings: DataFrame
    tariff_rates: DataFrame
    devices: DataFrame


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in ``folder`` using their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        path = f"{self.folder}/{name}.parquet"
        if StoragePath(self.spark, path).is_file():
            # The file stream source needs a directory or a glob, so pass a single file as a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)

    def readings(self) -> DataFrame:
        """Return the complete rows of the hourly feed, enriched with derived columns."""
        return prepare_readings(self.table("readings"))

    def meter_tables(self) -> MeterTables:
        """Return the prepared readings, the tariff and the register."""
        return MeterTables(
            self.readings(), self.table("tariff_rates"), self.table("devices")
        )
