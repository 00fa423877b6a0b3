"""Storage for the readings, tariff and device register tables under a single root directory."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from loadledger import schemas
from loadledger.functions.clock import month_label
from loadledger.sources.dataset import MeterTables
from loadledger.sources.stored_table import StoredTable
from loadledger.workspace import new_work_folder, temporary_copy

log = logging.getLogger(__name__)

MONTH_COLUMN = "reading_month"
# Name of the metadata file that holds the highest id assigned since the readings were loaded.
LAST_ID = "last_id"

_MAX_LOGGED_ROWS = 20

# Provenance columns for a reading. Only the jobs that need these columns write them.
_PROVENANCE_TYPES = {
    "delivery_id": "bigint",
    "delivered_at": "timestamp_ntz",
    "file_id": "bigint",
    "file_name": "string",
}


def with_month(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add the month column used to partition time series tables."""
    return df.withColumn(MONTH_COLUMN, month_label(time_col))


def with_ids(df: DataFrame, after: int = 0) -> DataFrame:
    """Add a unique ``id`` above ``after`` without a shuffle. Ids are stable only once written."""
    return df.withColumn("id", monotonically_increasing_id() + (after + 1))


def filter_by_months(readings: DataFrame, months: Iterable[str]) -> DataFrame:
    """Filter readings to ``months`` (``yyyy-MM``), with partition pruning for stored readings."""
    monthly_df = readings if MONTH_COLUMN in readings.columns else with_month(readings)
    return monthly_df.filter(monthly_df[MONTH_COLUMN].isin(list(months)))


@dataclass(frozen=True)
class MeterStore:
    """Catalog of the tables under ``root``, with their schemas and partitioning."""

    spark: SparkSession
    root: str

    def table(
        self, name: str, schema: str, partition_by: tuple[str, ...] = ()
    ) -> StoredTable:
        """Return a handle to the named table."""
        return StoredTable(self.spark, f"{self.root}/{name}", schema, partition_by)

    def save(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite the named table with ``df`` and return the data read back from storage."""
        table = self.table(name, df.schema.toNullable().toDDL(), partition_by)
        table.overwrite(df)
        return table.read()

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a job's run diagnostics with :meth:`save` and log the first rows."""
        saved_df = self.save(name, df)
        if log.isEnabledFor(logging.INFO):
            for row in saved_df.take(_MAX_LOGGED_ROWS):
                log.info("%s: %s", name, row.asDict())
        return saved_df

    def monthly_table(
        self, name: str, schema: str, sort_by: tuple[str, ...] = ()
    ) -> StoredTable:
        """Return a handle to a table partitioned by month."""
        path = f"{self.root}/{name}"
        return StoredTable(
            self.spark,
            path,
            f"{schema}, {MONTH_COLUMN} string",
            (MONTH_COLUMN,),
            sort_by,
        )

    @property
    def readings(self) -> StoredTable:
        provenance_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _PROVENANCE_TYPES.items()
        )
        schema = f"id bigint, {schemas.ENRICHED_READINGS_SCHEMA}, {provenance_ddl}"
        return self.monthly_table(
            "readings", schema, sort_by=("device_id", "timestamp")
        )

    @property
    def rejected_readings(self) -> StoredTable:
        schema = f"{schemas.FEED_SCHEMA}, source_file string, bad_record string"
        return self.table("rejected_readings", schema)

    @property
    def loaded_files(self) -> StoredTable:
        """The gateway files already merged into the readings, with the months each one covers."""
        return self.table(
            "loaded_files",
            "file_id bigint, file_name string, delivered_at timestamp_ntz, months array<string>",
        )

    @property
    def tariff_rates(self) -> StoredTable:
        return self.table("tariff_rates", schemas.TARIFF_RATES_SCHEMA)

    @property
    def devices(self) -> StoredTable:
        return self.table("devices", schemas.DEVICES_SCHEMA)

    @property
    def device_records(self) -> StoredTable:
        """The latest record and version for each meter, including deleted meters."""
        schema = f"{schemas.DEVICES_SCHEMA}, changed_at timestamp_ntz, update_id bigint, present boolean"
        return self.table("device_records", schema)

    @contextmanager
    def with_new_ids(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield a temporary copy of ``df`` with ids unused by stored readings. Ids have gaps."""
        last_id_file = self.readings.note(LAST_ID)
        last_id = (
            last_id_file.read_text()
            or self.readings.read_for_update().agg(F.max("id")).first()[0]
            or 0
        )
        with temporary_copy(with_ids(df, after=int(last_id))) as df_with_ids:
            last_id_file.write_text(
                str(df_with_ids.agg(F.max("id")).first()[0] or last_id)
            )
            yield df_with_ids

    def meter_tables(self) -> MeterTables:
        """Read the current readings, tariff rates and devices tables."""
        readings = self.readings.read().drop(*_PROVENANCE_TYPES)
        return MeterTables(readings, self.tariff_rates.read(), self.devices.read())


def create_store(spark: SparkSession, prefix: str) -> MeterStore:
    """Create an empty store in the shared work directory, for runs with no configured location."""
    store = MeterStore(spark, new_work_folder(spark, prefix))
    log.info("storing tables under %s", store.root)
    return store
