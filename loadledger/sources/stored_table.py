"""A Parquet-backed table that supports overwrite, append and upsert.

Data is stored as plain Parquet in Spark's standard directory layout, so any tool can read it. A
table supports only one writer at a time.

Each change is fully written to a staging directory, recorded as a pending commit, and then applied.
A failure before the commit is recorded leaves the existing data intact. After that point, reads
fail until the next writer completes the commit, so readers never see a partial write.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, regexp_extract
from pyspark.sql.types import StructType

from loadledger.sources.files import StoragePath
from loadledger.sources.splits import small_splits
from loadledger.workspace import temporary_copy

_EMPTIED_MARKER = "_emptied"
_OVERWRITTEN_MARKER = "_overwritten"


class IncompleteTableError(RuntimeError):
    """Raised when a commit to the table is in progress or was interrupted."""


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path``. "Partitions" are the values of the first ``partition_by`` column.

    Partition values must be strings that need no escaping in a path, such as dates. Columns are
    matched to ``schema`` by name, and missing columns are read back as null. Rows within each file
    are sorted by ``sort_by``, which lets Parquet skip row groups.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return self._at(self.path).exists()

    def is_complete(self) -> bool:
        """Return whether the table is fully written and has no pending commit."""
        return (
            self._at(f"{self.path}/_SUCCESS").exists()
            and not self.note("pending").read_text()
        )

    def partitions(self) -> list[str]:
        """List the table's existing partition values."""
        if not self.partition_by:
            return []
        prefix = f"{self.partition_by[0]}="
        names = self._at(self.path).child_names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``. They are time-based, so there are few."""
        return sorted(
            row[0] for row in df.select(self.partition_by[0]).distinct().collect()
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """The whole table or some partitions. A table that was never written is empty."""
        if self.note("pending").read_text():
            raise IncompleteTableError(
                f"{self.path} is being changed; if no job runs, rerun it"
            )
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            # Pass explicit partition paths so Spark doesn't list the files of other partitions.
            paths = [
                self._folder(value)
                for value in self.partitions()
                if value in partitions
            ]
        if not paths:
            return self._no_rows()
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return (
            df.select(*StructType.fromDDL(self.schema).names)
            if self.partition_by
            else df
        )

    def read_for_update(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Run :meth:`recover`, then :meth:`read`. For use by the table's writer only."""
        self.recover()
        return self.read(partitions)

    def file_counts(self) -> DataFrame:
        """Return the number of data ``files`` and their total ``bytes`` for each partition."""
        partition_col = self.partition_by[0]
        reader = self.spark.read.format("binaryFile")
        files_df = reader.load(
            [self.path] if self.exists() else [], recursiveFileLookup=True
        )
        return files_df.groupBy(
            regexp_extract("path", f".*/{partition_col}=([^/]*)/", 1).alias(
                partition_col
            )
        ).agg(count("*").alias("files"), F.sum("length").alias("bytes"))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        with self.staged(df) as staged_table:
            self.replace_by(staged_table.path)

    def clear(self) -> None:
        """Truncate the table."""
        if self.exists():
            self.overwrite(self._no_rows())

    def append(self, df: DataFrame, batch: tuple[str, int] | None = None) -> None:
        """Append ``df``, unless ``batch`` (stream name, batch id) was that stream's last commit."""
        self.recover()
        batch_ids = {} if batch is None else {batch[0]: str(batch[1])}
        if any(
            self.note(stream_name).read_text() == batch_id
            for stream_name, batch_id in batch_ids.items()
        ):
            return
        with self.staged(df) as staged_table:
            self._commit({"staged": staged_table.path, "notes": batch_ids})

    def rewrite(self, df: DataFrame, partitions: Sequence[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``.

        ``df`` may be derived from those partitions. An unpartitioned table is fully overwritten.
        """
        if not self.partition_by:
            self.overwrite(df)
            return
        with self.staged(df) as staged_table:
            self.replace_partitions_by(staged_table.path, partitions)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows that match on ``keys`` and inserting the rest.

        A key must always map to the same partition, because only the partitions present in ``df``
        are read and written.
        """
        with temporary_copy(df) as updates_df:
            partitions = self.partitions_of(updates_df)
            unchanged_df = self.read_for_update(partitions).join(
                updates_df, list(keys), "left_anti"
            )
            self.rewrite(unchanged_df.unionByName(updates_df), partitions)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator["StoredTable"]:
        """Write ``df`` to a staging table with the same layout and yield it to validate and commit."""
        self.recover()
        staged_table = replace(self, path=f"{self.path}.staged/{uuid.uuid4().hex}")
        try:
            with small_splits(df.sparkSession) if self.sort_by else nullcontext():
                self._writer(df, "static").parquet(
                    staged_table.path, mode="errorifexists"
                )
            yield staged_table
        finally:
            if not self._promise(staged_table.path).read_text():
                self._at(staged_table.path).remove_folder()

    def replace_by(self, staged_path: str) -> None:
        """Replace the whole table by moving in the files from a :meth:`staged` directory."""
        self._commit({"staged": staged_path, "whole": True})

    def replace_partitions_by(
        self,
        staged_path: str,
        partitions: Sequence[str],
        *other_writes: tuple["StoredTable", str, Sequence[str]],
    ) -> None:
        """Overwrite partitions as :meth:`rewrite` does, from a :meth:`staged` directory.

        ``other_writes`` are (table, staged path, partitions) tuples to include in the same commit.
        After a failure, either no change is applied or this table's next writer completes them all.
        """
        other_changes = [
            {
                "table": [table.path, table.schema, table.partition_by],
                **table._change(*change_args),
            }
            for table, *change_args in other_writes
        ]
        self._commit(self._change(staged_path, partitions) | {"others": other_changes})

    def recover(self) -> None:
        """Complete the pending commit, if there is one."""
        pending_file = self.note("pending")
        if change_json := pending_file.read_text():
            self._apply(json.loads(change_json))
            pending_file.write_text("")

    def note(self, name: str) -> StoragePath:
        """Return the path of a sidecar metadata file, used to persist writer state between runs."""
        return self._at(f"{self.path}.staged/{name}.json")

    def _change(self, staged_path: str, partitions: Sequence[str]) -> dict:
        """Build a commit record. Moving files is enough if they replace all partitions or none."""
        existing = set(self.partitions())
        replaced = existing.intersection(
            [*partitions, *replace(self, path=staged_path).partitions()]
        )
        if replaced and replaced == existing:
            return {"staged": staged_path, "whole": True}
        return {"staged": staged_path, "partitions": sorted(replaced)}

    def _commit(self, change: dict) -> None:
        """Record a change as pending and apply it. A new table needs only one move, so no record."""
        self.recover()
        if not (self.exists() or change.get("others") or change.get("notes")):
            self._at(change["staged"]).move_to(self._at(self.path))
            return
        retention_markers = [
            self._promise(entry["staged"])
            for entry in (change, *change.get("others", []))
        ]
        for marker in retention_markers:
            marker.write_text(self.path)
        self.note("pending").write_text(json.dumps(change))
        self.recover()
        for marker in retention_markers:
            marker.write_text("")

    def _promise(self, staged_path: str) -> StoragePath:
        """Return the marker file that prevents cleanup of a staging directory a commit still needs."""
        return self._at(f"{staged_path}/_promised")

    def _apply(self, change: dict) -> None:
        """Apply a change. Each step is idempotent, so it can be retried after a failure."""
        for other_change in change.get("others", []):
            StoredTable(self.spark, *other_change["table"])._apply(other_change)
        staged_table = replace(self, path=change["staged"])
        if change.get("partitions"):
            self._take_partitions_of(staged_table)
            for partition in set(change["partitions"]).difference(
                staged_table.partitions()
            ):
                empty_df = self._no_rows().drop(*self.partition_by)
                empty_df.write.parquet(self._folder(partition), mode="overwrite")
            return
        emptied_marker = self._at(f"{staged_table.path}/{_EMPTIED_MARKER}")
        if change.get("whole") and not emptied_marker.exists():
            if self.exists():
                self._writer(self._no_rows(), "static").parquet(
                    self.path, mode="overwrite"
                )
            emptied_marker.write_text("")
        self._at(staged_table.path).move_data_into(self._at(self.path))
        self._at(f"{self.path}/_SUCCESS").write_text("")
        for name, text in change.get("notes", {}).items():
            self.note(name).write_text(text)

    def _take_partitions_of(self, staged_table: "StoredTable") -> None:
        """Overwrite each target partition with one of its staged files, then move in the rest.

        Only that file is written twice. It remains in staging, so a retry selects the same file.
        """
        staging_dir = self._at(staged_table.path)
        files_to_copy = staging_dir.last_data_files()
        overwritten_marker = staging_dir.child(_OVERWRITTEN_MARKER)
        if files_to_copy and not overwritten_marker.exists():
            reader = self.spark.read.schema(self.schema).option(
                "basePath", staged_table.path
            )
            self._writer(reader.parquet(*files_to_copy), "dynamic").parquet(
                self.path, mode="overwrite"
            )
            overwritten_marker.write_text("")
        staging_dir.move_data_into(self._at(self.path), but=set(files_to_copy))

    def _at(self, location: str) -> StoragePath:
        return StoragePath(self.spark, location)

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition_by[0]}={partition}"

    def _no_rows(self) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in fields
        )
        # limit(0) tells the optimiser that the DataFrame is empty, so it can eliminate joins with it.
        return self.spark.range(0).select(*null_cols).limit(0)

    def _conform(self, df: DataFrame) -> DataFrame:
        input_cols = set(df.columns)
        matching_fields = [
            field
            for field in StructType.fromDDL(self.schema)
            if field.name in input_cols
        ]
        return df.to(StructType(matching_fields))

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        df = self._conform(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer
