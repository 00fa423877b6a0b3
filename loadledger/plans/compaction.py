"""Compact the small files left by repeated appends without changing the table's contents."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from loadledger.sources.stored_table import StoredTable

TARGET_FILE_BYTES = 128 * 2**20


def compact(table: StoredTable, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite partitions averaging under ``file_bytes / 4`` per file, not counting one file.

    Each output file is sorted by a single task, so it gets at most a third of ``file_bytes``.

    A partition is replaced only if the staged files' row count and checksum match. Compaction may
    shrink the data enough to need even fewer files, so it repeats until no partition has too many.
    """
    table.recover()
    needs_compaction = col("files") > 1 + 4 * col("bytes") / file_bytes
    while partitions := table.file_counts().filter(needs_compaction).collect():
        for partition, _, size_bytes in partitions:
            df = table.read([partition])
            num_files = 1 + 3 * size_bytes // file_bytes
            range_keys = [*table.sort_by, F.hash(*df.columns)]
            with table.staged(df.repartitionByRange(num_files, *range_keys)) as staged:
                if _compute_checksum(staged.read()) != _compute_checksum(df):
                    raise RuntimeError(
                        f"the rows of {partition} changed; it is left as it was"
                    )
                table.replace_partitions_by(staged.path, [partition])


def _compute_checksum(df: DataFrame) -> Row:
    return df.agg(count("*"), F.sum(xxhash64(*df.columns).cast("decimal(20)"))).first()
