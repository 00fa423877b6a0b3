"""Checkpointing and caching helpers for intermediate results that tolerate executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadledger.sources.files import StoragePath


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/loadledger/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Like :func:`new_work_folder`, but the contents are deleted when the application exits."""
    parent_path = new_work_folder(spark, purpose)
    parent_dir = StoragePath(spark, parent_path)
    parent_dir.make_folder()
    parent_dir.remove_at_exit()
    return f"{parent_path}/{purpose}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory and return the checkpointed DataFrame.

    This truncates the lineage and gives Spark accurate size statistics, so joins broadcast the
    result if it is small enough and shuffle otherwise. The checkpoint is deleted when the
    application exits.
    """
    checkpoint_df, checkpoint_dir = _write_checkpoint(rows)
    checkpoint_dir.remove_at_exit()
    return checkpoint_df


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but deletes the checkpoint after use, for long-running streams."""
    checkpoint_df, checkpoint_dir = _write_checkpoint(rows)
    try:
        yield checkpoint_df
    finally:
        checkpoint_dir.remove_folder()


class RollingCheckpoint:
    """Checkpoint each iteration of a loop, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: StoragePath | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint, which ``rows`` may depend on."""
        checkpoint_df, checkpoint_dir = _write_checkpoint(rows)
        checkpoint_dir.remove_at_exit()
        if self._folder is not None:
            self._folder.remove_folder()
        self._folder = checkpoint_dir
        return checkpoint_df


def _write_checkpoint(rows: DataFrame) -> tuple[DataFrame, StoragePath]:
    spark = rows.sparkSession
    path = new_work_folder(spark, "intermediate")
    rows.write.parquet(path, mode="errorifexists")
    return spark.read.schema(rows.schema).parquet(path), StoragePath(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context for reuse across actions. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
