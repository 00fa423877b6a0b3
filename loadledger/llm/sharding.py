"""Split documents into size-balanced shards in a seeded random order, using histogram sort.

Each document's sort key is a hash of its text followed by a hash of its id. Shard boundaries are
computed before any text is shuffled (Kalé and Krishnan, 1993): all partitions count the exact bytes
below a set of probe keys, and the probes are refined wherever none is close enough to a target
boundary. These passes read only 16 bytes per document. The documents are then shuffled once.

Each shard is subdivided in the same way into partitions of bounded size, called pieces. A piece
maps to one task and one file, and the row count below its boundary determines its first slot.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from loadledger.functions.columns import ColumnOrName
from loadledger.llm.arrays import apply_batched_udf
from loadledger.llm.rows import pack_columns, unpack_columns
from loadledger.llm.text import null_to_empty
from loadledger.operators.skew import get_shuffle_partitions
from loadledger.workspace import temporary_copy

# A sort key has 62 bits: the low ``_ID_BITS`` come from the id hash, the rest from the text hash.
_KEY_BITS, _ID_BITS = 62, 22
_FIRST_PROBES_PER_PIECE = 8
_PROBES_PER_REFINEMENT = 64
_PIECE_TOLERANCE = 0.2


class _Histogram(NamedTuple):
    """Exact totals below each sorted probe, and the min and max key between it and the next."""

    bytes_below: np.ndarray
    rows_below: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


def stored_size(text: ColumnOrName) -> Column:
    """Return a document's size in its shard: its UTF-8 byte length plus one for a separator."""
    return octet_length(null_to_empty(text)).cast("long") + 1


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    *,
    tolerance: float = 0.002,
    whole_group_share: float = 0.25,
    piece_bytes: int = 512 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the contiguous zero-based position in the shard.

    Each boundary is within ``tolerance`` times the shard size of its ideal offset, or else at the
    nearest end of the text that spans that offset. Identical texts stay in one shard if their total
    size fits in both ``whole_group_share`` of a shard and one piece, or doesn't exceed the largest
    document. Rows with the same id and text always stay together. With few documents, some shards
    are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = _sort_key(seed)
    with temporary_copy(
        docs.select(key.alias("key"), stored_size("text").alias("size"))
    ) as sizes:
        total_bytes, max_doc_bytes = (
            n or 0 for n in sizes.agg(F.sum("size"), F.max("size")).first()
        )
        min_pieces = max(
            total_bytes / piece_bytes, get_shuffle_partitions(docs.sparkSession)
        )
        pieces_per_shard = math.ceil(min_pieces / num_shards)
        target_piece_bytes = total_bytes / (num_shards * pieces_per_shard)
        is_shard_start = (
            np.arange(num_shards * pieces_per_shard) % pieces_per_shard == 0
        )
        splitters, rows_below = _find_splitters(
            sizes,
            targets=np.arange(num_shards * pieces_per_shard) * target_piece_bytes,
            slack=np.where(
                is_shard_start, tolerance * pieces_per_shard, _PIECE_TOLERANCE
            )
            * target_piece_bytes,
            unsplit=max(
                min(whole_group_share * total_bytes / num_shards, piece_bytes),
                max_doc_bytes,
            ),
        )
    first_slots = rows_below - np.repeat(rows_below[is_shard_start], pieces_per_shard)

    piece_window = Window.partitionBy("shard", "piece").orderBy("key", "doc.doc_id")
    partitioned = (
        pack_columns(docs, key=key)
        .withColumn(
            "piece", _range_lookup(splitters, np.arange(len(splitters))).cast("int")
        )
        .withColumn("first_slot", _range_lookup(splitters, first_slots))
        .withColumn("shard", (col("piece") / pieces_per_shard).cast("int"))
        .repartitionById(len(splitters), "piece")
    )
    return unpack_columns(
        partitioned,
        "shard",
        slot=col("first_slot") + row_number().over(piece_window) - 1,
    )


def write_and_read_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``output_dir``, and read it back."""
    sharded.write.partitionBy("shard").parquet(output_dir, mode="errorifexists")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _sort_key(seed: int) -> Column:
    text_hash = xxhash64(lit(seed), null_to_empty("text"))
    text_bits = shiftleft(
        shiftrightunsigned(text_hash, 64 - _KEY_BITS + _ID_BITS), _ID_BITS
    )
    return text_bits + shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _ID_BITS)


def _range_lookup(range_starts: np.ndarray, values: np.ndarray) -> Column:
    """Return the value for the last of the sorted ``range_starts`` that is at most ``key``."""

    def lookup_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                values[
                    np.searchsorted(range_starts, batch["key"].to_numpy(), "right") - 1
                ]
            )

    return apply_batched_udf(lookup_values, "long", "key")


def _build_histogram(sizes: DataFrame, probes: np.ndarray) -> _Histogram:
    """Build the histogram in one pass over the keys, collecting at most one row per probe."""
    bin_stats = (
        sizes.groupBy(_range_lookup(probes, np.arange(len(probes))).alias("probe"))
        .agg(F.sum("size"), F.count("*"), F.min("key"), F.max("key"))
        .toArrow()
    )
    probe_indices, *columns = (column.to_numpy() for column in bin_stats.columns)
    byte_counts, row_counts, min_keys, max_keys = table = np.zeros(
        (4, len(probes)), np.int64
    )
    table[:, probe_indices] = columns
    return _Histogram(
        np.cumsum(byte_counts) - byte_counts,
        np.cumsum(row_counts) - row_counts,
        min_keys,
        max_keys,
    )


def _find_splitters(
    sizes: DataFrame, targets: np.ndarray, slack: np.ndarray, unsplit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each target, a key with about that many bytes below it and the row count below it.

    A group of identical texts totalling at most ``unsplit`` bytes is never split. Each pass narrows
    the key range around every unresolved target, so the loop terminates.
    """
    num_probes = _FIRST_PROBES_PER_PIECE * len(targets)
    probes = np.unique([0, *_probes_between(0, 2**_KEY_BITS, num_probes)])
    while True:
        histogram = _build_histogram(sizes, probes)
        bins = np.searchsorted(histogram.bytes_below[:-1], targets, "right") - 1
        undershoot = targets - histogram.bytes_below[bins]
        overshoot = histogram.bytes_below[bins + 1] - targets
        min_keys = histogram.least[bins]
        max_keys = histogram.greatest[bins]
        is_single_text = min_keys >> _ID_BITS == max_keys >> _ID_BITS
        is_text_aligned = (probes[bins] | probes[bins + 1]) % 2**_ID_BITS == 0
        keep_together = (
            is_single_text & is_text_aligned & (undershoot + overshoot <= unsplit)
        )
        needs_refinement = (
            (np.minimum(undershoot, overshoot) > slack)
            & (min_keys < max_keys)
            & ~keep_together
        )
        if not needs_refinement.any():
            nearest = bins + (overshoot < undershoot)
            return probes[nearest], histogram.rows_below[nearest]
        refined_probes = [
            _probes_between(
                histogram.least[i], histogram.greatest[i], _PROBES_PER_REFINEMENT
            )
            for i in np.unique(bins[needs_refinement])
        ]
        probes = np.unique(
            np.concatenate(
                [probes[[0, -1]], probes[bins], probes[bins + 1], *refined_probes]
            )
        )


def _probes_between(min_key: int, max_key: int, count: int) -> list[int]:
    """Return evenly spaced keys up to ``max_key``, on text boundaries if there are several texts."""
    min_key, max_key = int(min_key), int(max_key)
    alignment = 1 if min_key >> _ID_BITS == max_key >> _ID_BITS else 2**_ID_BITS
    return [
        (min_key + (max_key - min_key) * n // count) // alignment * alignment
        for n in range(1, count + 1)
    ]
