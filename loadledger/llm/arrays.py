"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from loadledger.functions.columns import ColumnOrName

_HASH_MULTIPLIER = 0x9E3779B1
# Python objects take several times the memory of Arrow data, so batches are converted in slices.
_SLICE_BYTES = 2**20


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about 1 MiB."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of ``batch`` as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def apply_batched_udf(
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Array]],
    return_type: str,
    *columns: ColumnOrName,
) -> Column:
    """Apply ``func`` as an Arrow UDF, called once per task with sliced batches of ``columns``."""

    def compute(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(slice_batches(map(pa.RecordBatch.from_struct_array, structs)))

    return arrow_udf(compute, return_type)(struct(*columns))


def explode_batch(
    parents: pa.RecordBatch, children: list[dict[str, np.ndarray]]
) -> pa.RecordBatch:
    """Repeat each row of ``parents`` once per row of its child table and append the child columns.

    Each child table is a dict that maps column names to arrays.
    """
    column_names = list(children[0])
    row_counts = [len(child[column_names[0]]) for child in children]
    exploded = parents.take(np.repeat(np.arange(len(row_counts)), row_counts))
    for name in column_names:
        values = pa.array(np.concatenate([child[name] for child in children]))
        exploded = exploded.append_column(name, values)
    return exploded


def sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two smaller ones.

    The window width doubles at each step. The last pair overlaps unless ``width`` is a power of 2.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * np.uint32(_HASH_MULTIPLIER)
    hashes ^= hashes >> np.uint32(15)
    return hashes


def rolling_hash(data: bytes, width: int) -> np.ndarray:
    """Return a 32-bit hash of each window of ``width`` bytes, based only on its contents."""
    values = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    return _mix_hashes(
        sliding_window_reduce(
            values, width, lambda left, right: _mix_hashes(left) + right
        )
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start
