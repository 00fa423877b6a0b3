"""Helpers for packing document columns and joining to documents while shuffling little text."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    first,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from loadledger.functions.columns import ColumnOrName, as_column
from loadledger.operators.skew import fits_broadcast, lookup_join

# Approximate document count at which a join key is treated as hot and salted across tasks.
HOT_DOCUMENTS = 10_000
# Broadcast limits for a lookup table of narrow rows and for a key filter: roughly 30 MB.
MOST_BROADCAST_ROWS = 50_000
MOST_FILTERED_KEYS = 4_000_000
_FILTER_BITS_PER_KEY = 16


def pack_columns(docs: DataFrame, **working_cols: ColumnOrName) -> DataFrame:
    """Pack all columns into a ``doc`` struct so their names can't collide with ``working_cols``."""
    return docs.select(struct("*").alias("doc"), *_alias_columns(working_cols))


def unpack_columns(
    packed: DataFrame, *result_cols: str, **computed_cols: ColumnOrName
) -> DataFrame:
    """Flatten ``doc`` and append the given columns, which replace any fields of the same name."""
    outputs = {name: name for name in result_cols} | computed_cols
    passthrough_cols = [
        name
        for name in packed.schema["doc"].dataType.names
        if name.lower() not in outputs
    ]
    return packed.select(
        *(col("doc")[name].alias(name) for name in passthrough_cols),
        *_alias_columns(outputs),
    )


def _alias_columns(columns: dict[str, ColumnOrName]) -> list[Column]:
    return [as_column(column).alias(name) for name, column in columns.items()]


def bounded_sample(df: DataFrame, max_rows: int, sample_hash: Column) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``sample_hash``, a 64-bit hash."""
    # Without this filter, every partition would send its own top ``max_rows`` to the final task.
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(sample_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def broadcast_join_if_small(
    df: DataFrame,
    lookup: DataFrame,
    count: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a ``lookup`` of at most ``count`` narrow rows, broadcasting it if small enough."""
    if count <= MOST_BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(keys), how)
    return lookup_join(df, lookup, keys, how, hot_rows=HOT_DOCUMENTS)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and the rest.

    Membership is tested with a single-hash Bloom filter. If there are too many keys to broadcast
    the filter, every row is a candidate. ``keys_df`` is read twice, so it should be materialized.
    """
    num_keys = keys_df.count()
    if num_keys == 0:
        return df.filter(lit(False)), df
    if num_keys > MOST_FILTERED_KEYS:
        return df, df.filter(lit(False))
    word_index = pmod(
        shiftright(xxhash64(key), 6), math.ceil(num_keys * _FILTER_BITS_PER_KEY / 64)
    )
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(bloom_filter, is_set, "left_semi"), df.join(
        bloom_filter, is_set, "left_anti"
    )


def sparse_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Left, inner or anti join a wide ``df`` to a materialized ``lookup`` that few rows match.

    Rows that definitely have no match bypass the shuffle. Hot keys are salted; see
    :func:`~loadledger.operators.skew.lookup_join` for ``census``.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, key, how)
    candidates, unmatched = split_by_keys(df, lookup, key)
    joined = lookup_join(
        candidates, lookup, [key], how, hot_rows=HOT_DOCUMENTS, census=census
    )
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def lookup_texts(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Join ``data`` from ``texts`` onto ``requests``, which is materialized and unique by ``key``.

    Duplicate texts are counted in ``copies``, and each task shuffles only one of them.
    """
    candidates, _ = split_by_keys(texts, requests, "key")
    deduplicated = candidates.groupBy("key").agg(
        first("data").alias("data"), F.count("*").alias("copies")
    )
    return deduplicated.join(requests, "key")
