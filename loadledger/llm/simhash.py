"""Near-duplicate document detection with SimHash (Charikar, 2002).

Only fingerprints are shuffled, and they are deduplicated first, so a group of exact duplicates costs
no more in the index (:mod:`loadledger.llm.gray_index`) than a single document.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from loadledger.functions.columns import ColumnOrName
from loadledger.llm.arrays import apply_batched_udf, iter_rows
from loadledger.llm.components import min_value_by_component
from loadledger.llm.gray_index import find_hamming_edges
from loadledger.llm.rows import pack_columns, sparse_join, unpack_columns
from loadledger.llm.text import utf8_bytes
from loadledger.operators.skew import lookup_join
from loadledger.workspace import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, after ASCII lowercasing.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and texts
    without words have fingerprint zero.
    """

    def compute_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [_simhash(data, shingle_words) for (data,) in iter_rows(batch)], "int64"
            )

    return apply_batched_udf(compute_fingerprints, "long", utf8_bytes(text))


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, so
    all texts without words are connected. ``component_id`` is the minimum id in the document's
    connected component. Documents with null ids still form edges, but ``component_id`` is null only
    if every id in the component is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    )
    edges = find_hamming_edges(vertices.select("fingerprint"), max_distance)
    components = vertices.join(
        min_value_by_component(vertices, edges), "fingerprint", "left"
    ).select("fingerprint", coalesce("reachable", "least").alias("component_id"))
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the
    text. Documents without near duplicates are not shuffled.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text")
    )
    groups = near_duplicate_groups(
        docs.select(row_key.alias("doc_id"), "text"),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    # Keys of rows to drop, and of rows to keep that occur more than once.
    duplicate_keys = materialize(
        groups.groupBy(col("doc_id").alias("identity"), "component_id")
        .count()
        .selectExpr("identity", "identity = component_id AS stays", "count")
        .filter("not stays or count > 1")
    )
    packed = pack_columns(docs, identity=row_key)
    unique_docs = unpack_columns(
        sparse_join(packed, duplicate_keys, "identity", "left_anti")
    )
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    tied_rows = sparse_join(packed, duplicate_keys.filter("stays"), "identity", "inner")
    deduplicated = tied_rows.groupBy("identity").agg(
        min_by("doc", to_json("doc")).alias("doc")
    )
    return unique_docs.union(unpack_columns(deduplicated))


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
