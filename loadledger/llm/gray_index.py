"""Hamming-distance self-join of 64-bit codes using a hierarchical index in Gray code order.

Adjacent codes in Gray order differ in few bits, so a run of sorted codes has many bits in common.
Each index node represents one run and stores its common bits as a mask and a pattern. If a probe
already exceeds the maximum distance on those bits, the whole run is pruned (Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

The sorted codes are split into blocks of bounded size. Index levels above the blocks are
DataFrames, traversed pairwise with joins. Levels within a block are arrays local to the task that
searches it. There are no false negatives, and each search involves at most two blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
)

from loadledger.llm.components import spanning_forest_edges
from loadledger.operators.ordering import with_row_number
from loadledger.operators.skew import get_shuffle_partitions
from loadledger.workspace import materialize

# The fanout is 16 above the block level and 4 within a block.
_UPPER_FANOUT_BITS = 4
_INNER_FANOUT = 4
_PROBE_BATCH_SIZE = 256


def gray_rank(code: Column) -> Column:
    """Return a code's position in the reflected Gray sequence, offset to sort as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(-(2**63)))


def find_hamming_edges(
    codes: DataFrame, max_distance: int, block_size: int = 32_768
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect codes within ``max_distance`` of each other.

    Not every pair is returned, but the connected components are the same as for all such pairs.
    ``codes`` must have a single column of distinct 64-bit integers.
    """
    num_partitions = get_shuffle_partitions(codes.sparkSession)
    blocks_df = materialize(
        _build_blocks(codes.toDF("code"), block_size, num_partitions)
    )
    pairs_df = _candidate_block_pairs(blocks_df.drop("codes"), max_distance)

    def may_match(code: Column) -> Column:
        leaf_bits = struct(code.alias("ones"), code.alias("any"))
        return _hamming_lower_bound(leaf_bits, col("bits")) <= max_distance

    probes_df = (
        pairs_df.repartition(num_partitions, "source")
        .join(blocks_df.select(col("rank").alias("source"), "codes"), "source")
        .select(
            col("target").alias("rank"), F.filter("codes", may_match).alias("probes")
        )
        .repartition(num_partitions, "rank")
        .join(blocks_df, "rank")
    )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, probes in zip(batch["codes"], batch["probes"], strict=True):
                index = _BlockIndex(_to_uint64(block.values))
                edges = index.links(_to_uint64(probes.values), max_distance).view(
                    np.int64
                )
                if len(edges):
                    yield pa.record_batch({"one": edges[:, 0], "other": edges[:, 1]})

    return probes_df.select("codes", "probes").mapInArrow(
        search_blocks, "one long, other long"
    )


def _to_uint64(codes: pa.Array) -> np.ndarray:
    return codes.to_numpy().view(np.uint64)


def _build_blocks(codes: DataFrame, block_size: int, num_partitions: int) -> DataFrame:
    """Split ``codes`` into Gray-ordered blocks, with the first code's ``rank`` and common ``bits``.

    ``bits.ones`` is the bitwise AND of the block's codes, and ``bits.any`` is their bitwise OR.
    """

    def to_record_batch(block: np.ndarray) -> pa.RecordBatch:
        block = block.view(np.int64)
        and_bits = np.bitwise_and.reduce(block)
        or_bits = np.bitwise_or.reduce(block)
        return pa.record_batch(
            {"codes": [block], "first": block[:1], "ones": [and_bits], "any": [or_bits]}
        )

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = np.empty(0, np.uint64)
        min_size = max(1, block_size // 4)
        for batch in batches:
            pending = np.concatenate([pending, _to_uint64(batch["code"])])
            while len(pending) > block_size:
                # Split where the most significant bit changes to maximise common bits on each side.
                changed_bits = (
                    pending[min_size - 1 : block_size]
                    ^ pending[min_size : block_size + 1]
                )
                block, pending = np.split(pending, [min_size + changed_bits.argmax()])
                yield to_record_batch(block)
        if len(pending):
            yield to_record_batch(pending)

    bits = struct("ones", "any").alias("bits")
    return (
        codes.withColumn("rank", gray_rank(col("code")))
        .repartitionByRange(num_partitions, "rank")
        .sortWithinPartitions("rank")
        .mapInArrow(
            split_into_blocks, "codes array<long>, first long, ones long, any long"
        )
        .select(gray_rank(col("first")).alias("rank"), bits, "codes")
    )


def _hamming_lower_bound(left: Column, right: Column) -> Column:
    """Count the bits in which every code under ``left`` differs from every code under ``right``."""
    left_only = left["ones"].bitwiseAND(bitwise_not(right["any"]))
    return bit_count(
        left_only.bitwiseOR(right["ones"].bitwiseAND(bitwise_not(left["any"])))
    )


def _candidate_block_pairs(blocks_df: DataFrame, max_distance: int) -> DataFrame:
    """Return block pairs that may contain a match: ``source``, ``target`` and the target's ``bits``."""
    numbered_df = with_row_number(blocks_df.orderBy("rank"), "node")
    leaves_df = materialize(numbered_df.withColumn("node", col("node") - 1))
    common_bits = struct(
        bit_and("bits.ones").alias("ones"), bit_or("bits.any").alias("any")
    )
    pairs_df = blocks_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS a", "id AS b"
    )
    for shift in reversed(
        range(0, max(leaves_df.count() - 1, 1).bit_length(), _UPPER_FANOUT_BITS)
    ):
        level_df = leaves_df
        if shift:
            level_df = leaves_df.groupBy(shiftright("node", shift).alias("node")).agg(
                F.min("rank").alias("rank"), common_bits.alias("bits")
            )
        parent = shiftright("node", _UPPER_FANOUT_BITS)
        child = struct("node", "rank", "bits")
        pairs_df = (
            pairs_df.select("a", "b")
            .join(level_df.select(parent.alias("a"), child.alias("one")), "a")
            .join(level_df.select(parent.alias("b"), child.alias("other")), "b")
            .withColumns({"a": col("one.node"), "b": col("other.node")})
            .filter(col("a") <= col("b"))
            .filter(
                _hamming_lower_bound(col("one.bits"), col("other.bits")) <= max_distance
            )
        )
    return pairs_df.selectExpr(
        "one.rank AS source", "other.rank AS target", "other.bits"
    )


class _BlockIndex:
    """An in-memory index over one block, stored level by level from the root to the leaf codes.

    A node's mask excludes bits already covered by its ancestors, so the partial distances along a
    path sum to the exact Hamming distance at the leaf.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        and_bits = or_bits = codes
        while len(and_bits) > 1:
            group_starts = np.arange(0, len(and_bits), _INNER_FANOUT)
            parent_and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            parent_or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_varying_bits = np.repeat(
                parent_and_bits ^ parent_or_bits, _INNER_FANOUT
            )[: len(and_bits)]
            self._levels.insert(
                0, (~(and_bits ^ or_bits) & parent_varying_bits, and_bits)
            )
            and_bits = parent_and_bits
            or_bits = parent_or_bits
        self._levels.insert(0, (~(and_bits ^ or_bits), and_bits))

    def links(self, probes: np.ndarray, max_distance: int) -> np.ndarray:
        """Return a spanning forest connecting each probe to all codes within ``max_distance``."""
        edges = np.empty((0, 2), np.uint64)
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            matches = self._pairs(
                probes[start : start + _PROBE_BATCH_SIZE], max_distance
            )
            edges = np.concatenate([edges, matches])
            if len(edges) > 2 * (len(probes) + len(self._codes)):
                edges = spanning_forest_edges(edges)
        return spanning_forest_edges(edges)

    def _pairs(self, probes: np.ndarray, max_distance: int) -> np.ndarray:
        nodes = np.zeros(len(probes), np.intp)
        distances = np.zeros(len(probes), np.uint8)
        for masks, patterns in self._levels:
            children = nodes[:, None] * _INNER_FANOUT + np.arange(_INNER_FANOUT)
            mask = masks.take(children, mode="clip")
            pattern = patterns.take(children, mode="clip")
            child_distances = distances[:, None] + np.bitwise_count(
                (probes[:, None] ^ pattern) & mask
            )
            match_idx = np.flatnonzero(
                (child_distances <= max_distance) & (children < len(masks))
            )
            probes = probes[match_idx // _INNER_FANOUT]
            nodes = children.take(match_idx)
            distances = child_distances.take(match_idx)
        return np.column_stack([probes, self._codes[nodes]])[distances > 0]
