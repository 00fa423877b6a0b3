"""Near-duplicate embedding detection using binary codes, multi-index hashing and exact reranking.

Identical vectors are deduplicated first. Each distinct vector is then encoded as a learned binary
code (:mod:`loadledger.llm.quantisation`), and each substring of the code is its key in one hash
table (Norouzi, Punjani and Fleet, 2012). Vectors that share a key are candidate pairs. Candidates
whose full codes are also close are verified by exact cosine similarity, so there are no false
positives.

Key length grows with the dataset, so most buckets hold a single vector, which is never fetched.
Large buckets are split into blocks, and each pair of blocks forms a *tile* of bounded size. A pair
of vectors is counted only in the first table where it collides, and a tile emits one row per
vector rather than one per pair.

Large clusters of near-duplicates are detected from the sample. Vectors within half the threshold
angle of a cluster's centroid form a *clique*: by the triangle inequality they are all linked, so
their links are counted without pairwise comparison.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from loadledger.functions.columns import is_finite
from loadledger.llm.arrays import apply_batched_udf, slice_batches
from loadledger.llm.components import min_value_by_component, spanning_forest_edges
from loadledger.llm.quantisation import (
    Quantiser,
    l2_normalize,
    fit_quantiser,
    rescale_vectors,
)
from loadledger.llm.rows import bounded_sample, sparse_join
from loadledger.operators.skew import lookup_join, get_shuffle_partitions
from loadledger.workspace import materialize

# Each hash table has about 2**3 keys per vector, and at least 2**16 keys in total.
_SPARE_BITS, _LEAST_BITS = 3, 16
# Number of sampled vectors tried as clique seeds, and minimum sampled vectors per clique.
_CLIQUE_SEEDS, _LEAST_CLIQUE = 1000, 8
_NO_CLIQUE = -1
_BUCKET_KEYS = ["space", "table", "substring"]


def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    recall: float = 0.99,
    sample_rows: int = 10_000,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of ``vec_id``, ``embedding`` and ``label`` to a near-duplicate group.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``threshold``. ``recall`` is the approximate fraction of pairs found at the
    threshold; it is higher for more similar pairs. The quantiser is trained on at most
    ``sample_rows`` vectors, but all vectors are indexed.

    Returns one row per input row. ``n_links`` is the number of other rows directly linked to it,
    ``component_id`` is the minimum id in its connected component, and ``kept`` is true if that is
    the row's own id. A row has no links if its label is null, or its vector is null, empty, zero or
    has a null or non-finite element. Exact duplicate rows are linked to each other. A row with a
    null id can be linked but is never kept.

    Every link is counted, so the cost is quadratic in the size of any cluster too dispersed to form
    a clique. That work is spread evenly over tiles of ``block_size`` by ``block_size``.
    """
    keyed_df = embeddings.select(
        "vec_id", "label", "embedding", _vector_key().alias("key")
    )
    vectors = materialize(
        keyed_df.filter("key is not null")
        .groupBy("key", xxhash64("label", size("embedding")).alias("space"))
        .agg(
            F.min("vec_id").alias("least"),
            count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    sample = _sample_vectors(vectors, sample_rows, seed)
    bits = max(_LEAST_BITS, math.ceil(math.log2(vectors.count() + 1)) + _SPARE_BITS)
    quantiser = fit_quantiser(sample, bits, threshold, recall, seed)
    encoded_df = vectors.withColumn(
        "place",
        _assign_code_and_clique(
            quantiser, _find_clique_centroids(sample, threshold), threshold
        ),
    )
    codes = materialize(encoded_df.select("node", "space", "copies", "place.*"))
    reranked_df = _rerank(
        _build_tiles(vectors, codes, block_size), threshold, quantiser.radius
    )
    edges_df = materialize(reranked_df.union(_clique_edges(codes)))

    components_df = min_value_by_component(
        vectors.select("node", "least"), edges_df.select("node", "root")
    )
    summary_df = (
        vectors.join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "node", "left")
        .selectExpr(
            "key",
            "copies - 1 + nvl(links, 0) AS links",
            "nvl(reachable, least) AS least",
        )
    )
    component_id = coalesce("least", "vec_id")
    return lookup_join(
        keyed_df.select("vec_id", "key"), summary_df, ["key"], "left"
    ).select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).eqNullSafe(True).alias("kept"),
    )


def _vector_key() -> Column:
    """Return a 128-bit hash of the label and vector, or null if either is invalid."""
    vector = col("embedding")
    is_valid = (
        isnotnull("label")
        & forall(vector, lambda value: is_finite(value).eqNullSafe(True))
        & exists(vector, lambda value: value != 0)
    )
    hashes = (
        xxhash64(lit(salt), "label", vector).alias(salt) for salt in ("high", "low")
    )
    return when(is_valid, struct(*hashes))


def _sample_vectors(vectors: DataFrame, max_rows: int, seed: int) -> np.ndarray:
    """Collect a random sample of vectors, keeping only those of the most common dimension."""
    sampled_df = bounded_sample(vectors, max_rows, xxhash64(lit(seed), "key"))
    sample = list(sampled_df.select("embedding").toArrow().column(0).to_numpy()) or [
        np.ones(1)
    ]
    [(dimensions, _)] = Counter(map(len, sample)).most_common(1)
    return np.stack([vector for vector in sample if len(vector) == dimensions])


def _find_clique_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the L2-normalised centroids of the large near-duplicate clusters in the sample."""
    sample, centroids = l2_normalize(sample), []
    is_unassigned = np.ones(len(sample), dtype=bool)
    for row, seed in enumerate(sample[:_CLIQUE_SEEDS]):
        if (
            is_unassigned[row]
            and (is_neighbour := is_unassigned & (sample @ seed >= threshold)).sum()
            >= _LEAST_CLIQUE
        ):
            centroids.append(sample[is_neighbour].mean(axis=0))
            is_unassigned &= ~is_neighbour
    return l2_normalize(np.reshape(centroids, (-1, sample.shape[1])))


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _assign_code_and_clique(
    quantiser: Quantiser, centroids: np.ndarray, threshold: float
) -> Column:
    """Return a struct of each vector's ``code`` (one substring per table) and ``clique`` id."""
    # The epsilon prevents rounding errors from assigning a vector to a clique.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-12

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            codes = np.empty((len(lengths), quantiser.tables), np.int64)
            cliques = np.full(len(lengths), _NO_CLIQUE)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                vectors = _to_matrix(batch["embedding"].take(rows))
                codes[rows] = quantiser.substrings(vectors)
                if length == centroids.shape[1]:
                    member_idx, clique_idx = np.nonzero(
                        l2_normalize(vectors) @ centroids.T >= min_cosine
                    )
                    cliques[rows[member_idx[::-1]]] = clique_idx[::-1]
            yield pa.StructArray.from_arrays([list(codes), cliques], ["code", "clique"])

    return apply_batched_udf(
        encode_batches, "code array<long>, clique long", "embedding"
    )


def _clique_edges(codes: DataFrame) -> DataFrame:
    """Return each clique member's ``node``, its count of ``links`` in the clique, and the ``root``."""
    members_df = codes.filter(col("clique") != _NO_CLIQUE)
    clique_keys = ["space", "clique"]
    totals_df = members_df.groupBy(clique_keys).agg(
        F.sum("copies").alias("n"), F.min("node").alias("root")
    )
    joined_df = lookup_join(members_df, materialize(totals_df), clique_keys)
    return joined_df.selectExpr("node", "n - copies AS links", "root")


def _candidate_buckets(entries_df: DataFrame, block_size: int) -> DataFrame:
    """Return the buckets that contain candidate pairs, each with its number of ``blocks``.

    ``core`` is the bucket's largest clique, which occupies the first ``inner`` blocks.
    """
    largest_clique = F.max(when(col("clique") != _NO_CLIQUE, struct("count", "clique")))
    core_size = coalesce(largest_clique["count"], lit(0))
    num_core_blocks = ceil(core_size / block_size)
    num_blocks = num_core_blocks + ceil((F.sum("count") - core_size) / block_size)
    return (
        entries_df.groupBy(*_BUCKET_KEYS, "clique")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            largest_clique["clique"].alias("core"),
            num_core_blocks.alias("inner"),
            when(F.sum("count") > 1, num_blocks).alias("blocks"),
        )
        .filter(col("blocks") > col("inner"))
    )


def _build_tiles(vectors: DataFrame, codes: DataFrame, block_size: int) -> DataFrame:
    """Return one row per block pair in a bucket: its ``table``, both block ids and ``members``."""
    entries_df = codes.select("*", posexplode("code").alias("table", "substring")).drop(
        "code"
    )
    bucket = struct("table", "substring", "core", "inner", "blocks")
    candidates_df = materialize(
        lookup_join(
            entries_df,
            materialize(_candidate_buckets(entries_df, block_size)),
            _BUCKET_KEYS,
        )
        .groupBy("node")
        .agg(collect_list(bucket).alias("buckets"))
        .join(codes.select("node", "code", "clique"), "node")
    )
    block, partner, num_core_blocks, num_blocks = map(
        col, ["block", "partner", "inner", "blocks"]
    )
    in_core = col("clique") == col("core")
    non_core_block = num_core_blocks + pmod("key.low", num_blocks - num_core_blocks)
    partner_blocks = sequence(
        when(in_core, num_core_blocks).otherwise(0), num_blocks - 1
    )
    tile_keys = [*_BUCKET_KEYS, "first", "second"]
    member = struct("block", "node", "copies", "clique", "code", "embedding")
    return (
        sparse_join(vectors, candidates_df, "node", "inner")
        .select("*", inline("buckets"))
        .withColumn(
            "block",
            when(in_core, pmod("key.low", num_core_blocks)).otherwise(non_core_block),
        )
        .withColumn("partner", explode(partner_blocks))
        .withColumns(
            {"first": least(block, partner), "second": greatest(block, partner)}
        )
        .select(*tile_keys, member.alias("member"))
        .repartition(get_shuffle_partitions(vectors.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(collect_list("member").alias("members"))
        .select("table", "first", "second", "members")
    )


def _rerank(tiles: DataFrame, threshold: float, radius: int) -> DataFrame:
    """Verify the candidate pairs in each tile by exact cosine similarity.

    Returns one row per tile and linked ``node``, with its count of ``links`` in the tile and the
    ``root`` of its connected component there.
    """

    def rerank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tile_keys = zip(
                *(column.to_pylist() for column in batch.columns[:3]), strict=True
            )
            edges = [
                _tile_edges(members.values, *tile_key, threshold, radius)
                for tile_key, members in zip(tile_keys, batch["members"], strict=True)
            ]
            yield pa.record_batch(
                list(np.concatenate(edges).T), ["node", "links", "root"]
            )

    return tiles.mapInArrow(rerank_batches, "node long, links long, root long")


def _tile_edges(
    members: pa.StructArray,
    table: int,
    first: int,
    second: int,
    threshold: float,
    radius: int,
) -> np.ndarray:
    blocks, nodes, copies = (
        members.field(name).to_numpy() for name in ("block", "node", "copies")
    )
    codes = _to_matrix(members.field("code"))
    cliques = members.field("clique").to_numpy()
    rows = np.flatnonzero(blocks == first)
    columns = np.flatnonzero(blocks == second)
    hamming_distances = np.bitwise_count(codes[rows, None] ^ codes[columns])
    is_linked = hamming_distances[:, :, :table].all(axis=2) & (
        hamming_distances.sum(axis=2, dtype=np.int32) <= radius
    )
    is_linked &= (cliques[rows, None] != cliques[columns]) | (
        cliques[columns] == _NO_CLIQUE
    )
    if first == second:
        is_linked = np.triu(is_linked, 1)
    if not is_linked.any():
        return np.empty((0, 3), np.int64)

    vectors = rescale_vectors(_to_matrix(members.field("embedding")))
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
    is_linked &= cosines >= threshold
    link_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    link_counts[rows] += is_linked @ copies[columns]
    link_counts[columns] += copies[rows] @ is_linked
    row_idx, column_idx = np.nonzero(is_linked)
    forest_edges = spanning_forest_edges(
        np.column_stack([rows[row_idx], columns[column_idx]])
    )
    roots[forest_edges[:, 0]] = nodes[forest_edges[:, 1]]
    return np.column_stack([nodes, link_counts, roots])[link_counts > 0]
