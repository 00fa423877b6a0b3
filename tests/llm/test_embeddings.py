import math

import numpy as np
import pytest

from loadledger.llm import embedding_duplicates
from loadledger.llm.embedding_duplicates import embedding_duplicate_groups
from loadledger.llm.quantisation import fit_quantiser, learn_rotation
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id
from tests.support import assert_same_rows, create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def compute_components(spark, vectors, labels, **options):
    rows = [(i, list(vectors[i]), int(labels[i])) for i in range(len(labels))]
    groups_df = embedding_duplicate_groups(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), **options
    )
    return np.array(collect_sorted_by_id(groups_df, "n_links", "component_id")).T


def test_rotation_reduces_quantisation_error():
    projected = np.random.default_rng(11).normal(size=(2000, 8)) * np.geomspace(
        3, 0.1, 8
    )
    rotated = projected @ learn_rotation(projected, np.linalg.qr(np.eye(8) + 0.1).Q)
    error_before, error_after = (
        np.square(np.sign(x) - x).sum() for x in (projected, rotated)
    )
    assert error_after < 0.7 * error_before
    assert np.allclose(
        np.linalg.norm(rotated, axis=1), np.linalg.norm(projected, axis=1)
    )


def test_bits_are_balanced_for_uncentred_anisotropic_vectors():
    vectors = np.random.default_rng(12).normal(
        0.4, np.geomspace(2, 0.2, 32), (3000, 32)
    )
    codes = fit_quantiser(vectors, 16, 0.98, 0.99, seed=0).substrings(vectors)
    bit_frequencies = (codes[:, :, None] >> np.arange(16) & 1).mean(axis=0)
    assert 0.44 < bit_frequencies.min() and bit_frequencies.max() < 0.56


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(13)
    originals = rng.normal(0.5, 1, (1200, 48))
    vectors = np.vstack([originals, originals + rng.normal(0, 0.225, originals.shape)])
    labels = np.tile(rng.integers(3, size=1200), 2)
    true_link_counts = brute_force.build_cosine_adjacency(vectors, labels, 0.98).sum(
        axis=1
    )
    link_counts, _ = compute_components(spark, vectors, labels, sample_rows=300)
    assert (
        600 < true_link_counts.sum() < 1800 and (link_counts <= true_link_counts).all()
    )
    assert link_counts.sum() >= 0.97 * true_link_counts.sum()


@pytest.mark.parametrize(
    "sample_rows", [5, 1000], ids=["all compared", "with a clique"]
)
def test_dense_cluster_links_are_counted_once_across_hash_tables_and_tiles(
    spark, at_scale, sample_rows
):
    rng = np.random.default_rng(14)
    cluster = rng.normal(size=32) + rng.normal(0, 0.02, (150, 32))
    chain = cluster[0] + np.arange(1, 13)[:, None] * 0.7 * np.eye(32)[0]
    vectors = np.vstack(
        [rng.normal(size=(250, 32)), cluster, cluster[:30], chain[::-1]]
    )
    labels = np.arange(len(vectors)) == 300
    adjacency = brute_force.build_cosine_adjacency(vectors, labels, 0.98)
    options = {"block_size": 16, "sample_rows": sample_rows, "recall": 0.9999}
    link_counts, components = compute_components(spark, vectors, labels, **options)
    assert link_counts.tolist() == adjacency.sum(axis=1).tolist()
    assert components.tolist() == brute_force.find_component_roots(
        range(len(vectors)), adjacency
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(15)
    captured_tiles = []
    original_rerank = embedding_duplicates._rerank
    monkeypatch.setattr(
        embedding_duplicates,
        "_rerank",
        lambda *args: captured_tiles.append(args[0]) or original_rerank(*args),
    )
    vectors = rng.normal(size=32) + rng.normal(0, 0.02, (5000, 32))
    link_counts, components = compute_components(
        spark, vectors, np.zeros(5000), sample_rows=500
    )
    assert (
        (link_counts == 4999).all()
        and not components.any()
        and captured_tiles[0].isEmpty()
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    cases = [
        ((i, vector, 0), (0, i, True)) for i, vector in enumerate(invalid_vectors)
    ] + [
        ((20, [1.0, 2.0], None), (0, 20, True)),
        ((21, [1.0, 2.0], None), (0, 21, True)),
        ((22, [1.0, 2.0], 1), (0, 22, True)),
        ((23, [1e300, 2e300], 0), (3, 23, True)),
        ((24, [1e-300, 2e-300], 0), (3, 23, False)),
        ((24, [1e-300, 2e-300], 0), (3, 23, False)),
        ((None, [1.0, 2.01], 0), (3, 23, False)),
        ((25, [-1.0, -2.0], 0), (0, 25, True)),
        ((26, [1.0, 2.0, 0.0], 0), (1, 26, True)),
        ((27, [2.0, 4.0, 0.1], 0), (1, 26, False)),
    ]
    groups_df = embedding_duplicate_groups(
        create_df(spark, [row for row, _ in cases], EMBEDDINGS_SCHEMA)
    )
    assert_same_rows(groups_df, [(row[0], *expected) for row, expected in cases])
