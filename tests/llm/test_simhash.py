import random

import numpy as np
import pytest

from loadledger.llm import queries
from loadledger.llm.components import spanning_forest_edges
from loadledger.llm.gray_index import gray_rank, find_hamming_edges
from loadledger.llm.simhash import drop_near_duplicates, simhash
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    load_sample_table,
)
from tests.support import assert_same_rows, create_df, get_sample_folder, collect_tuples


def to_signed_int64(codes):
    return np.array(codes, np.uint64).view(np.int64).tolist()


def test_fingerprints_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "A b C", "a B c d", "É É É É", generate_text(1, 60_000)]
    docs_df = create_documents_df(spark, texts).withColumn(
        "fingerprint", simhash("text")
    )
    assert collect_sorted_by_id(docs_df, "fingerprint") == to_signed_int64(
        [brute_force.simhash(text) for text in texts]
    )


def test_adjacent_codes_in_gray_order_differ_by_one_bit(spark):
    codes_df = create_df(
        spark,
        [(code,) for code in to_signed_int64([n << 58 for n in range(64)])],
        "code bigint",
    )
    sorted_codes = (
        np.array(collect_tuples(codes_df.orderBy(gray_rank(codes_df.code))))
        .ravel()
        .view(np.uint64)
    )
    assert sorted_codes[0] == 0 and set(
        np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])
    ) == {1}


@pytest.mark.parametrize(("distance", "block_size"), [(2, 5), (3, 200)])
def test_gray_index_components_match_brute_force(spark, at_scale, distance, block_size):
    rng = random.Random(8)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    codes = sorted({*codes, *(codes[5] ^ mask << 30 for mask in range(128))})
    codes_df = create_df(
        spark, [(code,) for code in to_signed_int64(codes)], "code bigint"
    )
    edges = np.array(
        collect_tuples(find_hamming_edges(codes_df, distance, block_size))
    ).view(np.uint64)
    roots = dict(spanning_forest_edges(edges).tolist())
    adjacency = brute_force.within_hamming_distance(codes, distance)
    expected = brute_force.find_component_roots(range(len(codes)), adjacency)
    assert [roots.get(code, code) for code in codes] == [
        codes[index] for index in expected
    ]


def test_simhash_groups_match_brute_force_on_sample_data(spark):
    docs = load_sample_table("documents", "sf0.001")
    fingerprints = [brute_force.simhash(text) for text in docs["text"]]
    components = brute_force.find_component_roots(
        docs["doc_id"], brute_force.within_hamming_distance(fingerprints, 2)
    )
    groups_df = queries.simhash_groups(spark, get_sample_folder("sf0.001"))
    expected = [
        (f"{code:016x}", component_id)
        for code, component_id in zip(fingerprints, components, strict=True)
    ]
    assert collect_sorted_by_id(groups_df, "fingerprint", "component_id") == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark, at_scale):
    long_text = generate_text(1, 5000)
    short_text_a = generate_text(2, 50)
    short_text_b = generate_text(3, 50)
    cases = [
        (7, long_text, False),
        (4, long_text + " end", True),
        (None, long_text.upper(), False),
        (9, short_text_a, True),
        (9, short_text_a, False),
        (9, short_text_b, True),
        (None, "nameless", True),
        (None, "nameless", False),
        (11, None, True),
        (12, " ", False),
    ]
    ids, texts, _ = zip(*cases, strict=True)
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, texts, ids))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [case[:2] for case in cases if case[2]],
    )
