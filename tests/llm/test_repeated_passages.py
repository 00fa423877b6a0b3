import random

import numpy as np
import pytest

from loadledger.llm import queries, repeated_passages
from loadledger.llm.repeated_passages import annotate_repeats, remove_repeats
from loadledger.llm.suffix_array import SuffixBuckets
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    load_sample_table,
)
from tests.support import get_sample_folder


def assert_matches_brute_force(spark, texts, length, **options):
    actual = collect_sorted_by_id(
        annotate_repeats(create_documents_df(spark, texts), length, **options),
        "spans",
        "kept",
    )
    expected = brute_force.find_repeated_spans(texts, length)
    assert [
        [(span["start"], span["stop"]) for span in spans] for spans, _ in actual
    ] == expected
    assert [kept_bytes for _, kept_bytes in actual] == list(
        map(brute_force.without_spans, texts, expected)
    )


@pytest.mark.parametrize("depth", [1, 2, 5, 49])
def test_refinement_sorts_suffixes_to_exact_depth(depth):
    grams = ([0, 1] * 40 + random.Random(9).choices([0, 1, 2**63], k=150)) * 2
    buckets = SuffixBuckets(np.array(grams, np.uint64), depth)
    prefixes = [grams[start : start + depth] for start in range(len(grams))]
    sorted_prefixes = sorted(prefixes)
    assert [prefixes[start] for start in buckets.suffixes] == sorted_prefixes
    assert buckets.pointers[: len(grams)].tolist() == list(
        map(sorted_prefixes.index, prefixes)
    )


def test_matches_respect_min_length_and_document_boundaries(spark):
    def make_passage(seed, size):
        return generate_text(seed, 200)[:size]

    texts = [
        f"{delimiter}{make_passage(size, size)}{delimiter}"
        for size in (399, 400, 401)
        for delimiter in "<>"
    ]
    texts += [
        make_passage(1, 400),
        make_passage(1, 400),
        make_passage(2, 399),
        make_passage(2, 399),
    ]
    texts += [make_passage(3, 600), make_passage(3, 300), make_passage(3, 600)[300:]]
    texts += [
        f"{make_passage(4, 450)}|{make_passage(4, 450)}",
        "y" * 400,
        "z" * 401,
        "ab" * 200 + "a",
    ]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, 400)


@pytest.mark.parametrize("length", [16, 23, 61])
def test_overlapping_repeats_match_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_passages, "_WINDOWS_AT_ONCE", 150)
    monkeypatch.setattr(repeated_passages, "_BYTES_AT_ONCE", 300)
    rng = random.Random(length)
    blocks = [
        "".join(rng.choices("ab\0é", k=rng.randint(1, length))) for _ in range(25)
    ]
    texts = [
        "".join(
            rng.choice(blocks) * rng.choice([1, 1, 1, 9])
            for _ in range(rng.randint(0, 9))
        )
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, texts + texts[:5], length)


def test_finds_all_matches_in_oversized_buckets(spark, at_scale, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_BYTES_AT_ONCE", 1)
    shared_passage = generate_text("common", 20)
    texts = [
        f"{generate_text(n, 12)}{shared_passage}{generate_text(-n, 12)}"
        for n in range(1, 300)
    ] + [shared_passage] * 60
    assert_matches_brute_force(spark, texts, 64, bucket_size=30)


def test_remove_repeats_preserves_valid_utf8_and_unaffected_documents(spark):
    shared_passage = generate_text(5, 100)
    # The adjacent non-ASCII characters share a UTF-8 byte, so the repeat starts and ends mid-character.
    texts = [
        f"one ©{shared_passage}é end",
        f"two é{shared_passage}è stop",
        shared_passage,
        None,
        "",
        generate_text(6, 100),
    ]
    assert collect_sorted_by_id(
        remove_repeats(create_documents_df(spark, texts)), "doc_id", "text", "n_chars"
    ) == [
        (0, "one  end", 8),
        (1, "two  stop", 9),
        (3, None, None),
        (4, "", 0),
        (5, texts[5], len(texts[5])),
    ]


def test_repeated_passages_match_brute_force_on_sample_data(spark):
    texts = load_sample_table("documents", "sf0.001")["text"]
    expected = []
    for text, spans in zip(
        texts, brute_force.find_repeated_spans(texts, 400), strict=True
    ):
        size = len(text.encode())
        kept_bytes = brute_force.without_spans(text, spans)
        expected.append(
            (size, size - len(kept_bytes), len(spans), brute_force.sha256(kept_bytes))
        )
    result_df = queries.repeated_passages(spark, get_sample_folder("sf0.001"))
    assert collect_sorted_by_id(result_df, *result_df.columns[1:]) == expected
