"""Tests for removing repeated passages by word count, whatever their byte length.

All texts are synthetic.
"""

import random

import pytest

import corpus_pipeline
from loadledger.llm.repeated_passages import annotate_repeats
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)


def assert_matches_brute_force(spark, texts, length, min_words, **options):
    annotated_df = annotate_repeats(
        create_documents_df(spark, texts), length, min_words=min_words, **options
    )
    byte_spans = brute_force.find_repeated_spans(texts, length)
    word_spans = brute_force.find_repeated_word_spans(texts, min_words)
    expected = [
        brute_force.merged(a + b) for a, b in zip(byte_spans, word_spans, strict=True)
    ]
    assert byte_spans != expected != word_spans
    actual = [
        [(span["start"], span["stop"]) for span in spans]
        for spans in collect_sorted_by_id(annotated_df, "spans")
    ]
    assert actual == expected


def test_pipeline_removes_passages_meeting_word_or_byte_threshold(spark):
    at_word_threshold = generate_text(1, 50)
    below_thresholds = generate_text(2, 49)
    above_byte_threshold = generate_text(3, 100).replace(" ", "-")
    assert (
        len(at_word_threshold) < 400
        and len(below_thresholds) < 398
        and len(above_byte_threshold) > 400
    )
    texts = [
        f"{i}é {passage} {i}."
        for i, passage in enumerate(
            [at_word_threshold, below_thresholds, above_byte_threshold] * 2
        )
    ]
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, create_documents_df(spark, texts), ""
    )
    assert collect_sorted_by_id(result_df, "text") == [
        "0é  0.",
        texts[1],
        "22.",
        "3é  3.",
        texts[4],
        "55.",
    ]


def test_overlapping_word_repeats_with_mixed_whitespace_match_brute_force(spark):
    rng = random.Random(4)
    separators = [" ", " ", "\n", "\t \x0b"]
    blocks = [
        rng.choices(["a", "b", "é", "\0", "日\x85本"], k=rng.randint(1, 9))
        for _ in range(40)
    ]
    texts = []
    for _ in range(100):
        sampled_blocks = [
            rng.choice(blocks) * rng.choice([1, 1, 1, 7])
            for _ in range(rng.randint(0, 9))
        ]
        texts.append(
            "".join(
                word + rng.choice(separators)
                for block in sampled_blocks
                for word in block
            )
        )
    assert_matches_brute_force(spark, texts + texts[:5] + EDGE_CASE_TEXTS, 100, 12)


def test_finds_all_matches_of_high_frequency_word_passage(spark, at_scale):
    shared_passage = generate_text("common", 14)
    texts = [
        f"{generate_text(n, 6)} {shared_passage} {generate_text(str(n), 6)}"
        for n in range(200)
    ] + [shared_passage] * 40
    assert_matches_brute_force(spark, [*texts, "z" * 401], 400, 10, bucket_size=50)
