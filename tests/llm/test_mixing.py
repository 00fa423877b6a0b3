from collections import Counter

import pytest

from loadledger.llm import queries, rows
from loadledger.llm.mixing import cyclic_weights, mix_documents, plan_mix
from tests.llm import brute_force
from tests.llm.support import (
    collect_sorted_by_id,
    create_documents_df,
    load_sample_table,
)
from tests.support import create_df, get_sample_folder, collect_tuples

WEIGHTS_SCHEMA = "source string, weight double"


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    sources = ["", "B", "a", "～", "😀", None]
    docs_df = create_documents_df(spark, ["x"] * 12, sources=sources[::-1] * 2)
    weights = dict(collect_tuples(cyclic_weights(docs_df, (5, 2, 1))))
    assert [weights[source] for source in sources] == [5, 2, 1, 5, 2, 1]


def test_redistributes_excess_budget_from_capped_sources(spark, at_scale, monkeypatch):
    monkeypatch.setattr(rows, "MOST_BROADCAST_ROWS", 0)
    sources = ["a"] * 10 + ["b"] * 30 + [None] * 60 + ["empty", "unlisted"]
    docs_df = create_documents_df(
        spark, ["w " * 10] * 100 + [None, ""], sources=sources
    )
    weights_df = create_df(
        spark, [("a", 5.0), ("b", 2.0), (None, 1.0), ("empty", 9.0)], WEIGHTS_SCHEMA
    )
    plan = collect_sorted_by_id(
        plan_mix(docs_df, weights_df, budget=1.5),
        "doc_id",
        "source",
        "target",
        "copies",
    )
    # Of the 1500-word budget, "a" is capped at 200. Two thirds of the rest exceeds the 600 cap on "b".
    targets = {"a": 200, "b": 600, None: 700, "empty": 0, "unlisted": 0}
    assert {source: target for _, source, target, _ in plan} == targets
    assert Counter(copies for _, source, _, copies in plan if source is None) == {
        1: 50,
        2: 10,
    }
    mixed_df = mix_documents(docs_df.repartition(3), weights_df, budget=1.5)
    assert Counter(collect_sorted_by_id(mixed_df, "doc_id")) == Counter(
        {row[0]: row[3] for row in plan}
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs_df = create_documents_df(
        spark, ["a b", "c", None], [None, 1, 1], ["x", "y", "y"]
    )
    mixed_df = mix_documents(
        docs_df, cyclic_weights(docs_df, [1]), budget=9, max_epochs=3
    )
    assert Counter(collect_tuples(mixed_df)) == dict.fromkeys(
        collect_tuples(docs_df), 3
    )


def test_seed_determines_partial_epoch_sample(spark):
    docs_df = create_documents_df(spark, ["word"] * 200)
    weights_df = create_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA)
    seed0_ids, seed1_ids = (
        collect_sorted_by_id(
            mix_documents(docs_df, weights_df, budget=0.5, seed=s), "doc_id"
        )
        for s in (0, 1)
    )
    assert (
        seed0_ids != seed1_ids
        and abs(len(seed0_ids) - 100) <= 1
        and abs(len(seed1_ids) - 100) <= 1
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_skips_documents_too_long_for_target(spark, seed):
    docs_df = create_documents_df(spark, ["w " * 1000] * 9 + ["w " * 10] * 100)
    weights_df = create_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA)
    plan = collect_tuples(
        plan_mix(docs_df, weights_df, budget=0.07, seed=seed).select("size", "copies")
    )
    assert sum(size * copies for size, copies in plan) == 700


def test_includes_oversized_document_when_total_is_closer_to_target(spark):
    docs_df = create_documents_df(spark, ["w " * 10] * 2, sources=["a", "b"])
    weights_df = create_df(spark, [("a", 6.0), ("b", 4.0)], WEIGHTS_SCHEMA)
    assert collect_sorted_by_id(
        plan_mix(docs_df, weights_df, budget=0.5), "target", "copies"
    ) == [(6, 1), (4, 0)]


def test_source_mix_approximates_targets_on_sample_data(spark):
    docs = load_sample_table("documents")
    sizes = [len(brute_force.split_words(t)) for t in docs["text"]]
    total_words = Counter()
    sampled_words = Counter()
    mix = collect_sorted_by_id(
        queries.source_mix(spark, get_sample_folder("sf0.01")),
        "size",
        "target",
        "taken",
    )
    for source, size, (_, _, num_words) in zip(docs["source"], sizes, mix, strict=True):
        assert num_words in (0, size, 2 * size)
        total_words[source] += size
        sampled_words[source] += num_words
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(total_words))}
    targets = brute_force.compute_mix_targets(total_words, weights, 1.5, 2)
    assert [row[0] for row in mix] == sizes
    assert [row[1] for row in mix] == pytest.approx(
        [targets[source] for source in docs["source"]]
    )
    assert sampled_words == pytest.approx(targets, rel=0.01)
