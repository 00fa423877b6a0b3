"""The insults in these tests are synthetic examples and do not target anyone."""

import random

from pyspark.sql.functions import col, when

from loadledger.llm import queries
from loadledger.llm.corpus import Corpus, held_out
from loadledger.llm.fuzzy_trie import FuzzyTrie, max_edit_distance
from loadledger.llm.toxicity import (
    Lexicon,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    get_physical_plan,
    generate_text,
)
from tests.support import create_df, get_sample_folder, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
MODEL = ToxicityModel(
    Lexicon({"idiot": 1.0, "worthless": 1.0}, innocent=frozenset({"idiom"}))
)


def test_fuzzy_trie_matches_brute_force_edit_distance():
    rng = random.Random(1)
    terms = {"".join(rng.choices("abé", k=rng.randint(1, 11))) for _ in range(60)}
    trie = FuzzyTrie(terms)
    for _ in range(500):
        word = "".join(rng.choices("abé", k=rng.randint(0, 12)))
        distances = ((brute_force.edit_distance(word, term), term) for term in terms)
        matches = [
            (edits, term)
            for edits, term in distances
            if edits <= max_edit_distance(term)
        ]
        assert trie.nearest(word) == min(matches, default=None)


def test_matches_misspellings_but_not_similar_words(spark):
    texts = ["You ID1OT, so wrthles!", "id*ot", "an idiom", "idiotically"]
    texts.append(generate_text(0, 50_000) + " idiot")
    scored_df = score_toxicity(create_documents_df(spark, texts), MODEL)
    assert collect_sorted_by_id(scored_df, "terms", "predicted") == [
        (["idiot", "worthless"], 1),
        (["idiot"], 0),
        ([], 0),
        ([], 0),
        (["idiot"], 1),
    ]
    assert "Exchange" not in get_physical_plan(scored_df)


def test_context_distinguishes_quotation_from_abuse(spark):
    texts = [
        "you idiot",
        "such an idiot",
        "the critic wrote idiot",
        'the sign read "idiot"',
        "> idiot\nplease stop",
        'they said "you idiot"',
        'they said "hello" and much later, after a long pause, idiot',
    ]
    assert collect_sorted_by_id(
        score_toxicity(create_documents_df(spark, texts), MODEL), "abuse", "quotation"
    ) == [
        (1.5, 0.0),
        (1.0, 0.0),
        (0.5, 0.5),
        (0.25, 0.75),
        (0.25, 0.75),
        (0.0, 1.0),
        (1.0, 0.0),
    ]


def test_uses_only_known_terms_without_valid_labels(spark):
    docs_df = create_documents_df(spark, [*EDGE_CASE_TEXTS, "you Nitwit"])
    labels_df = create_df(spark, [(None, 1), (3, None), (4, 7)], LABELS_SCHEMA)
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df, known_terms=["NITWIT"])
    )
    assert collect_sorted_by_id(scored_df, "predicted") == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1]


def test_held_out_auc_recall_and_precision_exceed_thresholds(spark):
    folder = get_sample_folder("sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labeled_df = scored_df.join(Corpus(spark, folder).table("labels"), "doc_id")
    rows = collect_tuples(labeled_df.select("score", "predicted", "toxic"))
    scores, predictions, labels = zip(*rows, strict=True)
    assert brute_force.area_under_curve(scores, labels) > 0.95
    true_positives = sum(map(min, predictions, labels))
    assert true_positives > 0.9 * sum(labels) and true_positives > 0.97 * sum(
        predictions
    )


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    corpus = Corpus(spark, get_sample_folder("sf0.001"))
    flipped_label = when(held_out("toxic"), 1 - col("toxic")).otherwise(col("toxic"))
    corpus.table("labels").withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts_df = corpus.table("documents").select("doc_id", "text").repartition(3)
    texts_df.write.parquet(f"{tmp_path}/documents.parquet")
    before_df, after_df = (
        queries.toxicity_scores(spark, str(path)) for path in (corpus.folder, tmp_path)
    )
    assert collect_sorted_by_id(before_df, "score") == collect_sorted_by_id(
        after_df, "score"
    )
