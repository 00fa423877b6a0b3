import random
import re

import numpy as np
import pytest

from loadledger.llm import queries, rows
from loadledger.llm.compression_quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from loadledger.llm.corpus import Corpus
from loadledger.llm.labels import Calibration, sample_labelled_documents
from loadledger.llm.quality_rules import evaluate_quality_rules, text_statistics
from loadledger.llm.robust_covariance import fit_mcd
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    get_physical_plan,
    generate_text,
)
from tests.support import create_df, get_sample_folder, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_low_quality_text(text):
    """Create synthetic low-quality text by uppercasing ``text`` and inserting symbols."""
    return text.upper().replace(" ", "!!! ### ")


def test_statistics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a b ", "\n", "\r\n", "#<", "é\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(300)
    ]
    texts += ["w " * n for n in (4, 5, 6, 9, 10)]
    texts += [f"a b c d e a b c d e {' '.join(map(str, range(n)))}" for n in (39, 40)]
    stats_df = text_statistics(create_documents_df(spark, texts))
    assert collect_sorted_by_id(stats_df, *COUNT_COLUMNS) == [
        brute_force.compute_text_statistics(text) for text in texts
    ]


def test_mcd_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[900.0, 500.0], [500.0, 400.0]])
    inliers = rng.multivariate_normal([100, -50], covariance, 4000)
    groups = {
        "pure": inliers,
        "mixed": [*inliers, *rng.normal([100, 50], 5, (1300, 2))],
        "few": inliers[:9],
    }
    points = [(name, list(point)) for name, group in groups.items() for point in group]
    fitted_df = fit_mcd(
        create_df(spark, points, "scope string, point array<double>"), 2, support=0.7
    )
    estimates = {
        name: (c, np.linalg.inv(np.reshape(p, (2, 2))))
        for name, c, p in collect_tuples(fitted_df)
    }
    assert set(estimates) == {"pure", "mixed"}
    assert estimates["pure"][1] == pytest.approx(covariance, rel=0.15)
    centre, scatter = estimates["mixed"]
    assert centre == pytest.approx([100, -50], abs=3)
    assert scatter / scatter[0, 0] == pytest.approx(
        covariance / covariance[0, 0], rel=0.1
    )


def test_quality_rules_detect_outliers_per_source(spark, at_scale, monkeypatch):
    monkeypatch.setattr(rows, "MOST_BROADCAST_ROWS", 0)
    clean_texts = [generate_text(seed, 100 + seed) for seed in range(150)]
    noisy_texts = [make_low_quality_text(text) for text in clean_texts]
    cases = [
        *((text, "calm", True) for text in clean_texts),
        *((text, None, True) for text in noisy_texts[:40]),
        *[(noisy_texts[0], "calm", False)] * 200,
        (clean_texts[0], None, False),
        (clean_texts[1], "tiny", True),
        (noisy_texts[1], "tiny", False),
        (None, "calm", False),
    ]
    texts, sources, expected_kept = map(list, zip(*cases, strict=True))
    result_df = evaluate_quality_rules(
        create_documents_df(spark, texts, sources=sources), least_peers=30
    )
    assert collect_sorted_by_id(result_df, "kept") == expected_kept
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(result_df))


def test_calibration_recovers_logistic_coefficients():
    rng = np.random.default_rng(4)
    true_model = Calibration(-1.0, (2.0, -0.5))
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < true_model.probability(features)
    fitted_model = Calibration(0.0, (0.0, 0.0)).refit(features, labels, pull=0.1)
    assert (fitted_model.bias, *fitted_model.weights) == pytest.approx(
        (-1.0, 2.0, -0.5), abs=0.08
    )


def test_labelled_sample_is_bounded_and_excludes_duplicates_and_conflicting_labels(
    spark,
):
    docs_df = create_documents_df(
        spark, ["same", "same", "torn", "torn", *map(str, range(96))]
    )
    labels_df = create_df(
        spark,
        [(2, 0), *((doc_id, 1) for doc_id in range(100) if doc_id != 2)],
        LABELS_SCHEMA,
    )
    full_sample = collect_tuples(
        sample_labelled_documents(docs_df, labels_df, "quality", 100).select("text")
    )
    assert sorted(full_sample) == sorted(
        (text,) for text in ["same", *map(str, range(96))]
    )
    assert (
        8 <= sample_labelled_documents(docs_df, labels_df, "quality", 10).count() <= 10
    )


def test_compression_model_scores_full_text(spark):
    clean_texts = [generate_text(seed, 200) for seed in range(60)]
    train_df = create_documents_df(
        spark,
        clean_texts[:40] + [make_low_quality_text(text) for text in clean_texts[40:]],
    )
    model = fit_quality_model(
        train_df, create_df(spark, [(i, int(i < 40)) for i in range(60)], LABELS_SCHEMA)
    )
    unseen_text = generate_text("new", 3000)
    test_df = create_documents_df(
        spark,
        [
            unseen_text,
            make_low_quality_text(unseen_text),
            unseen_text[:5000] + make_low_quality_text(unseen_text * 3),
            *EDGE_CASE_TEXTS,
        ],
    )
    scores = collect_sorted_by_id(score_quality(test_df, model), "score")
    assert scores[0] > 0.9 and max(scores[1:3]) < 0.1 and scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores)
    filtered_df = filter_by_quality_score(test_df, model)
    assert collect_sorted_by_id(filtered_df, "doc_id") == [
        i for i, score in enumerate(scores) if score >= 0.7
    ]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_compression_model_accepts_all_documents_without_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, create_df(spark, [], LABELS_SCHEMA))
    )
    assert collect_sorted_by_id(scored_df, "score", "predicted") == [
        (pytest.approx(0.75), 1)
    ] * len(EDGE_CASE_TEXTS)


def test_held_out_scores_are_accurate_and_calibrated(spark):
    data_dir = get_sample_folder("sf0.1")
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(Corpus(spark, data_dir).table("labels"), "doc_id")
    scores, predictions, labels = np.array(
        collect_tuples(labelled_df.select("score", "predicted", "quality"))
    ).T
    assert brute_force.area_under_curve(scores, labels) > 0.99
    assert (predictions == labels).mean() > 0.98
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)
