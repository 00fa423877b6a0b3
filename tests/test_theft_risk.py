"""Tests for theft probabilities, using synthetic meters and inspections."""

import random

import pytest

from loadledger.models.theft import SIGNAL_WEIGHTS
from loadledger.models.theft_risk import (
    hit_rates,
    inspection_findings,
    theft_probabilities,
)
from tests.support import assert_same_rows, parse_timestamp, create_df, collect_tuples

SIGNALS_SCHEMA = ", ".join(
    ["device_id string", *(f"{name} double" for name in SIGNAL_WEIGHTS)]
)


def create_inspections_df(spark, outcomes):
    rows = [
        (n, meter, parse_timestamp("2021-04-01"), outcome)
        for n, (meter, outcome) in enumerate(outcomes)
    ]
    return create_df(spark, rows, "inspections")


def test_confirmed_outcome_overrides_cleared_and_no_access_is_ignored(spark):
    outcomes = [
        ("A", "cleared"),
        ("A", "confirmed"),
        ("A", "cleared"),
        ("B", "cleared"),
    ]
    outcomes += [
        ("B", "no_access"),
        ("C", "no_access"),
        ("D", None),
        (None, "confirmed"),
    ]
    assert_same_rows(
        inspection_findings(create_inspections_df(spark, outcomes)),
        [("A", True), ("B", False)],
    )


def test_model_learns_predictive_signal_without_holdout_leakage(spark):
    rng = random.Random(0)
    true_labels = {f"M{n}": n % 5 == 0 for n in range(200)}
    rows = [
        (meter, rng.random(), rng.random(), 0.0, 0.8 * is_theft)
        for meter, is_theft in true_labels.items()
    ]

    def fit_predict(labels):
        outcomes = [
            (meter, "confirmed" if is_theft else "cleared")
            for meter, is_theft in labels.items()
        ]
        result = theft_probabilities(
            create_df(spark, rows, SIGNALS_SCHEMA),
            create_inspections_df(spark, outcomes),
        )
        return sorted(
            collect_tuples(result.select("device_id", "held_out", "probability"))
        )

    predictions = fit_predict(true_labels)
    assert {
        meter: probability for meter, _, probability in predictions
    } == pytest.approx(
        {meter: float(is_theft) for meter, is_theft in true_labels.items()}, abs=0.1
    )
    assert 30 < sum(held_out for _, held_out, _ in predictions) < 70
    assert (
        fit_predict(
            {
                meter: true_labels[meter] != held_out
                for meter, held_out, _ in predictions
            }
        )
        == predictions
    )


def test_probability_increases_with_signal_strength_without_inspections(spark):
    signals = create_df(
        spark, [("A", 0.0, 0.0, 0.0, 0.0), ("B", 0.9, 0.9, 0.5, 0.5)], SIGNALS_SCHEMA
    )
    result = theft_probabilities(signals, create_inspections_df(spark, []))
    probabilities = dict(collect_tuples(result.select("device_id", "probability")))
    assert 0 <= probabilities["A"] < probabilities["B"] <= 1


def test_hit_rates_count_only_labelled_holdout_meters(spark):
    rows = [(1.0, True, True), (0.8, False, True), (0.1, False, True)]
    rows += [(0.1, None, True), (0.1, True, False)]
    meters = create_df(
        spark, rows, "probability double, theft_found boolean, held_out boolean"
    )
    assert collect_tuples(hit_rates(meters)) == [
        (0.0, 1, 10.0, 0.0),
        (0.8, 2, 90.0, 50.0),
    ]
