"""Test models for agreement with brute-force results, holdout accuracy and data leakage."""

import itertools
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from loadledger.models import anomaly, forecast
from loadledger.models.daily_cycle import daily_cycle_fit
from loadledger.models.elasticity import price_elasticity
from loadledger.models.neighbours import nearest_neighbours
from loadledger.models.property_type import accuracy_by_type, classify_property_types
from loadledger.models.shapes import cluster_shapes, load_shapes
from loadledger.models.tariff_design import design_tariff
from loadledger.models.theft import rank_suspects, theft_signals
from loadledger.operators.billing import priced_readings
from loadledger.queries import models
from loadledger.sources.dataset import Dataset
from loadledger.sources.lookups import load_tariffs
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    create_df,
    make_reading,
    create_readings_df,
    get_sample_folder,
    collect_tuples,
)

MONDAY = parse_timestamp("2021-03-01")
SHAPES_SCHEMA = "device_id string, shape array<double>"


@pytest.fixture
def data(spark, folders):
    return Dataset(spark, folders["sample"])


def to_pandas(rows):
    return rows.toArrow().to_pandas()


def area_under_roc(scored):
    labelled = scored[scored.is_anomaly.isin([0, 1])]
    is_positive = labelled.is_anomaly == 1
    rank_sum = labelled.score.rank()[is_positive].sum()
    num_positives = is_positive.sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~is_positive).sum()
    )


def make_hourly_readings(device_id, wattages, **overrides):
    return [
        make_reading(device_id, MONDAY + timedelta(hours=hour), wattage, **overrides)
        for hour, wattage in enumerate(wattages)
    ]


def test_unsupervised_scores_detect_anomalies_without_label_leakage(data):
    feed = data.table("readings")
    scored = to_pandas(anomaly.score_unsupervised(feed))
    assert area_under_roc(scored) > 0.98
    assert np.isfinite(scored.score).all() and (scored.score >= 0).all()
    assert scored.is_anomaly.isna().any()

    unlabelled_feed = feed.withColumn("is_anomaly", lit(None).cast("int")).repartition(
        5
    )
    assert sorted(
        to_pandas(anomaly.score_unsupervised(unlabelled_feed)).score
    ) == sorted(scored.score)


def test_classifier_is_accurate_on_holdout_period(spark, data):
    result = models.anomaly_classifier(spark, data.folder)
    scored = to_pandas(result)
    assert scored.timestamp.min() == MONDAY
    assert area_under_roc(scored) > 0.98
    assert (scored.predicted == (scored.score >= 0.5)).all()
    true_positives = (scored.predicted * scored.is_anomaly).sum()
    metrics = anomaly.evaluate_classifier(result).first()
    assert metrics.precision == true_positives / scored.predicted.sum()
    assert metrics.recall == true_positives / scored.is_anomaly.sum()
    assert metrics.f1 > 0.8


def test_holdout_labels_do_not_affect_scores(spark, folders, tmp_path):
    feed = Dataset(spark, folders["odd"]).table("readings")
    altered_label = expr(
        "CASE WHEN timestamp < '2021-03-01' THEN is_anomaly "
        "WHEN device_id = 'SM-0' THEN 1 - is_anomaly END"
    )
    scores = []
    for name, df in {
        "given": feed,
        "changed": feed.withColumn("is_anomaly", altered_label),
    }.items():
        train_df, test_df = anomaly.split_train_test(df, MONDAY.date())
        anomaly.train_classifier(train_df, str(tmp_path / name))
        scored = anomaly.classify(test_df, str(tmp_path / name))
        scores.append(scored.where("device_id = 'SM-0'").drop("is_anomaly"))
    assert_same_rows(*scores)


FORECASTS = [forecast.meter_load_forecast, forecast.fleet_load_forecast]


@pytest.mark.parametrize("predict", FORECASTS)
def test_forecasts_beat_weekly_seasonal_naive_baseline(data, predict):
    readings = data.readings()
    result = predict(readings, date(2021, 3, 15))
    forecasts = to_pandas(result)

    clean = to_pandas(readings.where("is_anomaly = 0"))
    hourly_groups = clean.groupby(
        ["device_id", clean.timestamp.dt.floor("h").rename("hour_start")]
    )
    keys = [name for name in ("device_id", "hour_start") if name in forecasts]
    actual = hourly_groups.wattage.mean().groupby(keys).sum().reset_index()
    baseline = actual.assign(hour_start=actual.hour_start + timedelta(days=7))
    expected = actual[actual.hour_start >= parse_timestamp("2021-03-15")].merge(
        baseline, "left", keys
    )
    np.testing.assert_allclose(
        forecasts.sort_values(keys)[["actual_w", "naive_w"]],
        expected[["wattage_x", "wattage_y"]],
    )

    assert np.isfinite(forecasts.forecast_w).all()
    errors = dict(
        collect_tuples(forecast.forecast_errors(result).select("forecast", "mae_w"))
    )
    assert errors["naive_w"] == pytest.approx(
        (forecasts.naive_w - forecasts.actual_w).abs().mean()
    )
    assert errors["forecast_w"] < 0.85 * errors["naive_w"]


@pytest.mark.parametrize("predict", FORECASTS)
def test_forecast_has_no_same_day_leakage(spark, predict):
    history = make_hourly_readings(
        "old", [100 + hour % 24 + hour // 24 for hour in range(240)]
    )
    forecast_start = parse_timestamp("2021-03-11")

    def forecast_first_day(wattage, new_device_ids):
        holdout_rows = [
            make_reading(
                device_id, forecast_start + timedelta(hours=hour), wattage + hour
            )
            for device_id in ("old", *new_device_ids)
            for hour in range(48)
        ]
        result = predict(
            create_readings_df(spark, history + holdout_rows), forecast_start.date()
        )
        first_day = result.where("hour_start < '2021-03-12'")
        return first_day.select("hour_start", "forecast_w").distinct()

    assert_same_rows(
        forecast_first_day(100, ["new"]), forecast_first_day(9000, ["new", "newer"])
    )


@pytest.mark.parametrize("predict", FORECASTS)
@pytest.mark.parametrize("silent_days", [38, 7000])
def test_forecast_uses_meter_history_regardless_of_age(spark, predict, silent_days):
    resumed_at = MONDAY + timedelta(days=35 + silent_days)
    rows = [
        *make_hourly_readings("A", [5000] * 35 * 24),
        make_reading("A", resumed_at, 1),
    ]
    [forecast_w] = collect_tuples(
        predict(create_readings_df(spark, rows), resumed_at.date()).select("forecast_w")
    )
    assert forecast_w == pytest.approx([5000])


def test_elasticities_match_least_squares(spark):
    rng = np.random.default_rng(9)
    tariffs = load_tariffs(
        spark, [("low", 0, 3, 10.0), ("high", 2, 5, 20.0), ("free", 5, 6, 0.0)]
    )
    changed_at = MONDAY + timedelta(days=3, hours=3, minutes=20)
    rows = [(MONDAY, "once", 5.0, 0), (MONDAY, "A", -1.0, 0), (MONDAY, "A", 9.0, 1)]
    observations = []
    for device_id, elasticity in {"A": 0.3, "B": -0.1}.items():
        for day, hour, minute in rng.integers(0, [7, 7, 60], (120, 3)).tolist():
            ts = MONDAY + timedelta(days=day, hours=hour, minutes=minute)
            price = 10 * (hour < 3) + (35 if ts >= changed_at else 20) * (2 <= hour < 5)
            rows.append(
                (
                    ts,
                    device_id,
                    rng.lognormal(hour, 0.1) * max(price, 1) ** -elasticity,
                    0,
                )
            )
            if price:
                observations.append(
                    (device_id, hour, day, np.log(price), np.log(rows[-1][2]))
                )

    def fit_least_squares(device_ids):
        subset = [row for row in observations if row[0] in device_ids]
        levels = [
            (device_id, field, value)
            for device_id in device_ids
            for field in (1, 2)
            for value in range(7)
        ]
        design_matrix = [
            [-row[3], *(row[0] == d and row[f] == v for d, f, v in levels)]
            for row in subset
        ]
        return (
            len(subset),
            np.linalg.lstsq(np.array(design_matrix), [row[4] for row in subset])[0][
                0
            ].item(),
        )

    tariff_changes = create_df(spark, [(1, "high", changed_at, 35.0)], "tariff_changes")
    count, pooled_elasticity = fit_least_squares("AB")
    expected = [(device_id, *fit_least_squares(device_id)) for device_id in "AB"]
    assert_same_rows(
        price_elasticity(
            create_df(spark, rows, "trial_readings"), tariffs, tariff_changes
        ),
        [*expected, ("once", 1, None), (None, count + 1, pooled_elasticity)],
    )


def test_daily_cycle_matches_least_squares(spark):
    rng = np.random.default_rng(8)
    hours = np.concatenate([np.arange(168), rng.integers(0, 400, 300)])
    angle = 2 * np.pi * hours / 24
    harmonics = [np.sin(angle), np.cos(angle), np.sin(2 * angle), np.cos(2 * angle)]
    design_matrix = np.column_stack(
        [np.ones_like(angle), *harmonics, hours // 24 % 7 >= 5]
    )
    wattages = np.round(
        design_matrix @ [500, 80, -60, 40, 20, 90] + rng.normal(0, 50, len(hours)), 2
    )
    coefficients, squared_error = np.linalg.lstsq(design_matrix, wattages)[:2]

    rows = [
        make_reading("noisy", MONDAY + timedelta(hours=int(hour), minutes=20), wattage)
        for hour, wattage in zip(hours, wattages, strict=True)
    ]
    rows += make_hourly_readings("flat", [1234.56] * 168) + make_hourly_readings(
        "weekdays only", [100] * 120
    )
    assert_same_rows(
        daily_cycle_fit(create_readings_df(spark, rows)),
        [
            (
                "noisy",
                468,
                *coefficients.tolist(),
                float(np.sqrt(squared_error[0] / 468)),
            ),
            ("flat", 168, 1234.56, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_load_shape_requires_all_hours_and_positive_mean(spark):
    rows = make_hourly_readings("small", [1, 3] * 12) + make_hourly_readings(
        "large", [70, 210] * 12
    )
    rows += make_hourly_readings("short", [1] * 23) + make_hourly_readings(
        "balanced", [0.1, 0.2, -0.3] * 8
    )
    shapes = load_shapes(create_readings_df(spark, rows))
    assert_same_rows(shapes, [("small", [0.5, 1.5] * 12), ("large", [0.5, 1.5] * 12)])


@pytest.mark.parametrize(
    ("meters", "block_size", "least_recall"),
    [(1, 64, 1), (4, 64, 1), (60, 64, 1), (900, 256, 0.95)],
)
def test_neighbours_match_brute_force(spark, meters, block_size, least_recall):
    rng = np.random.default_rng(9)
    centroids = rng.normal(1, 0.3, (8, 24))
    points = centroids[rng.integers(0, 8, meters)] + rng.normal(0, 0.1, (meters, 24))
    points[: meters // 3] = points[0]
    shapes = create_df(
        spark,
        [(f"{n:04d}", point.tolist()) for n, point in enumerate(points)],
        SHAPES_SCHEMA,
    )
    neighbours = to_pandas(nearest_neighbours(shapes, block_size=block_size))

    k = min(5, meters - 1)
    neighbours = neighbours.sort_values(["device_id", "distance", "neighbour_id"])
    assert neighbours.position.tolist() == list(range(1, k + 1)) * meters
    query_idx = neighbours.device_id.astype(int)
    neighbour_idx = neighbours.neighbour_id.astype(int)
    assert (query_idx != neighbour_idx).all()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.testing.assert_allclose(
        neighbours.distance, distances[query_idx, neighbour_idx], atol=1e-12
    )
    in_top_k = neighbours.distance <= np.sort(distances, axis=1)[query_idx, k] + 1e-12
    assert in_top_k.sum() >= least_recall * len(neighbours)


def test_clusters_converge_and_explain_most_variance(data):
    shapes = load_shapes(data.readings())
    assignments, centroids = map(to_pandas, cluster_shapes(shapes))
    assignments = assignments.merge(to_pandas(shapes)).sort_values("device_id")
    points = np.stack(assignments["shape"])
    assert assignments.cluster.unique().tolist() == list(range(6))

    means = np.stack(
        [points[assignments.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    centroids = centroids.sort_values("cluster")
    np.testing.assert_allclose(np.stack(centroids.centre), means)
    assert centroids["size"].tolist() == np.bincount(assignments.cluster).tolist()
    np.testing.assert_allclose(
        assignments.distance,
        np.linalg.norm(points[:, None] - means, axis=2).min(axis=1),
        atol=1e-12,
    )
    assert (assignments.distance**2).sum() < 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_one_cluster_per_distinct_shape_when_fewer_shapes_than_clusters(spark):
    rows = [
        row
        for n in range(1, 9)
        for row in make_hourly_readings(f"b{n}", [0.1 * n, 0.7 * n] * 12)
    ]
    assignments, _ = cluster_shapes(
        load_shapes(
            create_readings_df(spark, rows + make_hourly_readings("a", [5] * 24))
        )
    )
    assert_same_rows(
        assignments, [("a", 0, 0.0), *((f"b{n}", 1, 0.0) for n in range(1, 9))]
    )


def test_property_type_classifier_meets_accuracy_threshold(spark):
    dataset = Dataset(spark, get_sample_folder("sf0.1"))
    accuracy = to_pandas(
        accuracy_by_type(
            classify_property_types(dataset.readings(), dataset.table("devices"))
        )
    )
    assert np.average(accuracy.accuracy, weights=accuracy.meters) > 0.68


@pytest.mark.parametrize(
    ("entered", "predicted"),
    [
        (("shop", "shop", "flat"), "shop"),
        (("flat", "shop", "flat"), "shop"),
        (("palace", "shop", "flat"), "shop"),
        (("shop", None, "flat"), "flat"),
        (("shop", None, " "), None),
    ],
)
def test_property_type_prediction_excludes_own_label(spark, entered, predicted):
    rows = make_hourly_readings("A", [10] * 12 + [900] * 12) + make_hourly_readings(
        "B", [12] * 12 + [800] * 12
    )
    rows += make_hourly_readings("C", [200] * 24)
    devices = [
        (device_id, None, label, 1)
        for device_id, label in zip("ABC", entered, strict=True)
    ]
    result = classify_property_types(
        create_readings_df(spark, rows), create_df(spark, devices, "devices")
    )
    assert result.where("device_id = 'A'").first().predicted_type == predicted


def test_property_type_classifier_supports_many_classes(spark):
    rows, devices = [], []
    for type_id, meter_idx in itertools.product(range(1, 131), range(4)):
        wattages = [
            (900 if type_id >> hour // 3 & 1 else 100) + meter_idx for hour in range(24)
        ]
        rows += make_hourly_readings(f"{type_id}-{meter_idx}", wattages)
        devices.append((f"{type_id}-{meter_idx}", None, f"type {type_id}", 1))
    result = classify_property_types(
        create_readings_df(spark, rows), create_df(spark, devices, "devices")
    )
    assert result.where("known_type = predicted_type").count() == 520


@pytest.mark.parametrize("name", "ABC")
def test_own_label_does_not_affect_training_example_selection(spark, name):
    readings = create_readings_df(
        spark, [make_reading(device_id, MONDAY, 100) for device_id in "ABC"]
    )
    predictions = set()
    for label in (None, "own"):
        devices = [
            (device_id, None, label if device_id == name else device_id, 1)
            for device_id in "ABC"
        ]
        result = classify_property_types(
            readings, create_df(spark, devices, "devices"), examples=1
        )
        predictions.add(result.where(col("device_id") == name).first().predicted_type)
    assert len(predictions) == 1 and predictions < set("abc")


def test_neighbour_search_raises_when_stalled(spark):
    shapes = create_df(spark, [("A", [0.0]), ("B", [1.0])], SHAPES_SCHEMA)
    with pytest.raises(RuntimeError, match="stuck"):
        nearest_neighbours(shapes, recall=1.1)


def test_each_tampering_type_ranks_above_untampered_meters(spark):
    baseline = [500 + 10 * (hour % 24) for hour in range(480)]
    rows = [
        row for i in range(6) for row in make_hourly_readings(f"honest {i}", baseline)
    ]
    rows += make_hourly_readings(
        "bypassed", baseline[:300] + [wattage / 2 for wattage in baseline[300:]]
    )
    rows += make_hourly_readings(
        "shunted", baseline, current=9.0
    ) + make_hourly_readings("too low", [60] * 480)
    rows += make_hourly_readings("spiking", baseline) + make_hourly_readings(
        "spiking", [4000] * 40, is_anomaly=1
    )
    device_ids = {row[1] for row in rows}
    devices = create_df(
        spark, [(device_id, None, "Flat", 2) for device_id in device_ids], "devices"
    )
    ranking = rank_suspects(theft_signals(create_readings_df(spark, rows), devices))
    assert sorted(
        collect_tuples(ranking.select("position", "device_id", "reasons", "drop_date"))
    )[:5] == [
        (1, "shunted", "sensor_mismatch", None),
        (2, "bypassed", "lasting_drop", date(2021, 3, 13)),
        (3, "too low", "peer_shortfall", None),
        (4, "spiking", "excess_spikes", None),
        (5, "honest 0", "", None),
    ]


def test_designed_tariff_reduces_peak_within_revenue_and_bill_constraints(spark, data):
    readings, tariffs, devices = data.meter_tables()
    design = design_tariff(readings, tariffs, devices)
    bands = to_pandas(design)
    assert [0, *bands.end_hour] == [*bands.start_hour, 24]
    assert bands.peak_reduction_pct[0] > 0

    def compute_bills(tariff):
        priced = to_pandas(priced_readings(readings, tariff, devices))
        return priced.groupby("device_id").cost_gbp.sum()

    current_bills = compute_bills(tariffs)
    proposed_bills = compute_bills(load_tariffs(spark, design))
    revenue = (bands.expected_kwh * bands.rate_pence_per_kwh).sum() / 100
    assert revenue == pytest.approx(current_bills.sum(), rel=1e-3)
    assert (
        (proposed_bills > 1.05 * current_bills).sum()
        == bands.meters_over_limit[0]
        <= 0.05 * len(current_bills)
    )


def test_tariff_is_unchanged_when_no_bill_increase_is_allowed(data):
    design = design_tariff(*data.meter_tables(), bill_limit_pct=0, share_over_limit=0)
    assert set(collect_tuples(design.select("tier_name", "peak_reduction_pct"))) == {
        ("unchanged", 0.0)
    }
