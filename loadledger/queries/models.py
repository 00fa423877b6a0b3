"""Model queries: scoring, forecasting, clustering and tariff design."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadledger.models import (
    anomaly,
    daily_cycle,
    elasticity,
    forecast,
    neighbours,
    property_type,
    shapes,
    tariff_design,
    theft,
    theft_risk,
)
from loadledger.sources.dataset import Dataset
from loadledger.sources.store import create_store

CLASSIFICATION_START_DATE = date(2021, 3, 1)
FORECAST_START_DATE = date(2021, 3, 15)


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each reading, relative to its meter."""
    return anomaly.score_unsupervised(Dataset(spark, data_dir).table("readings"))


def anomaly_classifier(
    spark: SparkSession, data_dir: str, start: date = CLASSIFICATION_START_DATE
) -> DataFrame:
    """Train an anomaly classifier on the readings before ``start`` and score the rest."""
    store = create_store(spark, "classifier")
    model_path = f"{store.root}/model"
    train_df, test_df = anomaly.split_train_test(
        Dataset(spark, data_dir).table("readings"), start
    )
    anomaly.train_classifier(train_df, model_path)
    scored_df = store.save("scores", anomaly.classify(test_df, model_path))
    store.report("quality", anomaly.evaluate_classifier(scored_df))
    return scored_df


def _store_and_evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Save the forecasts and report their error metrics."""
    store = create_store(forecasts.sparkSession, "forecast")
    saved_df = store.save("forecasts", forecasts)
    store.report("errors", forecast.forecast_errors(saved_df))
    return saved_df


def meter_load_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START_DATE
) -> DataFrame:
    """Return day-ahead forecasts and actuals of hourly load per meter, from ``start`` onwards."""
    return _store_and_evaluate_forecasts(
        forecast.meter_load_forecast(Dataset(spark, data_dir).readings(), start)
    )


def fleet_load_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START_DATE
) -> DataFrame:
    """Return day-ahead forecasts and actuals of hourly fleet demand, from ``start`` onwards."""
    return _store_and_evaluate_forecasts(
        forecast.fleet_load_forecast(Dataset(spark, data_dir).readings(), start)
    )


def similar_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's five nearest neighbours by daily load shape."""
    return neighbours.nearest_neighbours(
        shapes.load_shapes(Dataset(spark, data_dir).readings())
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign meters to six clusters by daily load shape; save the centroids and cluster sizes."""
    readings = Dataset(spark, data_dir).readings()
    assignments, centroids = shapes.cluster_shapes(shapes.load_shapes(readings))
    create_store(spark, "clusters").save("centres", centroids)
    return assignments


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each meter's baseline, two-peak daily cycle and weekend effect by least squares."""
    return daily_cycle.daily_cycle_fit(Dataset(spark, data_dir).readings())


def property_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each meter's property type from its usage and return it with the registered type."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "types")
    predictions = property_type.classify_property_types(
        dataset.readings(), dataset.table("devices")
    )
    saved_df = store.save("predictions", predictions)
    store.report("accuracy", property_type.accuracy_by_type(saved_df))
    return saved_df


def theft_suspect_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all meters by theft inspection priority, with the reasons for each ranking."""
    dataset = Dataset(spark, data_dir)
    return theft.rank_suspects(
        theft.theft_signals(dataset.readings(), dataset.table("devices"))
    )


def theft_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per meter the probability that an inspection finds theft, from past inspections."""
    dataset = Dataset(spark, data_dir)
    signals = theft.theft_signals(dataset.readings(), dataset.table("devices"))
    probabilities = theft_risk.theft_probabilities(
        signals, dataset.table("inspections")
    )
    create_store(spark, "theft").report(
        "hit_rates", theft_risk.hit_rates(probabilities)
    )
    return probabilities


def tariff_band_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design revenue-neutral time-of-use bands that cut peak demand and limit bill increases."""
    return tariff_design.design_tariff(*Dataset(spark, data_dir).meter_tables())


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand in the trial, per meter and overall."""
    dataset = Dataset(spark, data_dir)
    return elasticity.price_elasticity(
        dataset.table("trial_readings"),
        dataset.table("tariff_rates"),
        dataset.table("tariff_changes"),
    )
