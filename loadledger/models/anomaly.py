"""Detect anomalous readings in unlabelled feeds.

Both models use a reading's deviation from its meter's baseline for that hour and day type (weekday
or weekend). The baseline needs no labels, so it also covers meters that were never labelled.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    rint,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from loadledger.functions import clock
from loadledger.operators.skew import lookup_join
from loadledger.operators.validation import has_required_values
from loadledger.schemas import FEED_TYPES
from loadledger.workspace import materialize

SCORED_COLUMNS = ("timestamp", "device_id", "wattage", "is_anomaly")

# A slot is an hour of the day, with separate slots for weekdays and weekends.
_SLOT_KEYS = ["device_id", "slot"]
# Power is compared on an asinh scale: logarithmic, but linear below roughly this wattage.
_LOW_LOAD_W = 10.0
# Levels are quantized to whole thousandths so that their sums don't depend on row order.
_QUANTIZATION_STEPS = 1000
# Prior standard deviation for meters with few readings, and its weight as a pseudo-count.
_PRIOR_SPREAD = 0.3
_PRIOR_SPREAD_WEIGHT = 20
# Pseudo-count that shrinks each slot's baseline towards the meter's overall mean level.
_OVERALL_LEVEL_WEIGHT = 0.5

# Deviation, spread and label of three typical readings. They keep the classifier well defined when
# the training data is empty or contains only one class.
_PRIOR_EXAMPLES = (
    (0.0, _PRIOR_SPREAD, 0),
    (3.0, _PRIOR_SPREAD, 1),
    (-3.0, _PRIOR_SPREAD, 1),
)


def with_deviation(feed: DataFrame) -> DataFrame:
    """Return valid readings with ``departure``, their log ratio to the baseline, and its ``spread``.

    The baseline is leave-one-out, so an outlier can't mask itself in a short history. ``departure``
    compares magnitudes only; ``swing`` also accounts for power flowing against the usual direction.
    """
    is_weekend = clock.is_weekend(clock.day_of_week("timestamp")).cast("int")
    required_types = {
        name: dtype for name, dtype in FEED_TYPES.items() if name != "is_anomaly"
    }
    readings = feed.filter(has_required_values(required_types)).withColumns(
        {
            "slot": clock.hour_of_day("timestamp") + clock.HOURS_PER_DAY * is_weekend,
            "level": rint(asinh(F.abs("wattage") / _LOW_LOAD_W) * _QUANTIZATION_STEPS),
        }
    )
    level = col("level")
    count = col("count")
    total = col("total")
    baseline = (total - level + _OVERALL_LEVEL_WEIGHT * col("overall")) / (
        count - 1 + _OVERALL_LEVEL_WEIGHT
    )
    signed_level = when(col("wattage") * col("direction") < 0, -level).otherwise(level)
    return lookup_join(
        readings, materialize(_compute_baselines(readings)), _SLOT_KEYS
    ).select(
        *feed.columns,
        ((level - baseline) / _QUANTIZATION_STEPS).alias("departure"),
        (F.abs(signed_level - baseline) / _QUANTIZATION_STEPS).alias("swing"),
        "spread",
    )


def _compute_baselines(readings: DataFrame) -> DataFrame:
    """Compute ``count`` and ``total`` level per slot, plus the meter's mean, spread and direction."""
    level = col("level")
    count = col("count")
    total = col("total")
    meter_window = Window.partitionBy("device_id")
    sum_squared_errors = (
        F.sum(rint(col("squares") - total * total / count)).over(meter_window)
        / _QUANTIZATION_STEPS**2
    )
    variance = (sum_squared_errors + _PRIOR_SPREAD_WEIGHT * _PRIOR_SPREAD**2) / (
        F.sum(count - 1).over(meter_window) + _PRIOR_SPREAD_WEIGHT
    )
    return (
        readings.groupBy(*_SLOT_KEYS)
        .agg(
            F.count("*").alias("count"),
            F.sum(level).alias("total"),
            F.sum(level * level).alias("squares"),
            F.sum(signum("wattage")).alias("direction"),
        )
        .withColumns(
            {
                "overall": F.sum(total).over(meter_window)
                / F.sum(count).over(meter_window),
                "spread": sqrt(variance),
                "direction": signum(F.sum("direction").over(meter_window)),
            }
        )
        .drop("squares")
    )


def score_unsupervised(feed: DataFrame) -> DataFrame:
    """Score each valid reading by its absolute z-score: ``swing`` over the meter's ``spread``."""
    return with_deviation(feed).select(
        *SCORED_COLUMNS, (col("swing") / col("spread")).alias("score")
    )


def split_train_test(feed: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows labelled 0 or 1, with deviations added, into train (before ``cutoff``) and test."""
    labelled = with_deviation(feed).filter(col("is_anomaly").isin(0, 1))
    is_before_cutoff = col("timestamp") < clock.midnight_literal(cutoff)
    return labelled.filter(is_before_cutoff), labelled.filter(~is_before_cutoff)


def _features() -> list[Column]:
    deviation = col("departure")
    spread = col("spread")
    increase = greatest(deviation, lit(0.0))
    decrease = greatest(-deviation, lit(0.0))
    return [increase, decrease, increase / spread, decrease / spread, log(spread)]


def train_classifier(train_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to labelled rows from :func:`with_deviation`; save it to a new path.

    Rows are first aggregated into fine-grained bins, so the optimiser iterates over a few thousand
    weighted examples in a deterministic order, regardless of the size of the training data.
    """
    prior_examples = array(
        *(
            struct(
                lit(deviation).alias("departure"),
                lit(spread).alias("spread"),
                lit(label).alias("is_anomaly"),
            )
            for deviation, spread, label in _PRIOR_EXAMPLES
        )
    )
    examples = materialize(
        train_df.select("departure", "spread", "is_anomaly")
        .unionByName(train_df.sparkSession.tvf.inline(prior_examples))
        .groupBy(
            (rint(col("departure") * 20) / 20).alias("departure"),
            exp(rint(log("spread") * 10) / 10).alias("spread"),
            "is_anomaly",
        )
        .count()
        .orderBy("departure", "spread", "is_anomaly")
    ).withColumn("features", array_to_vector(array(*_features())))
    estimator = LogisticRegression(
        labelCol="is_anomaly", weightCol="count", regParam=1e-5, tol=1e-4
    )
    estimator.fit(examples).save(model_path)


def classify(readings: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model to rows from :func:`with_deviation`, adding ``score`` and ``predicted``."""
    model = LogisticRegressionModel.load(model_path)
    # Evaluating the model as a column expression is many times faster than model.transform().
    terms = zip(model.coefficients.toArray().tolist(), _features(), strict=True)
    log_odds = model.intercept + sum(weight * feature for weight, feature in terms)
    score = 1 / (1 + exp(-log_odds))
    return readings.select(
        *SCORED_COLUMNS,
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Return one row with the precision, recall and F1 of the predicted labels."""
    actual_positive = col("is_anomaly") == 1
    predicted_positive = col("predicted") == 1
    true_positives = count_if(actual_positive & predicted_positive)
    return predictions.agg(
        F.count("*").alias("scored_rows"),
        try_divide(true_positives, count_if(predicted_positive)).alias("precision"),
        try_divide(true_positives, count_if(actual_positive)).alias("recall"),
        try_divide(
            2 * true_positives, count_if(actual_positive) + count_if(predicted_positive)
        ).alias("f1"),
    )
