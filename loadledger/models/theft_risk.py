"""Estimate the probability that an inspection finds theft from past inspection outcomes.

The model is a logistic regression on the signals from :mod:`loadledger.models.theft`. Its
probabilities generalize to the whole fleet only if the inspected meters were sampled at random.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count,
    count_if,
    exp,
    floor,
    least,
    lit,
    pmod,
    xxhash64,
)

from loadledger.functions.exact import percent_of, round_report
from loadledger.models.theft import SIGNAL_WEIGHTS
from loadledger.workspace import materialize

_RISK_BANDS = 5


def inspection_findings(inspections: DataFrame) -> DataFrame:
    """Return the ``theft_found`` label for each meter with a confirmed or cleared inspection.

    An inspection can miss a theft, so one confirmed outcome overrides any number of cleared ones.
    """
    completed = inspections.filter(
        "device_id is not null and outcome in ('confirmed', 'cleared')"
    )
    any_confirmed = bool_or(col("outcome") == "confirmed")
    return completed.groupBy("device_id").agg(any_confirmed.alias("theft_found"))


def theft_probabilities(
    signals: DataFrame, inspections: DataFrame, num_folds: int = 4
) -> DataFrame:
    """Add ``probability``, a nullable ``theft_found`` and ``held_out`` to each meter's signals.

    One in ``num_folds`` meters is held out by a hash of its id and excluded from training.
    """
    meters = materialize(
        signals.join(inspection_findings(inspections), "device_id", "left").withColumn(
            "held_out", pmod(xxhash64("device_id"), num_folds) == 0
        )
    )
    probability = _fit_theft_model(
        meters.filter("theft_found is not null and not held_out")
    )
    return meters.withColumn("probability", round_report(probability, 4))


def hit_rates(probabilities: DataFrame) -> DataFrame:
    """Compare predicted and observed theft rates by probability band on labelled holdout meters."""
    band = least(floor(col("probability") * _RISK_BANDS), lit(_RISK_BANDS - 1))
    return (
        probabilities.filter("theft_found is not null and held_out")
        .groupBy((band / _RISK_BANDS).alias("probability_from"))
        .agg(
            count("*").alias("meters"),
            percent_of(F.sum("probability"), count("*")).alias("expected_pct"),
            percent_of(count_if("theft_found"), count("*")).alias("found_pct"),
        )
        .orderBy("probability_from")
    )


def _fit_theft_model(training_df: DataFrame) -> Column:
    """Fit the model and return the probability of ``theft_found`` as a column expression.

    Two pseudo-observations, a negative with all signals at 0 and a positive with all at 1, keep the
    fit well-defined when the training set is empty or has only one class.
    """
    signal_names = list(SIGNAL_WEIGHTS)
    pseudo_observations = training_df.sparkSession.range(2, numPartitions=1).select(
        array_repeat(col("id").cast("double"), len(signal_names)), "id"
    )
    observations = training_df.select(
        array(*signal_names).alias("signals"), col("theft_found").cast("long")
    )
    regression = LogisticRegression(labelCol="theft_found", regParam=0.001, maxIter=50)
    model = regression.fit(
        observations.union(pseudo_observations).withColumn(
            "features", array_to_vector("signals")
        )
    )
    signal_weights = zip(
        signal_names, model.coefficients.toArray().tolist(), strict=True
    )
    log_odds = model.intercept + sum(
        col(name) * weight for name, weight in signal_weights
    )
    return 1 / (1 + exp(-log_odds))
