"""Predict a meter's property type from its usage to find missing or incorrect register entries.

The model is Gaussian naive Bayes. Its sufficient statistics are per-type sums, so a meter's own
contribution can be subtracted. This gives leave-one-out predictions from a single fit: no meter is
classified by a model trained on its own label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from loadledger.functions import clock
from loadledger.functions.exact import exact_mean
from loadledger.functions.labels import normalize_property_type
from loadledger.operators.prepare import clean_readings
from loadledger.workspace import materialize

_HOURS_PER_DAYPART = 3
# Quantize features to whole thousandths so that subtracting a meter from a sum is exact.
_QUANTIZATION_STEPS = 1000
# Prior variance and its weight as a pseudo-count of meters, to regularize types with few examples.
_PRIOR_VARIANCE = (0.1 * _QUANTIZATION_STEPS) ** 2
_PRIOR_VARIANCE_WEIGHT = 2


def usage_features(readings: DataFrame) -> DataFrame:
    """Build per-meter ``features``: log mean load, then relative daypart and weekend loads."""

    def log_mean(condition: Column) -> Column:
        return log1p(exact_mean(when(condition, F.abs("wattage"))))

    overall_level = log_mean(lit(True))
    daypart_conditions = [
        col("hour_of_day").between(start_hour, start_hour + _HOURS_PER_DAYPART - 1)
        for start_hour in range(0, clock.HOURS_PER_DAY, _HOURS_PER_DAYPART)
    ]
    relative_levels = [
        coalesce(log_mean(condition) - overall_level, lit(0.0))
        for condition in (*daypart_conditions, clock.is_weekend("day_of_week"))
    ]
    features = array(
        *(
            rint(feature * _QUANTIZATION_STEPS)
            for feature in (overall_level, *relative_levels)
        )
    )
    return clean_readings(readings).groupBy("device_id").agg(features.alias("features"))


def classify_property_types(
    readings: DataFrame, devices: DataFrame, examples: int = 10_000
) -> DataFrame:
    """Return each reporting meter's ``known_type`` and leave-one-out ``predicted_type``.

    To bound its size, each meter's model is trained on at most ``examples`` other labelled meters,
    selected in order of id hash. It covers every type in that sample.
    """
    meters = materialize(
        usage_features(readings)
        .join(devices, "device_id")
        .select(
            "device_id",
            normalize_property_type("property_type").alias("known_type"),
            "features",
        )
    )
    sample_key = struct(xxhash64("device_id"), "device_id")
    example = struct(sample_key.alias("draw"), "known_type", "features")
    # Sample one extra example: sampled meters exclude themselves, and all others exclude the extra.
    sample = materialize(
        meters.dropna(subset="known_type").orderBy(sample_key).limit(examples + 1)
    )
    extra_example = sample.agg(when(count("*") > examples, F.max(example)))
    model = _aggregate_by_type(sample).agg(
        collect_list(struct("type", "meters", "sums"))
    )
    is_out_of_sample = isnull("known_type") | (sample_key > col("spare.draw"))
    type_scores = F.filter(
        transform("model", _score_candidate_type), lambda x: x["score"].isNotNull()
    )
    return (
        meters.withColumns({"model": model.scalar(), "spare": extra_example.scalar()})
        .withColumn("left_out", when(is_out_of_sample, col("spare")).otherwise(example))
        .select(
            "device_id",
            "known_type",
            array_max(type_scores)["type"].alias("predicted_type"),
        )
    )


def _aggregate_by_type(meters: DataFrame) -> DataFrame:
    """Compute the meter count and each feature's sum and sum of squares per ``type``."""
    value = col("value")
    return (
        meters.dropna(subset="known_type")
        .select(
            col("known_type").alias("type"),
            posexplode("features").alias("index", "value"),
        )
        .groupBy("type", "index")
        .agg(
            count("*").alias("meters"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("squares"),
        )
        .groupBy("type", "meters")
        .agg(
            sort_array(collect_list(struct("index", "total", "squares"))).alias("sums")
        )
    )


def _score_candidate_type(candidate: Column) -> Column:
    """Return a ``type``'s unnormalized log-posterior ``score``, null if it has no examples left."""
    is_left_out_type = candidate["type"].eqNullSafe(col("left_out.known_type"))
    num_examples = candidate["meters"] - is_left_out_type.cast("int")

    def log_likelihood(value: Column, sums: Column) -> Column:
        left_out_value = when(
            is_left_out_type, col("left_out.features")[sums["index"]]
        ).otherwise(0.0)
        total = sums["total"] - left_out_value
        sum_of_squares = sums["squares"] - left_out_value * left_out_value
        mean = try_divide(total, num_examples)
        variance = (
            sum_of_squares - total * mean + _PRIOR_VARIANCE_WEIGHT * _PRIOR_VARIANCE
        ) / (num_examples + _PRIOR_VARIANCE_WEIGHT)
        return -(log(variance) + F.pow(value - mean, 2) / variance) / 2

    score = aggregate(
        zip_with("features", candidate["sums"], log_likelihood),
        log(num_examples),
        lambda acc, x: acc + x,
    )
    return struct(score.alias("score"), candidate["type"].alias("type"))


def accuracy_by_type(predictions: DataFrame) -> DataFrame:
    """Compute the meter count and prediction accuracy for each known type."""
    is_correct = col("predicted_type").eqNullSafe(col("known_type"))
    return (
        predictions.dropna(subset="known_type")
        .groupBy("known_type")
        .agg(count("*").alias("meters"), avg(is_correct.cast("int")).alias("accuracy"))
    )
