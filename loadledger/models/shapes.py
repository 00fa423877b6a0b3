"""Compute normalized daily load shapes and cluster meters by shape."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from loadledger.functions.clock import HOURS_PER_DAY
from loadledger.functions.columns import ColumnOrName
from loadledger.functions.exact import exact_mean
from loadledger.operators.prepare import clean_readings
from loadledger.workspace import materialize

# Shapes that agree to this many decimals differ only by floating-point noise.
_SHAPE_DECIMALS = 10
_POINTS_PER_TASK = 100_000
_MAX_INITIALIZATIONS = 20


def load_shapes(readings: DataFrame) -> DataFrame:
    """Compute each meter's ``shape``: its 24 hourly means, normalized by their overall mean.

    Meters with a missing hour or a non-positive mean are dropped.
    """
    return (
        clean_readings(readings)
        .groupBy("device_id", "hour_of_day")
        .agg(exact_mean("wattage").alias("mean_w"))
        .groupBy("device_id")
        .agg(
            sort_array(collect_list(struct("hour_of_day", "mean_w"))).alias("hours"),
            exact_mean("mean_w").alias("day_w"),
        )
        .filter((F.size("hours") == HOURS_PER_DAY) & (col("day_w") > 0))
        .select(
            "device_id",
            transform("hours", lambda hour: hour["mean_w"] / col("day_w")).alias(
                "shape"
            ),
        )
    )


def shape_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance between two shapes."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 6, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Cluster meters with k-means, run to convergence, and return the assignments and centroids.

    Assignments have a ``cluster`` and the ``distance`` to its centroid; centroids have a ``size``.
    Clusters are numbered from 0 in order of their smallest meter id, and none is empty.
    """
    points = materialize(
        shapes.withColumn(
            "point", transform("shape", lambda x: F.round(x, _SHAPE_DECIMALS))
        )
    )
    members = _with_segment(points, num_clusters, seed)
    mean_shape = array(*(avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)))
    summary = struct(
        F.min("device_id"),
        "segment",
        count("*").alias("size"),
        mean_shape.alias("centre"),
    )
    centroids = materialize(
        members.groupBy("segment")
        .agg(summary.alias("summary"))
        .agg(sort_array(collect_list("summary")).alias("summaries"))
        .select(posexplode("summaries").alias("cluster", "summary"))
        .select("cluster", "summary.segment", "summary.size", "summary.centre")
    )
    # Safe to broadcast: one row per cluster.
    assignments = members.join(broadcast(centroids), "segment").select(
        "device_id", "cluster", shape_distance("shape", "centre").alias("distance")
    )
    return assignments, centroids.drop("segment")


def _with_segment(points: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add a ``segment`` column that identifies each point's cluster."""
    distinct_points = points.groupBy("point").count()
    num_distinct = distinct_points.count()
    if num_distinct <= num_clusters:
        return points.withColumn("segment", col("point"))
    # Initial centroids are sampled by position, so fix partitioning and order for reproducibility.
    features = array_to_vector(col("point"))
    training_df = (
        distinct_points.repartition(math.ceil(num_distinct / _POINTS_PER_TASK), "point")
        .sortWithinPartitions("point")
        .withColumn("features", features)
    )
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="segment",
        maxIter=300,
        tol=1e-9,
    )
    # K-means occasionally leaves a cluster empty; retry with a new seed and more init steps.
    for attempt in range(_MAX_INITIALIZATIONS):
        model = (
            kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(training_df)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points.withColumn("features", features))
    raise RuntimeError(
        f"k-means left a cluster empty from each of {_MAX_INITIALIZATIONS} starts"
    )
