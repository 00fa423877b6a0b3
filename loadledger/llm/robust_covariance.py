"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

A group's estimate is the mean and covariance of the fixed-size subset of its points whose covariance
has the smallest determinant. It is found with the concentration steps of Rousseeuw and Van Driessen
(1999): estimate, keep the nearest points by Mahalanobis distance, and re-estimate, which never
increases the determinant. As in Hubert, Rousseeuw and Verdonck (2012), the initial estimates are
deterministic rather than random.

Each step scans the points once without sorting them. It aggregates their moments into narrow
distance bins and builds the subset from the nearest bins, weighting the last one fractionally.

Every covariance is regularized by adding the identity matrix (Boudt et al., 2020), so that a
coordinate that is constant within a group doesn't make it singular. Scale the coordinates so that
a difference of 1 is negligible.
"""

import math
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    struct,
    transform,
    when,
)

from loadledger.llm.rows import broadcast_join_if_small
from loadledger.workspace import RollingCheckpoint

# Each bin spans about 3% of the squared distance, so a group has at most a few hundred bins.
_BINS_PER_LOG_UNIT = 32


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the Wilson-Hilferty approximation of the quantile, accurate to a few percent."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3
    )


def _consistency_factor(support: float, dimensions: int) -> float:
    """Return the ratio of a normal's covariance to that of its central ``support`` fraction."""
    degrees_of_freedom = dimensions + 2
    variance = 2 / (9 * degrees_of_freedom)
    cutoff = chi_square_quantile(support, dimensions)
    return support / NormalDist(1 - variance, math.sqrt(variance)).cdf(
        math.cbrt(cutoff / degrees_of_freedom)
    )


def squared_mahalanobis(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre`` under ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.expr(" + ".join(terms))


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    *,
    support: float = 0.75,
    least_points: int = 50,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ``centre`` and row-major ``precision`` from the ``point`` rows of each ``scope``.

    Groups with fewer than ``least_points`` points are omitted. ``support`` is the fraction of
    points the estimate is based on; the rest may be arbitrary outliers. A group converges when a
    step lowers its log-determinant by less than ``tolerance``. The log-determinant is bounded below
    by zero, so the loop terminates. ``points`` is scanned once per step and should be materialized.
    """
    checkpoint = RollingCheckpoint()
    estimates = checkpoint.replace(_initial_estimates(points, dimensions, least_points))
    while num_active := (active := estimates.filter("not settled")).count():
        points_with_estimates = broadcast_join_if_small(
            points, active, num_active, ["scope"]
        )
        updated = _concentration_step(
            points_with_estimates, dimensions, support, tolerance
        )
        estimates = checkpoint.replace(estimates.filter("settled").unionByName(updated))
    best = F.min(struct("log_determinant", "start", "centre", "precision")).alias(
        "best"
    )
    return checkpoint.replace(
        estimates.groupBy("scope")
        .agg(best)
        .select("scope", "best.centre", "best.precision")
    )


def _moment_exprs(dimensions: int) -> dict[str, str]:
    """Map moment names to the SQL expressions to sum: 1, each coordinate and their products."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    return (
        {"m": "1d"}
        | {f"m_{i}": f"point[{i}]" for i in range(dimensions)}
        | {f"m_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    )


def _moment_sums(dimensions: int) -> list[Column]:
    return [
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in _moment_exprs(dimensions).items()
    ]


def _with_estimate(
    moments: DataFrame, dimensions: int, covariance_scale: float
) -> DataFrame:
    """Add ``centre``, ``precision`` and ``log_determinant``, computed from the summed moments."""
    axes = range(dimensions)
    centre = ", ".join(f"m_{i} / m" for i in axes)
    covariance = ", ".join(
        f"{covariance_scale}d * (m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j} / m) / m + {int(i == j)}"
        for i in axes
        for j in axes
    )
    return moments.withColumn(
        "swept", _invert_by_sweep(F.expr(f"array({covariance})"), dimensions)
    ).withColumns(
        {
            "centre": F.expr(f"array({centre})"),
            "precision": transform("swept.matrix", lambda entry: -entry),
            "log_determinant": col("swept.log_determinant"),
        }
    )


def _invert_by_sweep(matrix: Column, size: int) -> Column:
    """Compute a symmetric matrix's negated inverse and log-determinant with the sweep operator."""

    def sweep_pivot(acc: Column, k: Column) -> Column:
        entries = acc["matrix"]
        pivot = entries[k * size + k]

        def update_entry(entry: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            return (
                when((row == k) & (column == k), -1 / pivot)
                .when((row == k) | (column == k), entry / pivot)
                .otherwise(
                    entry - entries[row * size + k] * entries[k * size + column] / pivot
                )
            )

        return struct(
            transform(entries, update_entry).alias("matrix"),
            (acc["log_determinant"] + log(pivot)).alias("log_determinant"),
        )

    initial = struct(matrix.alias("matrix"), lit(0.0).alias("log_determinant"))
    return aggregate(lit(list(range(size))), initial, sweep_pivot)


def _initial_estimates(
    points: DataFrame, dimensions: int, least_points: int
) -> DataFrame:
    """Return two estimates per group: the classical one, and the median with identity precision."""
    axes = range(dimensions)
    # An exact median stores every distinct value, so round first to keep the cardinality low.
    median = array(*(F.median(rint(col("point")[i])) for i in axes)).alias("median")
    moments = (
        points.groupBy("scope")
        .agg(median, *_moment_sums(dimensions))
        .filter(col("m") >= least_points)
    )
    identity = lit([float(i == j) for i in axes for j in axes])
    candidates = array(
        struct("centre", "precision"),
        struct(col("median").alias("centre"), identity.alias("precision")),
    )
    return (
        _with_estimate(moments, dimensions, 1.0)
        .select("scope", posexplode(candidates).alias("start", "estimate"))
        .select("scope", "start", "estimate.*")
        .withColumns({"log_determinant": lit(math.inf), "settled": lit(False)})
    )


def _concentration_step(
    points_with_estimates: DataFrame, dimensions: int, support: float, tolerance: float
) -> DataFrame:
    """Recompute each estimate from the ``support`` fraction of its group's points nearest to it."""
    distance_bin = floor(log1p(squared_mahalanobis(dimensions)) * _BINS_PER_LOG_UNIT)
    bins = points_with_estimates.groupBy(
        "scope", "start", distance_bin.alias("bin")
    ).agg(F.max("log_determinant").alias("previous"), *_moment_sums(dimensions))
    group_window = Window.partitionBy("scope", "start")
    preceding_count = F.sum("m").over(group_window.orderBy("bin")) - col("m")
    needed_fraction = (support * F.sum("m").over(group_window) - preceding_count) / col(
        "m"
    )
    moments = (
        bins.withColumn("share", least(greatest(needed_fraction, lit(0.0)), lit(1.0)))
        .groupBy("scope", "start", "previous")
        .agg(
            *(
                F.expr(f"sum(share * {name}) AS {name}")
                for name in _moment_exprs(dimensions)
            )
        )
    )
    has_converged = (col("previous") - col("log_determinant") < tolerance).alias(
        "settled"
    )
    return _with_estimate(
        moments, dimensions, _consistency_factor(support, dimensions)
    ).select("scope", "start", "centre", "precision", "log_determinant", has_converged)
