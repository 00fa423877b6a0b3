"""Deterministic sampling that depends only on the data and a seed, not row order or file layout.

All randomness is derived from hashes, so a retried task samples the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from loadledger.functions.exact import exact_sum
from loadledger.operators.ordering import with_running_total
from loadledger.operators.prepare import clean_readings
from loadledger.operators.register import normalize_property_types
from loadledger.workspace import materialize

SPOT_CHECK_COLUMNS = ("timestamp", "device_id", "wattage", "is_anomaly")

_BUCKET_BITS = 12


def _assign_random_keys(
    counts: DataFrame, keys: Sequence[str], max_copies: int, seed: int
) -> DataFrame:
    """Generate the ``max_copies`` lowest random keys (``ticket``) for each row's ``count`` copies.

    Duplicate rows have the same hash, so they can't be assigned independent keys directly. Instead,
    this uses exponential order statistics: the minimum of ``count`` exponential variables and the
    spacings between successive values are themselves exponential.
    """
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "copy", *keys), 12)
    spacing = -log((random_bits + 0.5) / 2.0**52) / (col("count") - col("copy") + 1)
    return counts.withColumn(
        "copy", explode(sequence(lit(1), least("count", lit(max_copies))))
    ).withColumn(
        "ticket", F.sum(spacing).over(Window.partitionBy(*keys).orderBy("copy"))
    )


def sample_readings(readings: DataFrame, count: int = 3, seed: int = 42) -> DataFrame:
    """Sample ``count`` readings uniformly without replacement, counting duplicates separately.

    Rows are hashed into buckets, and a first sampling stage sets each bucket's quota. Only rows in
    the few selected buckets are shuffled.
    """
    bucket = shiftrightunsigned(xxhash64(*SPOT_CHECK_COLUMNS), 64 - _BUCKET_BITS)
    bucketed = readings.select(*SPOT_CHECK_COLUMNS, bucket.alias("bucket"))
    quotas = (
        _assign_random_keys(bucketed.groupBy("bucket").count(), ["bucket"], count, seed)
        .orderBy("ticket")
        .limit(count)
        .groupBy("bucket")
        .agg(F.count("*").alias("quota"))
    )
    # Safe to broadcast: the number of buckets is fixed, with at most one quota each.
    candidates = (
        bucketed.join(broadcast(quotas), "bucket")
        .groupBy(*bucketed.columns, "quota")
        .count()
    )
    rank = col("turn")
    return (
        _assign_random_keys(candidates, bucketed.columns, count, seed)
        .withColumn(
            "turn", row_number().over(Window.partitionBy("bucket").orderBy("ticket"))
        )
        # The constant rank limit lets Spark drop most rows before the shuffle.
        .filter((rank <= count) & (rank <= col("quota")))
        .select(*SPOT_CHECK_COLUMNS)
    )


def sample_load_research_panel(
    readings: DataFrame, devices: DataFrame, sampling_interval: int = 10, seed: int = 42
) -> DataFrame:
    """Sample one in ``sampling_interval`` meters, stratified by property type and rounded up.

    Within each type, the sum of ``weight * total_kwh`` is an unbiased estimate of total energy.
    """
    meters = materialize(
        clean_readings(readings)
        .groupBy("device_id")
        .agg(exact_sum("kwh").alias("total_kwh"))
        .join(
            normalize_property_types(devices).select("device_id", "property_type"),
            "device_id",
        )
        .withColumn("ticket", xxhash64(lit(seed), "device_id"))
        .withColumn("bucket", shiftright("ticket", 64 - _BUCKET_BITS))
    )
    strata = meters.groupBy("property_type").agg(
        F.count("*").alias("population"),
        ceil(F.count("*") / sampling_interval).alias("quota"),
    )
    ranked = with_running_total(
        meters,
        "turn",
        lit(1),
        keys=["property_type"],
        segment="bucket",
        order=["ticket", "device_id"],
    )
    return (
        ranked.join(strata, "property_type")
        .filter(col("turn") <= col("quota"))
        .withColumn("weight", col("population") / col("quota"))
        .select("device_id", "property_type", "weight", "total_kwh")
    )
