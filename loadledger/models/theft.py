"""Rank meters for theft inspection.

The score needs no labelled data: it is a weighted sum of four signals that an inspector can verify
individually. It prioritizes inspections and is not evidence of theft. When inspection outcomes are
available, :mod:`loadledger.models.theft_risk` learns the weights from them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from loadledger.functions.columns import ratio_if_positive
from loadledger.functions.exact import exact_mean, round_report
from loadledger.operators.anomalies import is_labelled_anomaly
from loadledger.operators.health import (
    detect_consumption_step_change,
    is_power_mismatch,
)
from loadledger.operators.ordering import with_row_number
from loadledger.operators.peers import compute_peer_medians, with_peer_group
from loadledger.operators.skew import lookup_join
from loadledger.workspace import materialize

SIGNAL_WEIGHTS = {
    "lasting_drop": 0.35,
    "sensor_mismatch": 0.30,
    "peer_shortfall": 0.20,
    "excess_spikes": 0.15,
}

# The share of mismatched readings and the spike z-score at which their signals saturate at 1.
_MISMATCH_SHARE_SATURATION = 0.1
_SPIKE_Z_SATURATION = 6.0
# Signals at or above this threshold are listed in ``reasons``.
_REASON_THRESHOLD = 0.3


def _clamp_signal(signal: Column) -> Column:
    """Clamp a signal to [0, 1], mapping null to 0."""
    return least(greatest(signal, lit(0.0)), lit(1.0))


def theft_signals(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute four theft signals in [0, 1] for each reporting meter.

    ``lasting_drop`` is the relative drop in usage at the strongest change point. ``peer_shortfall``
    is the relative shortfall against the peer group median. ``sensor_mismatch`` grows with the
    share of readings whose power is negative or inconsistent with voltage times current, and
    ``excess_spikes`` with the spike count above that expected from the fleet-wide rate.
    """
    wattage = col("wattage")
    normal_w = when(col("is_anomaly") == 0, wattage)
    meter_stats = materialize(
        readings.groupBy("device_id").agg(
            count("*").alias("reading_count"),
            avg((is_power_mismatch() | (wattage < 0)).cast("int")).alias(
                "mismatch_share"
            ),
            round_report(exact_mean(normal_w), 1).alias("avg_wattage_w"),
        )
    )
    spike_counts = materialize(
        lookup_join(readings.filter(is_labelled_anomaly()), meter_stats, ["device_id"])
        .groupBy("device_id")
        .agg(count_if(wattage > col("avg_wattage_w")).alias("spikes"))
    )
    registered_meters = with_peer_group(
        meter_stats.dropna(subset="avg_wattage_w"), devices
    )
    peer_medians = registered_meters.join(
        compute_peer_medians(registered_meters), "peers"
    ).select("device_id", "peer_median_w")

    spike_rate = (
        spike_counts.agg(F.sum("spikes")).scalar()
        / meter_stats.agg(F.sum("reading_count")).scalar()
    )
    expected_spikes = col("expected_spikes")
    spike_z = (col("spikes") - expected_spikes) / sqrt(expected_spikes + 1)
    usage_drop = _clamp_signal(1 - ratio_if_positive("mean_after_w", "mean_before_w"))
    shortfall = _clamp_signal(1 - ratio_if_positive("avg_wattage_w", "peer_median_w"))
    return (
        meter_stats.withColumn("expected_spikes", col("reading_count") * spike_rate)
        .join(spike_counts, "device_id", "left")
        .join(peer_medians, "device_id", "left")
        .join(detect_consumption_step_change(readings), "device_id", "left")
        .select(
            "device_id",
            usage_drop.alias("lasting_drop"),
            _clamp_signal(col("mismatch_share") / _MISMATCH_SHARE_SATURATION).alias(
                "sensor_mismatch"
            ),
            shortfall.alias("peer_shortfall"),
            _clamp_signal(spike_z / _SPIKE_Z_SATURATION).alias("excess_spikes"),
            when(usage_drop >= _REASON_THRESHOLD, col("change_date")).alias(
                "drop_date"
            ),
        )
    )


def rank_suspects(
    signals: DataFrame, weights: Mapping[str, float] = SIGNAL_WEIGHTS
) -> DataFrame:
    """Rank all meters by descending ``score``, adding a 1-based ``position`` and ``reasons``."""
    score = sum(col(name) * weight for name, weight in weights.items())
    reasons = concat_ws(
        ", ", *(when(col(name) >= _REASON_THRESHOLD, name) for name in weights)
    )
    scored = signals.withColumns({"score": round_report(score, 6), "reasons": reasons})
    return with_row_number(scored.orderBy(desc("score"), "device_id"), "position")
