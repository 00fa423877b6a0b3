"""Propose a time-of-use tariff that flattens the fleet's daily peak.

Candidates put the highest-load hours in a ``peak`` tier, the lowest in an ``off_peak`` tier and the
rest in a ``shoulder`` tier, at various price ratios. Customers are assumed to keep their daily
energy and shift it between hours with a constant price elasticity. Each candidate is scaled to be
revenue-neutral after that shift, and is then evaluated against every meter's bill.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    transform,
    when,
    zip_with,
)

from loadledger.functions.clock import HOURS_PER_DAY
from loadledger.functions.exact import exact_sum
from loadledger.operators.billing import (
    RATE_COLUMN,
    explode_tariff_hours,
    aggregate_usage_by_hour,
)
from loadledger.workspace import materialize

# Search grid: tier sizes in hours, and tier prices relative to the shoulder price.
PEAK_HOURS = (2, 3, 4, 5, 6)
OFF_PEAK_HOURS = (6, 8)
PEAK_RATIOS = (1.25, 1.5, 1.75, 2.0, 2.5, 3.0)
OFF_PEAK_RATIOS = (0.4, 0.6)

_BANDS_SCHEMA = pa.schema(
    {
        "tier_name": pa.string(),
        "start_hour": pa.int32(),
        "end_hour": pa.int32(),
        RATE_COLUMN: pa.float64(),
        "current_kwh": pa.float64(),
        "expected_kwh": pa.float64(),
        "peak_reduction_pct": pa.float64(),
        "revenue_change_pct": pa.float64(),
        "meters_over_limit": pa.int64(),
        "worst_bill_increase_pct": pa.float64(),
    }
)


@dataclass(frozen=True)
class _CandidateTariff:
    """A tariff's tier, price and expected energy for each hour of the day."""

    tiers: list[str]
    prices: np.ndarray
    energy: np.ndarray


def design_tariff(
    readings: DataFrame,
    tariffs: DataFrame,
    devices: DataFrame,
    elasticity: float = 0.2,
    bill_limit_pct: float = 5.0,
    share_over_limit: float = 0.05,
) -> DataFrame:
    """Return the bands and projected impact of the feasible candidate with the lowest peak.

    A candidate is feasible if, at unchanged usage, it raises the bills of at most
    ``share_over_limit`` of the meters by more than ``bill_limit_pct``. Current prices are kept if
    no feasible candidate lowers the peak. The first four columns form a tariff table. The result is
    empty unless current revenue and total energy are both positive.
    """
    hourly_kwh = [
        when(col("hour_of_day") == hour, col("kwh")) for hour in range(HOURS_PER_DAY)
    ]
    usage = materialize(
        aggregate_usage_by_hour(readings, devices)
        .groupBy("device_id")
        .agg(array(*(F.sum(kwh.otherwise(0.0)) for kwh in hourly_kwh)).alias("usage"))
    )
    energy = _sum_by_hour(
        usage.select(posexplode("usage").alias("hour_of_day", "kwh")), "kwh"
    )
    baseline = _CandidateTariff(
        ["unchanged"] * HOURS_PER_DAY,
        _sum_by_hour(explode_tariff_hours(tariffs), RATE_COLUMN),
        energy,
    )

    bands = []
    if baseline.prices @ energy > 0 and energy.sum() > 0:
        candidates = [baseline, *_generate_candidates(baseline, elasticity)]
        feasible_impacts = [
            impact
            for impact in _bill_impacts(usage, candidates, bill_limit_pct).collect()
            if impact.meters_over_limit <= share_over_limit * impact.meters
        ]
        best = min(
            feasible_impacts,
            key=lambda row: (candidates[row.number].energy.max(), row.number),
        )
        bands = [
            band | best.asDict()
            for band in _build_bands(candidates[best.number], baseline)
        ]
    return readings.sparkSession.createDataFrame(
        pa.Table.from_pylist(bands, _BANDS_SCHEMA)
    )


def _sum_by_hour(df: DataFrame, value_col: str) -> np.ndarray:
    """Sum ``value_col`` by hour of day and collect the result as a 24-element array."""
    totals = dict(df.groupBy("hour_of_day").agg(exact_sum(value_col)).collect())
    return np.array([totals.get(hour, 0.0) for hour in range(HOURS_PER_DAY)])


def _generate_candidates(
    baseline: _CandidateTariff, elasticity: float
) -> list[_CandidateTariff]:
    hours_by_load = np.argsort(baseline.energy, kind="stable")
    revenue = baseline.prices @ baseline.energy
    # The price ratio is undefined for hours that are currently free, so use the average price.
    reference_prices = np.where(
        baseline.prices > 0, baseline.prices, revenue / baseline.energy.sum()
    )
    grid = itertools.product(PEAK_HOURS, OFF_PEAK_HOURS, PEAK_RATIOS, OFF_PEAK_RATIOS)
    candidates = []
    for peak_hours, off_peak_hours, peak_ratio, off_peak_ratio in grid:
        tiers = np.full(HOURS_PER_DAY, "shoulder")
        tiers[hours_by_load[:off_peak_hours]] = "off_peak"
        tiers[hours_by_load[-peak_hours:]] = "peak"
        ratios = np.select(
            [tiers == "peak", tiers == "off_peak"], [peak_ratio, off_peak_ratio], 1
        )
        shifted_energy = baseline.energy * (ratios / reference_prices) ** -elasticity
        if shifted_energy.sum() > 0 and ratios @ shifted_energy > 0:
            shifted_energy *= baseline.energy.sum() / shifted_energy.sum()
            prices = np.round(ratios * revenue / (ratios @ shifted_energy), 2)
            candidates.append(_CandidateTariff(tiers.tolist(), prices, shifted_energy))
    return candidates


def _bill_impacts(
    usage: DataFrame, candidates: list[_CandidateTariff], limit_pct: float
) -> DataFrame:
    """Summarize bill changes per candidate ``number``, using the first candidate as baseline."""
    price_lists = array(*(lit(candidate.prices) for candidate in candidates))
    bills = transform(
        price_lists,
        lambda prices: aggregate(
            zip_with("usage", prices, lambda kwh, price: kwh * price),
            lit(0.0),
            lambda acc, cost: acc + cost,
        ),
    )
    increase_pct = 100 * (col("bill") / col("bill_today") - 1)
    return (
        usage.select(bills.alias("bills"))
        .withColumn("bill_today", get("bills", 0))
        .select("bill_today", posexplode("bills").alias("number", "bill"))
        .filter(col("bill_today") > 0)
        .groupBy("number")
        .agg(
            count("*").alias("meters"),
            count_if(increase_pct > limit_pct).alias("meters_over_limit"),
            F.round(F.max(increase_pct), 2).alias("worst_bill_increase_pct"),
        )
    )


def _build_bands(proposed: _CandidateTariff, baseline: _CandidateTariff) -> list[dict]:
    """Build one record for each run of consecutive hours with the same tier and price."""
    peak_ratio = proposed.energy.max() / baseline.energy.max()
    revenue_ratio = (proposed.prices @ proposed.energy) / (
        baseline.prices @ baseline.energy
    )
    bands, start = [], 0
    for (tier, price), hours in itertools.groupby(
        zip(proposed.tiers, proposed.prices, strict=True)
    ):
        end = start + len(list(hours))
        bands.append(
            {
                "tier_name": tier,
                "start_hour": start,
                "end_hour": end,
                RATE_COLUMN: price,
                "current_kwh": round(baseline.energy[start:end].sum(), 3),
                "expected_kwh": round(proposed.energy[start:end].sum(), 3),
                "peak_reduction_pct": round(100 * (1 - peak_ratio), 2),
                "revenue_change_pct": round(100 * (revenue_ratio - 1), 4),
            }
        )
        start = end
    return bands
