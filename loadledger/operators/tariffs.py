"""Tariff plan comparison and effective-dated price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from loadledger.functions import clock
from loadledger.functions.electrical import total_cost
from loadledger.functions.exact import exact_sum, round_report
from loadledger.operators.billing import (
    RATE_COLUMN,
    attach_tariff,
    filter_registered_devices,
    aggregate_usage_by_hour,
)
from loadledger.operators.prepare import clean_readings
from loadledger.workspace import materialize


def audit_plans(plans: DataFrame) -> DataFrame:
    """List each plan's uncovered and overlapping hours; ``sound`` is true if it has neither."""
    hour = col("hour_of_day")
    coverage = (
        plans.withColumn(
            "hour_of_day", explode(sequence(lit(0), lit(clock.HOURS_PER_DAY - 1)))
        )
        .groupBy("plan_name", "hour_of_day")
        .agg(
            count_if((col("start_hour") <= hour) & (hour < col("end_hour"))).alias(
                "bands"
            )
        )
    )
    band_count = col("bands")
    return coverage.groupBy("plan_name").agg(
        bool_and(band_count == 1).alias("sound"),
        sort_array(collect_list(when(band_count == 0, hour))).alias("uncovered_hours"),
        sort_array(collect_list(when(band_count > 1, hour))).alias("overlapping_hours"),
    )


def cheapest_plan(
    readings: DataFrame, plans: DataFrame, tariffs: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return each meter's current cost, its cheapest valid plan and the resulting saving.

    Readings are aggregated once into 24 hourly totals per meter, which are used to price all plans.
    """
    valid_plans = plans.join(
        audit_plans(plans).filter("sound"), "plan_name", "left_semi"
    )
    # Include the current tariff as a plan with a null plan_name.
    all_plans = valid_plans.unionByName(tariffs, allowMissingColumns=True)
    costs = (
        attach_tariff(
            aggregate_usage_by_hour(readings, devices), all_plans, keep_uncovered=True
        )
        .groupBy("device_id", "plan_name", RATE_COLUMN)
        .agg(exact_sum("kwh").alias("kwh"))
        .groupBy("device_id", "plan_name")
        .agg(round_report(total_cost("kwh", RATE_COLUMN), 2).alias("cost"))
    )
    is_current_tariff = col("plan_name").isNull()
    comparison = costs.groupBy("device_id").agg(
        F.sum(when(is_current_tariff, col("cost")).otherwise(0.0)).alias(
            "current_cost_gbp"
        ),
        F.min(when(~is_current_tariff, struct("cost", "plan_name"))).alias("best"),
    )
    return comparison.select(
        "device_id",
        "current_cost_gbp",
        col("best.plan_name").alias("best_plan"),
        col("best.cost").alias("best_cost_gbp"),
        round_report(col("current_cost_gbp") - col("best.cost"), 2).alias("saving_gbp"),
    )


def build_price_periods(tariffs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per band and ``price`` period, from ``valid_from`` until ``valid_to``.

    A null bound means unbounded. A band uses its base rate until its tier's first change. If
    changes share an effective time, all but the last logged get an empty period.
    """
    initial_periods = tariffs.select("tier_name").distinct()
    window = Window.partitionBy("tier_name").orderBy("effective_from", "change_id")
    periods = changes.unionByName(initial_periods, allowMissingColumns=True).select(
        "tier_name",
        col("effective_from").alias("valid_from"),
        lead("effective_from").over(window).alias("valid_to"),
        col(RATE_COLUMN).alias("price"),
    )
    return tariffs.join(periods, "tier_name").withColumn(
        "price", coalesce("price", RATE_COLUMN)
    )


def with_effective_price(
    df: DataFrame, tariffs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each row to every band covering its hour, with the ``price`` as of its timestamp."""
    timestamp = col("timestamp")
    start = col("valid_from")
    end = col("valid_to")
    is_effective = (start.isNull() | (start <= timestamp)) & (
        end.isNull() | (timestamp < end)
    )
    return attach_tariff(df, materialize(build_price_periods(tariffs, changes))).filter(
        is_effective
    )


def cost_with_rate_changes(
    readings: DataFrame, tariffs: DataFrame, changes: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute each meter's monthly cost at both effective-dated prices and base rates."""
    energy = (
        with_effective_price(clean_readings(readings), tariffs, changes)
        .groupBy(
            "device_id",
            clock.month_start("timestamp").alias("month"),
            RATE_COLUMN,
            "price",
        )
        .agg(exact_sum("kwh").alias("kwh"))
    )
    return (
        filter_registered_devices(energy, devices)
        .groupBy("device_id", clock.month_label("month").alias("month"))
        .agg(
            round_report(exact_sum("kwh"), 2).alias("total_kwh"),
            round_report(total_cost("kwh", "price"), 2).alias("cost_gbp"),
            round_report(total_cost("kwh", RATE_COLUMN), 2).alias("base_cost_gbp"),
        )
    )
