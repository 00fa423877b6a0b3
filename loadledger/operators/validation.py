"""Data quality checks for required values and keys, run before any data is written."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from loadledger.functions.columns import is_finite

_MAX_ERROR_EXAMPLES = 5


class ValidationError(ValueError):
    """Raised when input data violates a constraint of the target table."""


def has_required_values(column_types: Mapping[str, str]) -> Column:
    """Return a non-null predicate that is true if no required column is null, NaN or infinite."""
    checks = [col(name).isNotNull() for name in column_types]
    checks += [
        is_finite(name) for name, dtype in column_types.items() if dtype == "double"
    ]
    return reduce(and_, checks)


def audit_required_values(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Count null and non-finite values in a single scan, returning one row per required column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(~is_finite(name) if dtype == "double" else lit(False)).alias(
                "non_finite_count"
            ),
        )
        for name, dtype in column_types.items()
    ]
    return (
        df.agg(array(*column_stats).alias("findings"))
        .select(inline("findings"))
        .withColumn("passed", col("null_count") + col("non_finite_count") == 0)
    )


def enforce_required(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Return ``df`` if required values are present and finite, else raise :class:`ValidationError`."""
    missing_columns = [name for name in column_types if name not in df.columns]
    if missing_columns:
        raise ValidationError(
            f"required columns are absent: {', '.join(missing_columns)}"
        )
    failures = audit_required_values(df, column_types).filter(~col("passed")).collect()
    if failures:
        failure_summary = ", ".join(
            f"{failure.column_name} ({failure.null_count + failure.non_finite_count} rows)"
            for failure in failures
        )
        raise ValidationError(
            f"required values are missing or not finite: {failure_summary}"
        )
    return df


def find_duplicate_device_keys(devices: DataFrame) -> DataFrame:
    """Return duplicate meter ids with their ``key_count``."""
    counts = devices.groupBy("device_id").agg(count("*").alias("key_count"))
    return counts.filter(col("key_count") > 1)


def enforce_device_key(devices: DataFrame) -> DataFrame:
    """Return ``devices`` if all ids are unique and non-null, else raise :class:`ValidationError`."""
    invalid_keys = (
        devices.groupBy("device_id")
        .count()
        .filter((col("count") > 1) | col("device_id").isNull())
        .take(_MAX_ERROR_EXAMPLES)
    )
    if invalid_keys:
        examples = ", ".join(repr(row.device_id) for row in invalid_keys)
        raise ValidationError(f"device_id must be present and unique; see {examples}")
    return devices
