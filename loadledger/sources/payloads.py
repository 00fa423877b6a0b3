"""Parse and validate the JSON payloads of live messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    transform,
    when,
    xxhash64,
)

from loadledger.functions.columns import with_pushdown_barrier
from loadledger.operators.skew import ensure_min_parallelism
from loadledger.schemas import MEASUREMENT_COLUMNS

STATUS_OK = "ok"

_SAMPLES_SCHEMA = (
    "array<struct<voltage: double, current: double, wattage: double, end_mark: bigint>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_payload(payload: Column) -> Column:
    """Parse the measurements (null if non-numeric); return null unless given a single JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload
    is parsed as the first element of an array and accepted only if the next element is a sentinel.
    The sentinel is the payload's own hash, so the payload can't forge it.
    """
    sentinel = xxhash64(payload)
    wrapped_json = concat(lit("["), payload, lit(',{"end_mark":'), sentinel, lit("}]"))
    return transform(
        array(from_json(wrapped_json, _SAMPLES_SCHEMA, _STRICT_JSON_OPTIONS)),
        lambda items: when(get(items, 1)["end_mark"] == sentinel, get(items, 0)),
    )[0]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``status`` and, if it is ``ok``, the three measurements.

    The error statuses, in order of precedence, are ``no_device``, ``no_time``, ``bad_payload`` and
    ``no_wattage``. Redelivered messages are not deduplicated. Supports streaming DataFrames.
    """
    sample = col("sample")
    status = (
        when(col("device_id").isNull(), "no_device")
        .when(col("sent_at").isNull(), "no_time")
        .when(sample.isNull(), "bad_payload")
        .when(sample["wattage"].isNull(), "no_wattage")
        .otherwise(STATUS_OK)
    )
    return (
        ensure_min_parallelism(messages)
        .withColumn("sample", with_pushdown_barrier(_parse_payload(col("payload"))))
        .withColumn("status", status)
        .withColumns(
            {
                name: when(col("status") == STATUS_OK, sample[name])
                for name in MEASUREMENT_COLUMNS
            }
        )
        .drop("sample")
    )


def extract_valid_samples(messages: DataFrame) -> DataFrame:
    """Return the messages that have a device id, timestamp and wattage, with their measurements."""
    return (
        parse_messages(messages)
        .filter(col("status") == STATUS_OK)
        .drop("status", "payload")
    )
