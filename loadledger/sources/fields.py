"""CSV header parsing and strict type casting for the feed columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, size, struct, when

from loadledger.schemas import FEED_COLUMNS

# Unlike Spark's casts, these reject padding, suffixes such as "1.5f", time zones and partial dates.
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
GATEWAY_FORMATS = {
    "timestamp_ntz": _TIMESTAMP_PATTERN,
    "double": _NUMBER_PATTERN,
    "int": r"[+-]?\d++",
}
INTERCHANGE_FORMATS = GATEWAY_FORMATS | {
    "timestamp_ntz": _TIMESTAMP_PATTERN + r"(?:\.\d{1,6})?",
    "double": _NUMBER_PATTERN + "|NaN|-?Infinity",
}


def parse_header_layout(header_fields: Column) -> Column:
    """Return the header's field count (``width``) and 1-based feed column positions (0 if absent)."""
    positions = (
        array_position(header_fields, name).cast("int").alias(name)
        for name in FEED_COLUMNS
    )
    return struct(size(header_fields).alias("width"), *positions)


def parse_typed_value(
    raw_value: Column, data_type: str, formats: dict[str, str]
) -> Column:
    """Cast ``raw_value`` to ``data_type``, or return null if it doesn't match that type's format."""
    if data_type == "string":
        return raw_value
    return when(
        raw_value.rlike(rf"\A(?:{formats[data_type]})\z"), raw_value.try_cast(data_type)
    )
