"""Normalize and format the manually entered text fields of the meter register."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    lower,
    nullif,
    substring_index,
    translate,
    trim,
    when,
)

from loadledger.functions.columns import ColumnOrName, as_column

UNKNOWN = "unknown"


def normalize_property_type(property_type: ColumnOrName) -> Column:
    """Trim and lowercase the property type; return null if it is blank."""
    return nullif(lower(trim(property_type)), lit(""))


def meter_type(property_type: ColumnOrName) -> Column:
    """Apply :func:`normalize_property_type`, defaulting to ``unknown``."""
    return coalesce(normalize_property_type(property_type), lit(UNKNOWN))


def area_of(location: ColumnOrName) -> Column:
    """Extract the area after the last comma of an address; return null if there is none."""
    area = trim(substring_index(location, ",", -1))
    return when(as_column(location).contains(",") & (area != ""), area)


def canonical_id(device_id: ColumnOrName) -> Column:
    """Normalize a meter id by trimming spaces and uppercasing ASCII letters."""
    return translate(trim(device_id), string.ascii_lowercase, string.ascii_uppercase)


def device_label(device_id: ColumnOrName, property_type: ColumnOrName) -> Column:
    """Format a two-line chart label: the device id, then the property type in parentheses."""
    return format_string("%s\n(%s)", device_id, coalesce(property_type, lit("None")))
