"""Date and time functions for timezone-naive timestamps.

Meter timestamps have no time zone or daylight saving time (DST). This module avoids
``date_format``, ``date_trunc`` and ``unix_timestamp`` because they convert through the session time
zone, which would shift timestamps that fall in a DST gap.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    extract,
    format_string,
    hour,
    lit,
    minute,
    second,
    substring,
    substring_index,
    trunc,
    unix_date,
    weekofyear,
    when,
)

from loadledger.functions.columns import ColumnOrName, as_column

HOURS_PER_DAY = 24
SATURDAY = 5


def reading_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date."""
    return as_column(timestamp).cast("date")


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return hour(timestamp)


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(reading_date(timestamp))


def is_weekend(weekday: ColumnOrName) -> Column:
    """Return whether a :func:`day_of_week` value is Saturday or Sunday."""
    return as_column(weekday) >= SATURDAY


def day_type(weekday: ColumnOrName) -> Column:
    """Map a :func:`day_of_week` value to ``Weekend`` or ``Weekday``."""
    return when(is_weekend(weekday), "Weekend").otherwise("Weekday")


def iso_week(timestamp: ColumnOrName) -> Column:
    """Return the ISO week number, from 1 to 53."""
    return weekofyear(reading_date(timestamp))


def iso_year(timestamp: ColumnOrName) -> Column:
    """Return the ISO week-based year, which can differ from the calendar year around New Year."""
    return extract(lit("YEAROFWEEK"), reading_date(timestamp))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the week."""
    return trunc(reading_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, a cheaper grouping key than :func:`month_label`."""
    return trunc(reading_date(timestamp), "month")


def date_label(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyy-MM-dd``."""
    return reading_date(timestamp).cast("string")


def hour_label(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyy-MM-ddTHH``."""
    return format_string("%sT%02d", date_label(timestamp), hour_of_day(timestamp))


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyy-MM``."""
    return substring(date_label(timestamp), 1, 7)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def midnight_literal(day: date) -> Column:
    """Return the start of ``day`` as a timestamp literal suitable for Parquet filter pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def truncate_to_second(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to whole seconds."""
    seconds = minute(timestamp) * 60 + second(timestamp)
    return hour_start(epoch_hour(timestamp)) + expr("INTERVAL 1 SECOND") * seconds


def is_on_the_hour(timestamp: ColumnOrName) -> Column:
    """Return whether the timestamp falls exactly on an hour boundary."""
    return (minute(timestamp) == 0) & (extract(lit("SECOND"), timestamp) == 0)


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00; consecutive hours differ by one."""
    epoch_days = unix_date(reading_date(timestamp)).cast("bigint")
    return epoch_days * HOURS_PER_DAY + hour_of_day(timestamp)


def hour_start(hour_number: ColumnOrName) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + hours(1) * as_column(
        hour_number
    )


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL {count:d} HOURS")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")
