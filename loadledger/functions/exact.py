"""Fixed-point arithmetic with decimal accuracy and floating-point performance.

Meters report decimal values, and billing totals must not depend on the order of aggregation.
Casting every row to ``decimal`` guarantees this but costs several times as much as the scan.
Instead, each value is split into whole units and millionths, which are summed as integers. A final
division yields the double nearest to the exact result, which Spark's ``round`` interprets by its
decimal string representation.

Sums are exact for any number of values with at most six decimal places and a magnitude below one
billion. Other values are summed with ordinary floating-point accuracy.
"""

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif, rint, struct, try_divide, when

from loadledger.functions.columns import ColumnOrName, as_column

MILLION = 1e6
# Below this limit, a value scaled to whole millionths is exactly representable as a double.
_BILLION = 1e9


def millionths(value: ColumnOrName) -> Column:
    """Scale ``value`` by one million, giving a whole number for up to six decimal places."""
    value = as_column(value)
    scaled = value * MILLION
    rounded = rint(scaled)
    return when(rounded / MILLION == value, rounded).otherwise(scaled)


class Tally(NamedTuple):
    """A sum accumulator whose partial results can be stored and merged without precision loss."""

    units: Column
    millionths: Column
    inexact: Column

    @classmethod
    def of(cls, value: ColumnOrName, over: WindowSpec | None = None) -> "Tally":
        """Aggregate ``value`` for a group or the window frame ``over``."""
        value = as_column(value)
        units = rint(value)
        scaled = rint(value * MILLION)
        is_exact = (scaled / MILLION == value) & (F.abs(value) < _BILLION)
        sums = (
            F.sum(when(is_exact, units.cast("bigint")).otherwise(0)),
            F.sum(
                when(is_exact, (scaled - units * MILLION).cast("bigint")).otherwise(0)
            ),
            F.sum(when(is_exact, 0.0).otherwise(value)),
        )
        return cls(*(total if over is None else total.over(over) for total in sums))

    @classmethod
    def merged(cls, column_name: str) -> "Tally":
        """Merge a group's partial sums from a struct column created by :meth:`stored`."""
        return cls(*(F.sum(f"{column_name}.{field}") for field in cls._fields))

    def stored(self, name: str) -> Column:
        """Pack the accumulator into a struct column called ``name``."""
        return struct(
            *(col.alias(field) for field, col in self._asdict().items())
        ).alias(name)

    def value(self, per: Column | int = 1) -> Column:
        """Return the double nearest to the sum divided by the integer ``per``; null if empty."""
        scaled = self.units * MILLION + self.millionths
        decimal_sum = self.units + self.millionths * expr("0.000001BD")
        exact = when(F.abs(scaled) < _BILLION * MILLION, scaled / (per * MILLION))
        return exact.otherwise(decimal_sum / per) + self.inexact / per


def exact_sum(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return the order-independent sum for a group or the window frame ``over``."""
    return Tally.of(value, over).value()


def exact_mean(value: ColumnOrName) -> Column:
    """Return the group mean. Groups with the same exact mean produce identical doubles."""
    return Tally.of(value).value(per=nullif(F.count(value), lit(0)))


def exact_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the double nearest to the quotient of two decimal values; null for a zero divisor."""
    return try_divide(millionths(dividend), millionths(divisor))


def round_report(value: ColumnOrName, digits: int) -> Column:
    """Round a value for reporting, half away from zero, using its decimal representation."""
    return F.round(value, digits).cast("double")


def percent_of(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, to two decimals; null if ``total`` is zero."""
    return round_report(try_divide(as_column(count) * 100.0, total), 2)
