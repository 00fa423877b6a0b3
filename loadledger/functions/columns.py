"""Small helpers shared by the other column functions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice. Both can be pushed down to Parquet.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def ratio_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters don't re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression, which would run
    an expensive parser several times per row. Generator expressions are not inlined.
    """
    return explode(array(value))
