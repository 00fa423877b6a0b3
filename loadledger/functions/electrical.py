"""Column expressions for energy, current and cost."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, rint, when

from loadledger.functions.columns import ColumnOrName, as_column, is_finite
from loadledger.functions.exact import MILLION, exact_ratio, millionths, round_report

PENCE_PER_POUND = 100


def energy_kwh(wattage: ColumnOrName) -> Column:
    """Return the kWh used in one hour at ``wattage``, rounded half-even to six decimal places."""
    wattage = as_column(wattage)
    milliwatts = rint(wattage * 1000)
    # Decimal rounding is slow, so use it only for values that aren't whole milliwatts.
    rounded_milliwatts = rint(bround(wattage, 3) * 1000)
    return (
        when(milliwatts / 1000 == wattage, milliwatts).otherwise(rounded_milliwatts)
        / MILLION
    )


def derive_current(wattage: ColumnOrName, voltage: ColumnOrName) -> Column:
    """Return the current in amperes, rounded to four decimal places.

    The result is null unless both inputs are finite and the voltage is nonzero.
    """
    amperes = round_report(exact_ratio(wattage, voltage), 4)
    return when(is_finite(wattage) & is_finite(voltage), amperes)


def energy_cost(kwh: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the unrounded cost in pounds of ``kwh`` at a ``rate`` in pence per kWh."""
    return millionths(kwh) * millionths(rate) / (MILLION**2 * PENCE_PER_POUND)


def total_cost(
    kwh: ColumnOrName, rate: ColumnOrName, over: WindowSpec | None = None
) -> Column:
    """Sum the unrounded cost in pounds for a group or the window frame ``over``; 0 if empty.

    Products of energy and rate exceed double precision, so they are summed as decimals. This is
    slow per row, so pre-aggregate the energy by rate. Values that overflow the decimal type fall
    back to floating point rather than failing the job.
    """

    def sum_amounts(amounts: Column) -> Column:
        return F.sum(amounts) if over is None else F.sum(amounts).over(over)

    pence = as_column(kwh).try_cast("decimal(22,6)") * as_column(rate).try_cast(
        "decimal(15,8)"
    )
    exact_cost = (sum_amounts(pence) / PENCE_PER_POUND).cast("double")
    overflow_cost = sum_amounts(when(pence.isNull(), energy_cost(kwh, rate)))
    return coalesce(exact_cost, lit(0.0)) + coalesce(overflow_cost, lit(0.0))
