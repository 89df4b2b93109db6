"""Sums, proportions and ratios with explicit handling of nulls and zero denominators."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    call_function,
    coalesce,
    col,
    lit,
    try_divide,
    when,
)

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clip_lower(value: ColumnOrName, lower_bound: int) -> Column:
    """Clip the value to a minimum of `lower_bound`. Unlike `greatest`, this preserves nulls."""
    value = _to_column(value)
    return when(value < lower_bound, lower_bound).otherwise(value)


def per_unit(amount: ColumnOrName, units: ColumnOrName) -> Column:
    """Divide `amount` by `units`, clipping `units` to a minimum of 1."""
    return _to_column(amount) / clip_lower(units, 1)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return zero_if_null(try_divide(numerator, denominator))


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform integer division, avoiding the precision loss of dividing doubles."""
    return call_function("div", _to_column(dividend), _to_column(divisor))


def percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `count` as a percentage of `total`, rounded half to even to one decimal place, or null if `total` is 0.

    Uses decimal division because floating-point error can round an exact half in the wrong direction.
    """
    percentage = try_divide(
        (_to_column(count) * 100).cast("decimal(19,0)"),
        _to_column(total).cast("decimal(19,0)"),
    )
    return bround(percentage, 1).cast("double")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def sum_preceding(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return the running total over an ordered window, excluding the current row. The first row gets 0."""
    return zero_if_null(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def share_true(flag: ColumnOrName) -> Column:
    """Return the fraction of a group's non-null flags that are true."""
    return avg(_to_column(flag).cast("int"))


def share_equal(category: ColumnOrName, value: str) -> Column:
    """Return the fraction of a group's rows where `category` equals `value`. Nulls count in the denominator."""
    return share_true(_to_column(category).eqNullSafe(value))
