"""Exact integer arithmetic without floating-point conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative ``dividend`` by ``divisor``, rounding down."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide ``dividend`` by ``divisor``, rounding up. A null or negative dividend gives 0."""
    return floor_div(F.greatest(dividend, F.lit(0)) + (divisor - 1), divisor)


def whole_number(value: Column) -> Column:
    """Cast a double to long if the cast is lossless: 80.0 gives 80, and 80.5 gives null."""
    return F.when(value == F.rint(value), value.try_cast("long"))


def is_fractional(value: Column) -> Column:
    """Check whether a double is non-null but cannot be converted by :func:`whole_number`."""
    return value.isNotNull() & whole_number(value).isNull()


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
