"""Exact price arithmetic on decimals, rounding half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(12, 2)


def as_price(value: Column) -> Column:
    """Cast to the price type, ``decimal(12,2)``."""
    return value.cast(PRICE)


def rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded to cents.

    Decimal division keeps 18 places here and ``round`` on decimals rounds half
    away from zero, so the result does not depend on summation order.
    """
    return as_price(F.round(total / count, 2))


def deal_value(average: Column, price: Column) -> Column:
    """``(average - price) / average`` to two places; null when the average is zero.

    The average is the already rounded route mean, and negative values (fares
    above the mean) are kept.
    """
    return as_price(F.when(average != 0, F.round((average - price) / average, 2)))
