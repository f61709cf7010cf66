"""Exact integer arithmetic and totals that default to zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return div(dividend, divisor) + (dividend % divisor > 0).cast("bigint")


def or_zero(name: str) -> Column:
    """Return the named column with nulls replaced by zero."""
    return F.coalesce(name, F.lit(0)).alias(name)


def sum_where(condition: Column, value: Column) -> Column:
    """Aggregate: sum ``value`` over the rows that match ``condition``."""
    return F.sum(F.when(condition, value).otherwise(0))
