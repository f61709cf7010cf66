"""Rules the service uses to derive a tick's other columns from price, volume and side."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schemas import BUY, SELL

LARGE_TRADE_VALUE = 200_000_000


def trade_value(price: Column, volume: Column) -> Column:
    """Return price times volume as an exact decimal."""
    return (price * volume).cast("decimal(20,2)")


def has_side(side: Column) -> Column:
    """Check whether the side is exactly buy or sell; never null."""
    return F.coalesce(side.isin(BUY, SELL), F.lit(False))


def side_volume(side: str) -> Column:
    """Return the row's volume ``v`` if its side ``a`` equals ``side``, otherwise zero."""
    return F.when(F.col("a") == side, F.col("v")).otherwise(0)


def is_large_trade(
    price: Column, volume: Column, side: Column, threshold: int = LARGE_TRADE_VALUE
) -> Column:
    """Check whether a trade has a side and a value of at least ``threshold``; never null."""
    return has_side(side) & F.coalesce(price * volume >= threshold, F.lit(False))


def relative_change(change: Column, ref_price: Column) -> Column:
    """Return ``change / ref_price`` to one decimal, half away from zero; null for a zero price."""
    return F.round(F.try_divide(change, ref_price), 1)


def reference_price(price: Column, change: Column) -> Column:
    """Derive the day's reference price from a tick's price and price change."""
    return (price - change).cast("decimal(12,2)")


def turnover(value: Column) -> Column:
    """Aggregate: sum trade values as an exact decimal."""
    return F.sum(value).cast("decimal(38,2)")


def missing_volume(running_total: Column, collected_volume: Column) -> Column:
    """Return the volume included in the running total but missing from the collected trades."""
    return (running_total - collected_volume).cast("decimal(22,2)")
