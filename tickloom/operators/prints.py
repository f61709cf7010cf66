"""Metrics over *prints*: raw trades with an id and an exact timestamp, but no derived columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import prices, times
from tickloom.functions.numbers import div
from tickloom.operators.skew import SkewedGroups
from tickloom.schemas import BUY, DAY_KEY, SELL

HORIZON_SECONDS = 300


def is_valid_print() -> Column:
    """Check that a row has a positive price and size."""
    return (F.col("p") > 0) & (F.col("v") > 0)


def _group_prints_by_day(
    df: DataFrame, *columns: str
) -> tuple[DataFrame, SkewedGroups]:
    """Return distinct valid prints (``at`` in epoch microseconds) and their symbol-day groups."""
    valid_prints = df.filter(is_valid_print()).select(
        "trade_id",
        "symbol",
        F.col("traded_at").cast("date").alias("trade_date"),
        times.epoch_micros(F.col("traded_at")).alias("at"),
        *columns,
    )
    groups = SkewedGroups.measure(valid_prints, DAY_KEY)
    return groups.together(valid_prints).distinct(), groups


def _epoch_second() -> Column:
    return div(F.col("at"), times.MICROS_PER_SECOND)


def price_step(df: DataFrame) -> DataFrame:
    """Compute ``pcp``, the price change from the previous print; 0 for the day's first print."""
    prints, groups = _group_prints_by_day(df, "p")
    lagged = groups.scan(
        prints,
        order_by=["at", "trade_id"],
        slice_by=_epoch_second(),
        previous={"before": F.col("p")},
    )
    price_change = F.coalesce(F.col("p") - F.col("before"), F.lit(0)).cast(
        "decimal(10,2)"
    )
    return lagged.select("trade_id", *DAY_KEY, "p", price_change.alias("pcp"))


def running_side_volume(df: DataFrame) -> DataFrame:
    """Compute daily cumulative buy (``ba``) and sell (``sa``) volume, including the current row."""
    prints, groups = _group_prints_by_day(df, "v", "a")
    sums = {"ba": prices.side_volume(BUY), "sa": prices.side_volume(SELL)}
    running = groups.scan(
        prints, order_by=["at", "trade_id"], slice_by=_epoch_second(), sums=sums
    )
    totals = (F.col(name).cast("decimal(18,2)") for name in sums)
    return running.select("trade_id", *DAY_KEY, *totals)


def change_vs_reference(df: DataFrame) -> DataFrame:
    """Compute each distinct row's absolute (``cp``) and relative (``rcp``) price change.

    Both are measured against ``ref_price`` and are null if undefined or on decimal overflow.
    """
    price_change = F.col("p") - F.col("ref_price")
    relative_change = prices.relative_change(price_change, F.col("ref_price"))
    return (
        df.select("trade_id", "symbol", "p", "ref_price")
        .distinct()
        .select(
            "trade_id",
            "symbol",
            price_change.try_cast("decimal(10,2)").alias("cp"),
            relative_change.try_cast("decimal(10,2)").alias("rcp"),
        )
    )


def large_trade_flag(
    df: DataFrame, threshold: int = prices.LARGE_TRADE_VALUE
) -> DataFrame:
    """Compute each distinct row's trade value and flag large trades with a known side as ``hl``."""
    price, volume = F.col("p"), F.col("v")
    return (
        df.select("trade_id", "symbol", "p", "v", "a")
        .distinct()
        .select(
            "trade_id",
            "symbol",
            prices.trade_value(price, volume).alias("trade_value"),
            prices.is_large_trade(price, volume, F.col("a"), threshold).alias("hl"),
        )
    )


def trailing_vwap(df: DataFrame, seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Compute trade count, volume and VWAP over a trailing window of ``seconds`` for each print.

    Each print is added at its timestamp and subtracted ``seconds`` later, so one running sum covers
    all windows. A sliding frame would re-aggregate the whole window for every row.
    """
    prints, groups = _group_prints_by_day(df, "p", "v")
    sign = F.col("sign")
    offset_us = F.when(sign < 0, seconds * times.MICROS_PER_SECOND).otherwise(0)
    signed_prints = prints.withColumn("sign", F.explode(F.lit([1, -1])))
    events = signed_prints.withColumn("at", F.col("at") + offset_us)
    shares = sign * F.col("v")
    running = groups.scan(
        events,
        order_by=["at"],
        slice_by=_epoch_second(),
        sums={
            "n_trades": sign,
            "volume": shares,
            "value": prices.trade_value(F.col("p"), shares),
        },
    )
    vwap = F.col("value").cast("double") / F.col("volume")
    return running.filter(sign > 0).select(
        "trade_id", "symbol", "n_trades", "volume", vwap.alias("vwap")
    )


def large_trade_impact(
    df: DataFrame,
    seconds: int = HORIZON_SECONDS,
    threshold: int = prices.LARGE_TRADE_VALUE,
) -> DataFrame:
    """Measure price impact and traded volume in the ``seconds`` after each large trade.

    Each large trade adds two marker rows to its day's timeline, one just after the trade and one at
    the horizon. The markers capture the last price and the cumulative volume, which avoids a
    self-join on trades.
    """
    prints, groups = _group_prints_by_day(df, "p", "v", "a")
    trade, start, horizon = range(3)
    role = F.col("role")
    is_marker = F.col("role") != trade
    is_large = prices.is_large_trade(F.col("p"), F.col("v"), F.col("a"), threshold)
    offset_us = F.when(role == horizon, seconds * times.MICROS_PER_SECOND).otherwise(0)
    roles = F.when(is_large, F.lit([trade, start, horizon])).otherwise(F.lit([trade]))
    running = groups.scan(
        prints.withColumn("role", F.explode(roles)).withColumn(
            "at", F.col("at") + offset_us
        ),
        order_by=["at", is_marker, "trade_id"],
        slice_by=_epoch_second(),
        sums={"volume": F.when(is_marker, 0).otherwise(F.col("v"))},
        previous={"last_price": F.when(~is_marker, F.col("p"))},
    )

    def get_value_at(target_role: int, column: str) -> Column:
        return F.max(F.when(role == target_role, F.col(column)))

    price_change = F.col("price_after") - F.col("price_before")
    impact = (
        F.when(F.col("a") == SELL, -price_change)
        .otherwise(price_change)
        .cast("decimal(10,2)")
    )
    return (
        running.filter(is_large)
        .groupBy("trade_id", *DAY_KEY, "a")
        .agg(
            get_value_at(trade, "last_price").alias("price_before"),
            get_value_at(horizon, "last_price").alias("price_after"),
            (get_value_at(horizon, "volume") - get_value_at(start, "volume")).alias(
                "volume_after"
            ),
        )
        .withColumn("impact", impact)
        .drop("trade_date")
    )
