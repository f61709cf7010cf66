"""Market summaries over deduplicated trades, so that polling more often never inflates them.

Every function aggregates first. Window functions run only on the aggregated rows, where partition
size is bounded by the 15-minute intervals in a day or the sessions in the calendar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import prices, times
from tickloom.functions.numbers import div, or_zero
from tickloom.functions.symbols import is_safe_symbol
from tickloom.functions.ticks import (
    first_price,
    last_price,
    price_position,
    tape_sort_key,
)
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.skew import SkewedGroups, adaptive_join
from tickloom.operators.symbol_lists import parse_watchlists
from tickloom.schemas import BUY, DAY_KEY, SELL

MIDDAY = "12:00:00"


def _trade_value() -> Column:
    return prices.trade_value(F.col("p"), F.col("v"))


def _volume_aggregates() -> list[Column]:
    return [
        F.sum("v").alias("volume"),
        F.sum(prices.side_volume(BUY)).alias("buy_volume"),
        F.sum(prices.side_volume(SELL)).alias("sell_volume"),
    ]


def daily_bars(trades: DataFrame) -> DataFrame:
    """Compute daily OHLC prices, volumes, turnover and VWAP for each symbol."""
    bars = trades.groupBy(*DAY_KEY).agg(
        first_price().alias("open_p"),
        F.max("p").alias("high_p"),
        F.min("p").alias("low_p"),
        last_price().alias("close_p"),
        F.count("*").alias("n_trades"),
        *_volume_aggregates(),
        prices.turnover(_trade_value()).alias("turnover"),
    )
    return bars.withColumn("vwap", F.col("turnover").cast("double") / F.col("volume"))


def intraday_flow_grid(trades: DataFrame, minutes: int = 15) -> DataFrame:
    """Resample trades into fixed-interval bars of last price, volume and net buy volume.

    Bars run from each symbol's first trade of the day to its last. Empty intervals have zero
    volume and a forward-filled price.
    """
    bar_seconds = minutes * 60
    bar_index = F.col("cell")
    filled_index = F.col("filled")
    running_window = Window.partitionBy(*DAY_KEY).orderBy(bar_index)
    bars = (
        trades.groupBy(
            *DAY_KEY, div(times.second_of_day(F.col("t")), bar_seconds).alias("cell")
        )
        .agg(last_price().alias("last_p"), *_volume_aggregates())
        .withColumn("net_volume", F.col("buy_volume") - F.col("sell_volume"))
        .withColumns(
            {
                "net_so_far": F.sum("net_volume").over(running_window),
                "through": F.coalesce(
                    F.lead(bar_index).over(running_window) - 1, bar_index
                ),
            }
        )
    )
    volume_cols = ("volume", "net_volume")
    return bars.withColumn(
        "filled", F.explode(F.sequence(bar_index, "through"))
    ).select(
        *DAY_KEY,
        times.timestamp_at_second(
            F.col("trade_date"), filled_index * bar_seconds
        ).alias("bar_start"),
        "last_p",
        *(
            F.when(filled_index == bar_index, F.col(name)).otherwise(0).alias(name)
            for name in volume_cols
        ),
        "net_so_far",
    )


def volume_by_price(
    trades: DataFrame, day_groups: SkewedGroups | None = None
) -> DataFrame:
    """Compute each symbol's daily volume by price and side, flagging the highest-volume level.

    :param day_groups: symbol-day group sizes, if available from a cheaper source than ``trades``.
    """
    levels = trades.groupBy(*DAY_KEY, "p").agg(*_volume_aggregates())
    levels_with_totals = (
        day_groups or SkewedGroups.measure(trades, DAY_KEY)
    ).with_totals(
        levels,
        salt_by=["p"],
        day_volume=F.sum("volume"),
        busiest=F.min(F.struct(-F.col("volume"), "p")),
    )
    return levels_with_totals.select(
        *levels.columns,
        (F.col("volume") / F.col("day_volume")).alias("share"),
        (F.col("p") == F.col("busiest.p")).alias("busiest"),
    )


def top_turnover_symbols(trades: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` symbols by turnover, with their market share."""
    symbol_turnover = trades.groupBy(*DAY_KEY).agg(
        prices.turnover(_trade_value()).alias("turnover"),
        prices.turnover(F.when(F.col("hl"), _trade_value()).otherwise(0)).alias(
            "large_turnover"
        ),
    )
    # Rank the market total with the symbols (as place 0), so a single top-n pass returns both.
    grouping_sets = [["trade_date", "symbol"], ["trade_date"]]
    turnover_with_totals = symbol_turnover.groupingSets(
        grouping_sets, "trade_date", "symbol"
    ).agg(*(F.sum(name).alias(name) for name in ("turnover", "large_turnover")))
    day_window = Window.partitionBy("trade_date")
    rank_window = day_window.orderBy(F.desc("turnover"), F.asc_nulls_first("symbol"))
    return (
        turnover_with_totals.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= n + 1)
        .select(
            "trade_date",
            (F.col("rank") - 1).alias("place"),
            "symbol",
            "turnover",
            (
                F.col("turnover").cast("double") / F.max("turnover").over(day_window)
            ).alias("market_share"),
            "large_turnover",
        )
        .filter(F.col("place") > 0)
    )


def auction_summary(trades: DataFrame) -> DataFrame:
    """Summarise the opening and closing call auctions, identified by trades with no side."""
    auction = F.when(
        F.isnull("a"), F.when(F.col("t") < MIDDAY, "opening").otherwise("closing")
    )
    day_volume = F.sum("volume").over(Window.partitionBy(*DAY_KEY))
    return (
        trades.groupBy(*DAY_KEY, auction.alias("auction"))
        .agg(
            F.count("*").alias("n_trades"),
            F.sum("v").alias("volume"),
            last_price().alias("price"),
        )
        .withColumn("day_share", F.col("volume") / day_volume)
        .filter(F.isnotnull("auction"))
    )


def smoothed_close(trades: DataFrame, alpha: float = 1 / 3) -> DataFrame:
    """Compute the daily close and its exponential moving average over each symbol's trading days.

    Duplicates do not affect the close, so ticks with a ``trade_date`` need no deduplication.
    """

    def append_ema(acc: Column, close: Column) -> Column:
        ema = close * alpha + F.try_element_at(acc, F.lit(-1)) * (1 - alpha)
        return F.array_append(acc, F.coalesce(ema, close))

    closes = F.col("days.close_p").cast("array<double>")
    return (
        trades.groupBy(*DAY_KEY)
        .agg(last_price().alias("close_p"))
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("trade_date", "close_p"))).alias(
                "days"
            )
        )
        .withColumn(
            "smoothed", F.aggregate(closes, F.array().cast("array<double>"), append_ema)
        )
        .select("symbol", F.inline(F.arrays_zip("days", "smoothed")))
        .select("symbol", "days.*", "smoothed")
    )


def recover_reference_price(trades: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find each day's most frequently implied reference price and compare it to the previous close.

    The two differ after dividends, splits and trades that no run captured.
    """
    candidate = prices.reference_price(F.col("p"), F.col("cp")).alias("candidate")
    mode_sort_key = F.when(
        F.isnotnull("candidate"), F.struct(-F.col("votes"), "candidate")
    )
    daily_prices = (
        trades.groupBy(*DAY_KEY, candidate)
        .agg(F.count("*").alias("votes"), F.max(price_position()).alias("last_trade"))
        .groupBy(*DAY_KEY)
        .agg(
            F.min(mode_sort_key)["candidate"].alias("ref_price"),
            F.count("candidate").alias("n_candidates"),
            F.max("last_trade")["p"].alias("close_p"),
        )
        .withColumn("session", calendar.session_on(F.col("trade_date")))
    )
    prev_session_window = (
        Window.partitionBy("symbol").orderBy("session").rangeBetween(-1, -1)
    )
    adjustment = (F.col("ref_price") - F.col("prev_close")).cast("decimal(12,2)")
    return daily_prices.withColumn(
        "prev_close", F.max("close_p").over(prev_session_window)
    ).select(
        *DAY_KEY,
        "ref_price",
        "n_candidates",
        "prev_close",
        adjustment.alias("adjustment"),
    )


def watchlist_daily_digest(
    watchlists: DataFrame, trades: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Summarise watchlist performance per account and trading day."""
    run_ts = F.col("run_ts")
    watchlist_symbols = (
        parse_watchlists(watchlists.filter(calendar.is_dated(run_ts)))
        .withColumn("trade_date", calendar.trade_date(run_ts))
        .select("account_id", "trade_date", F.explode("codes").alias("symbol"))
        .filter(is_safe_symbol(F.col("symbol")))
        .distinct()
    )
    daily_stats = trades.groupBy(*DAY_KEY).agg(
        prices.turnover(_trade_value()).alias("turnover"),
        F.max_by("cp", tape_sort_key()).alias("change"),
    )
    turnover_sort_key = F.when(
        F.isnotnull("turnover"), F.struct(-F.col("turnover"), "symbol")
    )
    return (
        adaptive_join(watchlist_symbols, daily_stats, DAY_KEY, "left")
        .groupBy("account_id", "trade_date")
        .agg(
            F.count("*").alias("n_symbols"),
            F.count("turnover").alias("n_traded"),
            F.count_if(F.col("change") > 0).alias("n_up"),
            F.count_if(F.col("change") < 0).alias("n_down"),
            prices.turnover(or_zero("turnover")).alias("turnover"),
            F.min(turnover_sort_key)["symbol"].alias("top_symbol"),
        )
    )
