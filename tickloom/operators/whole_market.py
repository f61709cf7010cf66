"""Market-wide analytics: market breadth by minute and per-symbol risk relative to the market.

Both first aggregate trades to one row per symbol and minute or day. Window partitions are then
bounded by the number of minutes in a day or sessions in the calendar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import prices, times
from tickloom.functions.numbers import div
from tickloom.functions.ticks import tape_sort_key
from tickloom.schemas import DAY_KEY


def market_breadth(trades: DataFrame) -> DataFrame:
    """Count advancing, declining and flat symbols per minute, with the day's cumulative turnover.

    A symbol's state compares its latest trade with its reference price. Totals are running sums of
    state changes, so inactive symbols never need to be forward-filled from minute to minute.
    """
    change, minute = F.col("cp"), F.col("minute")
    states = dict(
        n_traded=F.lit(True), n_up=change > 0, n_down=change < 0, n_flat=change == 0
    )
    symbol_window = Window.partitionBy(*DAY_KEY).orderBy(minute)
    market_window = Window.partitionBy("trade_date").orderBy(minute)

    def compute_state_delta(condition: Column) -> Column:
        indicator = condition.eqNullSafe(True).cast("int")
        return indicator - F.coalesce(F.lag(indicator).over(symbol_window), F.lit(0))

    total_cols = [*states, "turnover_so_far"]
    fill_end_minute = F.coalesce(F.lead(minute).over(market_window) - 1, minute)
    return (
        trades.groupBy(
            *DAY_KEY, div(times.second_of_day(F.col("t")), 60).alias("minute")
        )
        .agg(
            F.max_by("cp", tape_sort_key()).alias("cp"),
            prices.turnover(prices.trade_value(F.col("p"), F.col("v"))).alias(
                "turnover_so_far"
            ),
        )
        .withColumns(
            {name: compute_state_delta(condition) for name, condition in states.items()}
        )
        .groupBy("trade_date", minute)
        .agg(*(F.sum(name).alias(name) for name in total_cols))
        .withColumns({name: F.sum(name).over(market_window) for name in total_cols})
        .withColumn("until", fill_end_minute)
        .withColumn("minute", F.explode(F.sequence(minute, "until")))
        .withColumn(
            "minute_start", times.timestamp_at_second(F.col("trade_date"), minute * 60)
        )
        .select("trade_date", "minute_start", *total_cols)
    )


def compute_daily_returns(dated: DataFrame) -> DataFrame:
    """Compute each symbol's ``day_return``: the last trade's change divided by the reference price.

    Days without a positive reference price are dropped.
    """
    change = F.col("last.cp")
    ref_price = F.col("last.p") - F.col("last.cp")
    return (
        dated.groupBy(*DAY_KEY)
        .agg(F.max_by(F.struct("p", "cp"), tape_sort_key()).alias("last"))
        .filter(ref_price > 0)
        .select(
            *DAY_KEY, (change.cast("decimal(26,18)") / ref_price).alias("day_return")
        )
    )


def compute_risk_profiles(returns: DataFrame) -> DataFrame:
    """Compute each symbol's compounded growth, maximum drawdown, volatility and market beta."""
    day_return, level = F.col("own"), F.col("level")
    # A decimal mean is independent of row order, so days with equal returns stay exactly equal.
    mean_return = F.round(F.avg(F.col("day_return").cast("decimal(34,22)")), 20).cast(
        "double"
    )
    market_returns = returns.groupBy("trade_date").agg(mean_return.alias("market"))
    window = Window.partitionBy("symbol").orderBy("trade_date")

    def zero_if_constant(metric: Column) -> Column:
        return F.when(F.min(day_return) == F.max(day_return), 0.0).otherwise(metric)

    volatility = F.when(F.count("*") > 1, zero_if_constant(F.stddev_samp(day_return)))
    beta = F.when(
        F.min("market") < F.max("market"),
        zero_if_constant(F.regr_slope(day_return, "market")),
    )
    return (
        # Safe to broadcast: market returns have no more rows than the size-checked calendar.
        returns.join(F.broadcast(market_returns), "trade_date")
        .withColumn("own", F.col("day_return").cast("double"))
        .withColumn(
            "level", F.product((1 + F.col("day_return")).cast("double")).over(window)
        )
        .withColumn(
            "of_peak", level / F.greatest(F.max(level).over(window), F.lit(1.0))
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_days"),
            F.max_by(level, "trade_date").alias("growth"),
            F.min("of_peak").alias("trough_ratio"),
            volatility.alias("volatility"),
            beta.alias("beta"),
        )
    )
