"""Market summaries from the distinct trades in the stored snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import market, whole_market
from tickloom.schemas import DAY_KEY
from tickloom.sources.tables import Tables


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars per symbol: prices, volume by side, turnover and average price."""
    return market.daily_bars(Tables(spark, data_dir).trades)


def intraday_flow_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last price, volume and net buying in 15-minute intervals."""
    return market.intraday_flow_grid(Tables(spark, data_dir).trades)


def volume_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily volume by price level and side."""
    tables = Tables(spark, data_dir)
    return market.volume_by_price(tables.trades, tables.tick_groups(*DAY_KEY))


def top_turnover_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by turnover for each trading day."""
    return market.top_turnover_symbols(Tables(spark, data_dir).trades)


def watchlist_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily performance of the symbols on each account's watchlist."""
    tables = Tables(spark, data_dir)
    return market.watchlist_daily_digest(
        tables.watchlists, tables.trades, tables.calendar
    )


def auction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's opening and closing call auctions."""
    return market.auction_summary(Tables(spark, data_dir).trades)


def smoothed_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily close and its exponential moving average."""
    return market.smoothed_close(Tables(spark, data_dir).dated_ticks)


def recover_reference_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each day's reference price and its deviation from the previous close."""
    tables = Tables(spark, data_dir)
    return market.recover_reference_price(tables.trades, tables.calendar)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and flat symbols per minute, with the day's cumulative turnover."""
    return whole_market.market_breadth(Tables(spark, data_dir).trades)


def symbol_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's compounded growth, maximum drawdown, volatility and market beta."""
    returns = whole_market.compute_daily_returns(Tables(spark, data_dir).dated_ticks)
    return whole_market.compute_risk_profiles(returns)
