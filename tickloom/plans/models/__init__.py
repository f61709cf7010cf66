"""Approximate aggregations and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import reports
from tickloom.learning import (
    day_trades,
    large_trades,
    liquidity,
    trade_side,
    unusual_days,
)
from tickloom.learning.holdout import is_in_latest_days
from tickloom.operators import sketches
from tickloom.sources.tables import Tables
from tickloom.workspace import scratch_path


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct trade and symbol counts from one stored sketch per run."""
    output_path = scratch_path(spark, "sketches")
    reports.write_run_sketches(Tables(spark, data_dir).dated_ticks, output_path)
    return reports.read_daily_estimates(spark, output_path)


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's trade value quantiles, for setting its large-trade threshold."""
    return sketches.estimate_trade_value_quantiles(Tables(spark, data_dir).prints)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the service's median and tail latency per run and stage."""
    return sketches.estimate_latency_quantiles(Tables(spark, data_dir).responses)


def learn_large_trade_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the daily value threshold at which the service flagged a trade as large."""
    tables = Tables(spark, data_dir)
    return large_trades.learn_threshold(tables.trades, tables.tick_groups("trade_date"))


def learn_trade_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the side of each trade in the latest three days, training on the earlier days."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "trade_side")
    return trade_side.train_and_score(
        tables.trades, is_in_latest_days(tables.dated_ticks), output_path
    )


def forecast_day_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's daily trade count from morning activity for the latest three days."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "day_trades")
    return day_trades.train_and_forecast(
        tables.dated_ticks, tables.calendar, output_path
    )


def cluster_symbols_by_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four liquidity tiers, from least to most liquid."""
    return liquidity.assign_liquidity_tiers(
        Tables(spark, data_dir).trades, scratch_path(spark, "centres")
    )


def unusual_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each day's volume, price path and flow deviate from the symbol's baseline."""
    return unusual_days.score_days(Tables(spark, data_dir).trades)
