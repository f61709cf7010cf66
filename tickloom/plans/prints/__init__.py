"""Queries that derive the service's columns and additional metrics from raw trade prints."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import prints
from tickloom.sources.tables import Tables


def price_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's price change from the previous trade."""
    return prints.price_step(Tables(spark, data_dir).prints)


def running_side_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day's running buy and sell volume at each trade."""
    return prints.running_side_volume(Tables(spark, data_dir).prints)


def change_vs_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's absolute and relative change against the day's reference price."""
    return prints.change_vs_reference(Tables(spark, data_dir).prints)


def large_trade_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's value and flag large trades that have an initiating side."""
    return prints.large_trade_flag(Tables(spark, data_dir).prints)


def trailing_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-minute volume-weighted average price (VWAP) at each trade."""
    return prints.trailing_vwap(Tables(spark, data_dir).prints)


def large_trade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price and volume impact in the five minutes after each large trade."""
    return prints.large_trade_impact(Tables(spark, data_dir).prints)
