"""Readers and writers for monitoring tables with one row per run."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.names import RUN_COLUMN
from tickloom.operators import monitoring, sketches
from tickloom.sinks.partitioned import read_runs, write_runs

RUN_REPORT_SCHEMA = (
    "run_ts timestamp_ntz, n_symbols bigint, n_batches bigint, probe_errors bigint, "
    "page_errors bigint, symbols_done bigint, duration_s bigint, state string"
)
RUN_SKETCHES_SCHEMA = "run_ts timestamp_ntz, trade_date date, n_rows bigint, trades binary, symbols binary"


def write_run_report(
    listed_symbols: DataFrame, responses: DataFrame, events: DataFrame, target: str
) -> None:
    """Write a report for the runs in ``responses`` and ``events``, overwriting their existing rows."""
    write_runs(monitoring.run_report(listed_symbols, responses, events), target)


def read_run_report(spark: SparkSession, target: str) -> DataFrame:
    """Read the table written by :func:`write_run_report`."""
    return read_runs(spark, target, RUN_REPORT_SCHEMA).drop(RUN_COLUMN)


def write_run_sketches(dated_ticks: DataFrame, target: str) -> None:
    """Write cardinality sketches of each run's trades, overwriting that run's existing sketches."""
    write_runs(sketches.build_run_sketches(dated_ticks), target)


def read_daily_estimates(spark: SparkSession, target: str) -> DataFrame:
    """Estimate distinct trade and symbol counts per day using only the stored sketches."""
    return sketches.estimate_distinct_trades_per_day(
        read_runs(spark, target, RUN_SKETCHES_SCHEMA)
    )
